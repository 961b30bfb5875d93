"""Catalog tables over Parquet with safe replacement and schema policies.

Every overwrite writes and registers a table of its own, the new version, and only then replaces
the view that carries the public name. Readers see the old rows or the new ones, and a stop at any
point leaves the old version in place. Appends go through ``insertInto`` on the current version.
Old versions are kept, as they are what earlier readers still see, until :meth:`Lakehouse.expire_versions`
removes those replaced long ago.

The table root defaults to the session's ``spark.sql.warehouse.dir``; scratch space for
checkpoints and landing areas comes from ``spark.checkpoint.dir``. Both are cluster settings,
read from the session, never hard-coded.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshow.operators.schema import align_to_table

LAYERS = ("bronze", "silver", "gold")
VERSION = "lakeshow.version"  # view property that names the current version
WRITTEN, REPLACED, RESTORED = "lakeshow.written_at", "lakeshow.replaced_at", "lakeshow.restored_at"  # properties of versions
ID_LENGTH = 16  # hex digits that end the name of a version's table and of its folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique directory path under the cluster's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{base.rstrip('/')}/lakeshow/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch directory this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


class Version(NamedTuple):
    """A version of a table: when it was written, when another one replaced it (None for the current one),
    whether its storage was freed, where it lies or lay, and when it was taken back into use."""

    name: str
    written_at: dt.datetime | None
    replaced_at: dt.datetime | None
    removed: bool
    folder: str
    restored_at: tuple[dt.datetime, ...] = ()


class _Made:
    """Folders that this run wrote, the only ones it may delete: where each version and each of its replaced
    buckets lies, and since when replaced buckets are unused."""

    folder: dict[str, str] = {}
    unused: dict[str, dt.datetime] = {}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class Lakehouse:
    """Bronze, silver and gold namespaces in the session catalog, stored as Parquet.

    ``prefix`` lets several deployments share one catalog (``dev_bronze.x``, ...). ``clock`` tells the time at
    which versions are written and replaced.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "", clock: Callable[[], dt.datetime] = _now):
        self.spark = spark
        self.clock = clock
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.prefix = prefix

    # -- names ---------------------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def create_namespace(self, layer: str) -> None:
        ns = self.namespace(layer)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}.db'"
        )

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(_quote(self.name(layer, table)))

    def version(self, layer: str, table: str) -> str:
        """Name of the table that holds the current version. The view stores its id alone: Spark
        hides property values that contain words such as url or token, as a table's name may."""
        return self._current(self.name(layer, table))

    def _current(self, name: str) -> str:
        value = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(name)} ('{VERSION}')").first()["value"]
        return f"{name}_{value[-ID_LENGTH:]}"

    def versions(self, layer: str, table: str) -> list[Version]:
        """All versions of a table that the catalog knows, oldest first. One that was never published or
        whose replacement wasn't noted, because a run stopped, counts as replaced from now on."""
        name, current, found = self.name(layer, table), self.version(layer, table), []
        for row in self.spark.sql(f"SHOW TABLES IN `{self.namespace(layer)}` LIKE '{table}_*'").collect():
            if not re.fullmatch(re.escape(table.lower()) + f"_[0-9a-f]{{{ID_LENGTH}}}", row["tableName"]):
                continue
            version = f"{name}_{row['tableName'][-ID_LENGTH:]}"
            about = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {_quote(version)}").collect()}
            written, replaced = (dt.datetime.fromisoformat(about[k]) if k in about else None for k in (WRITTEN, REPLACED))
            if version == current:
                replaced = None
            elif replaced is None:
                replaced = self._mark_replaced(version)
            folder = f"{self.root}/{self.namespace(layer)}.db/{table}/v-{version[-ID_LENGTH:]}"
            restored = tuple(map(dt.datetime.fromisoformat, about[RESTORED].split(","))) if RESTORED in about else ()
            found.append(Version(version, written, replaced, False, folder, restored))
        return sorted(found, key=lambda v: (v.written_at is not None, v.written_at))

    def _mark_replaced(self, version: str) -> dt.datetime:
        at = self.clock()
        self.spark.sql(f"ALTER TABLE {_quote(version)} SET TBLPROPERTIES ('{REPLACED}' = '{at.isoformat()}')")
        return at

    def expire_versions(self, layer: str, table: str, retention: dt.timedelta) -> list[Version]:
        """Free the storage of versions replaced longer ago than ``retention``, and of buckets that merges
        replaced as long ago, and return all versions, the removed ones included.

        The current version always stays. Only what this run wrote is deleted. Expired versions of other runs
        keep their rows; they come back as not removed, with the folder that holds them."""
        now, out = self.clock(), []
        for version in self.versions(layer, table):
            if version.replaced_at is not None and now - version.replaced_at > retention and version.name in _Made.folder:
                self.spark.sql(f"DROP TABLE IF EXISTS {_quote(version.name)}")
                for part in [k for k in _Made.folder if k == version.name or k.startswith(f"{version.name}/")]:
                    remove_own_dir(self.spark, _Made.folder.pop(part))
                version = version._replace(removed=True)
            out.append(version)
        own = f"{self.root}/{self.namespace(layer)}.db/{table}/"
        for folder in [f for f, since in _Made.unused.items() if f.startswith(own) and now - since > retention]:
            remove_own_dir(self.spark, folder)
            del _Made.unused[folder]
        return out

    def _shown_at(self, layer: str, table: str, at: dt.datetime) -> Version:
        """The version that a table showed at a time; fails if there is none or its files are gone."""
        uses = [(since, v) for v in self.versions(layer, table) if v.written_at for since in (v.written_at, *v.restored_at) if since <= at]
        if uses:
            version = max(uses, key=lambda use: use[0])[1]
            done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version.folder}/_SUCCESS")
            if done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
                return version
        raise LookupError(f"{self.name(layer, table)} has no readable version of {at.isoformat()}")

    def restore(self, tables: Iterable[tuple[str, str]], at: dt.datetime) -> None:
        """Make each (layer, table) show the version again that it showed at ``at``.

        All of them go back or none: every version is found before the first table changes, and a failure
        midway puts the changed ones back. Nothing is copied, and the versions left behind stay until they
        expire. Rows appended to or merged into a version since ``at`` are part of it."""
        tables = list(tables)
        wanted = {self.name(*t): self._shown_at(*t, at) for t in tables}
        before = {name: self._current(name) for name in wanted}
        changed = []
        try:
            for name in (n for n in wanted if wanted[n].name != before[n]):
                changed.append(name)
                self._publish(name, wanted[name].name)
        except Exception:
            for name in changed:
                self._publish(name, before[name])
            raise
        for name in changed:
            times = ",".join(t.isoformat() for t in (*wanted[name].restored_at, self.clock()))
            self.spark.sql(f"ALTER TABLE {_quote(wanted[name].name)} SET TBLPROPERTIES ('{RESTORED}' = '{times}')")
            self._mark_replaced(before[name])

    def partition_columns(self, layer: str, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(self.version(layer, table))
        return [c.name for c in cols if c.isPartition]

    def new_path(self, layer: str, table: str) -> str:
        """A folder of the table that no version uses yet."""
        return f"{self.root}/{self.namespace(layer)}.db/{table}/v-{uuid.uuid4().hex[:ID_LENGTH]}"

    # -- writes --------------------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        *,
        mode: str = "overwrite",
        policy: str = "replace",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as ``layer.table`` and return the table as read back.

        ``mode`` is ``overwrite`` (a new version, swapped in after it is complete) or
        ``append`` (new files added to the current version). ``policy`` is ``replace``,
        ``strict`` or ``merge`` (see :func:`lakeshow.operators.schema.align_to_table`).
        """
        self.create_namespace(layer)
        name = self.name(layer, table)
        exists = self.spark.catalog.tableExists(name)
        if exists and policy != "replace":
            df = align_to_table(df, self.table(layer, table).schema, policy)
        if mode == "append" and exists:
            return self._append(df, layer, table, policy)
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown write mode: {mode}")
        path = self.new_path(layer, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._point_to(name, df.schema, list(partition_by), path)
        return self.table(layer, table)

    def _append(self, df: DataFrame, layer: str, table: str, policy: str) -> DataFrame:
        name = self.version(layer, table)
        current = self.table(layer, table).schema
        if policy == "merge":
            have = {f.name for f in current.fields}
            new_cols = [f for f in df.schema.fields if f.name not in have]
            if new_cols:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
                self.spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({cols})")
                self._publish(self.name(layer, table), name)
                current = self.table(layer, table).schema
        elif policy == "replace":
            df = align_to_table(df, current, "strict")
        ordered = df.select(*[f"`{f.name}`" for f in current.fields])
        ordered.write.insertInto(_quote(name), overwrite=False)
        self.spark.catalog.refreshTable(name)
        return self.table(layer, table)

    def _point_to(self, name: str, schema: StructType, partition_by: list[str], path: str) -> None:
        """Register the complete data at ``path`` as a new version, partitions included, and then
        make it the one that ``name`` shows."""
        version = f"{name}_{path[-ID_LENGTH:]}"
        before = self._current(name) if self.spark.catalog.tableExists(name) else None
        fields = [f for f in schema.fields if f.name not in partition_by] + [
            schema[c] for c in partition_by
        ]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {_quote(version)} ({ddl}) USING parquet{parts} LOCATION '{path}' "
                       f"TBLPROPERTIES ('{WRITTEN}' = '{self.clock().isoformat()}')")
        _Made.folder[version] = path
        if partition_by:
            self.spark.sql(f"ALTER TABLE {_quote(version)} RECOVER PARTITIONS")
        self._publish(name, version)
        if before is not None:
            self._mark_replaced(before)

    def _publish(self, name: str, version: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} TBLPROPERTIES ('{VERSION}' = '{version[-ID_LENGTH:]}') "
                       f"AS SELECT * FROM {_quote(version)}")

    def rewrite(
        self,
        layer: str,
        table: str,
        transform,
        *,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Rewrite a table through ``transform`` (a DataFrame -> DataFrame layout step) as a new
        version, keeping its schema and partitioning; the old version stays readable on failure."""
        current = self.table(layer, table)
        parts = self.partition_columns(layer, table) if partition_by is None else list(partition_by)
        cols = [f.name for f in current.schema.fields]
        return self.write(transform(current).select(*cols), layer, table, partition_by=parts)


def replace_buckets(lake: Lakehouse, df: DataFrame, layer: str, table: str, buckets: Iterable[int]) -> DataFrame:
    """Make ``df`` the content of the given ``buckets`` of a table partitioned by one integer column.

    The rows are written to new folders first, so ``df`` may read the table itself; then each
    bucket is pointed at its folder, an empty one if ``df`` has no rows for it. Until then it shows
    its old rows, whose files stay. A stop in between leaves every bucket whole, old or new."""
    spark, version = lake.spark, lake.version(layer, table)
    [column] = lake.partition_columns(layer, table)
    schema = lake.table(layer, table).schema
    path = lake.new_path(layer, table)
    align_to_table(df, schema, "strict").select(*[f"`{f.name}`" for f in schema.fields]).write.partitionBy(column).parquet(path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(version)}").collect()}
    for bucket in buckets:
        folder = f"{path}/{column}={bucket}"
        files.mkdirs(hadoop(folder))
        partition = f"PARTITION (`{column}` = {bucket})"
        change = f"{partition} SET LOCATION" if f"{column}={bucket}" in known else f"ADD {partition} LOCATION"
        spark.sql(f"ALTER TABLE {_quote(version)} {change} '{folder}'")
        # Readers may still be in the old folder; it can go once no reader needs it.
        first = f"{_Made.folder[version]}/{column}={bucket}" if version in _Made.folder else None
        old = _Made.folder.pop(f"{version}/{bucket}", first)
        if old is not None and f"{column}={bucket}" in known:
            _Made.unused[old] = lake.clock()
        _Made.folder[f"{version}/{bucket}"] = folder
    spark.catalog.refreshTable(version)
    return lake.table(layer, table)


class IterationStore:
    """State of an iterative job written under the checkpoint directory each round and read
    back as a plain Parquet scan, so neither lineage nor optimizer metadata grows with the
    number of rounds. The previous round's files, made by this store, are removed once the
    next round is written."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self.round = 0
        self._previous: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round-{self.round}"
        self.round += 1
        df.write.parquet(path)
        if self._previous is not None:
            remove_own_dir(self.spark, self._previous)
        self._previous = path
        return self.spark.read.parquet(path)
