"""Schema contracts and write policies on the cast and gold tables: the gold schema check and
gate, the evolved (merged) silver cast table, the rejected strict write, and appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import composite_key
from lakeshow.operators.schema import DIFF_SCHEMA, SchemaContractError, require_schema, schema_differences
from lakeshow.operators.storage import Lakehouse
from lakeshow.plans.gold import TOP_CAST_CONTRACT, top_cast_members
from lakeshow.plans.silver import silver_cast
from lakeshow.sources.landed import CAST, EPISODES, read_raw, with_show_id

APPEND_CUTOFF = dt.datetime(2025, 12, 2, tzinfo=dt.timezone.utc)


def with_person_uid(cast: DataFrame) -> DataFrame:
    """Silver cast rows plus ``person_uid`` = '<person_id>_<person_name>', NULL parts skipped."""
    return cast.withColumn("person_uid", composite_key("person_id", "person_name"))


def ranking_candidates(cast: DataFrame) -> dict[str, DataFrame]:
    """The people ranking as published, and a variant also grouped by person_uid (which the
    contract does not allow)."""
    evolved = with_person_uid(cast)
    uid = top_cast_members(evolved, ("person_id", "person_name", "person_uid")).select(
        "person_id", "person_name", "person_uid", "show_count", "cast_rank")
    return {"top_cast_members": top_cast_members(cast), "top_cast_members_uid": uid}


def gold_schema_check(spark: SparkSession, candidates: dict[str, DataFrame], contract: str = TOP_CAST_CONTRACT) -> DataFrame:
    rows = [(name, *d) for name, df in candidates.items() for d in schema_differences(df.schema, contract)]
    return spark.createDataFrame(rows, "table_name string, " + DIFF_SCHEMA)


def gold_schema_gate(
    spark: SparkSession, candidates: dict[str, DataFrame], lake: Lakehouse | None = None,
    contract: str = TOP_CAST_CONTRACT,
) -> DataFrame:
    """Gate each candidate on the contract before writing it: a passing table is written to
    gold under its name; a failing one raises (caught here and reported) and writes nothing."""
    results = []
    for name, df in candidates.items():
        try:
            checked = require_schema(df, contract)
        except SchemaContractError as err:
            results.append((name, False, str(err)))
            continue
        if lake is not None:
            lake.write(checked, "gold", name)
        results.append((name, True, None))
    return spark.createDataFrame(results, "table_name string, passed boolean, message string")


def build_gold_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_schema_check(spark, ranking_candidates(silver_cast(read_raw(spark, data_dir, CAST))))


def build_gold_schema_gate(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return gold_schema_gate(spark, ranking_candidates(silver_cast(read_raw(spark, data_dir, CAST))), lake)


def build_silver_cast_evolved(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write silver cast, then write it again with person_uid under the merge policy."""
    lake = lake or Lakehouse(spark)
    cast = silver_cast(read_raw(spark, data_dir, CAST))
    lake.write(cast, "silver", "cast")
    return lake.write(with_person_uid(cast), "silver", "cast", policy="merge")


def build_silver_cast_strict_write(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write silver cast, then try a strict write with person_uid: it is rejected (the error
    names the column) and the table is returned unchanged."""
    lake = lake or Lakehouse(spark)
    cast = silver_cast(read_raw(spark, data_dir, CAST))
    lake.write(cast, "silver", "cast")
    try:
        lake.write(with_person_uid(cast), "silver", "cast", policy="strict")
    except SchemaContractError as err:
        if "person_uid" not in str(err):
            raise
    else:
        raise SchemaContractError("strict write accepted a column the table lacks: person_uid")
    return lake.table("silver", "cast")


def landed_episodes_with_show(episodes: DataFrame) -> DataFrame:
    return with_show_id(episodes, "episodes")


def build_append_landed_episodes(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, cutoff: dt.datetime = APPEND_CUTOFF
) -> DataFrame:
    """Create the landed-episodes table from rows landed before ``cutoff`` and append the later
    rows; a batch whose columns differ from the table's is rejected before anything is written."""
    lake = lake or Lakehouse(spark)
    rows = landed_episodes_with_show(read_raw(spark, data_dir, EPISODES))
    cut = F.lit(cutoff)
    lake.write(rows.where(F.col("landed_at") < cut), "bronze", "episodes_appended")
    lake.write(rows.where(F.col("landed_at") >= cut), "bronze", "episodes_appended", mode="append", policy="exact")
    return lake.table("bronze", "episodes_appended")



# Expected-result SQL (DuckDB) for the evolved cast table and the schema check and gate.
def _evolved_sql() -> str:
    from lakeshow.plans.silver import SILVER_CAST_SQL

    return f"SELECT *, concat_ws('_', CAST(person_id AS VARCHAR), person_name) AS person_uid FROM ({SILVER_CAST_SQL})"


SILVER_CAST_EVOLVED_SQL = _evolved_sql()

# The people ranking passes its contract; the variant grouped by person_uid has one extra column.
GOLD_SCHEMA_CHECK_SQL = """
SELECT 'top_cast_members_uid' AS table_name, 'person_uid' AS column_name, 'unexpected' AS issue,
       NULL::VARCHAR AS expected_type, 'string' AS found_type
"""

GOLD_SCHEMA_GATE_SQL = """
SELECT * FROM (VALUES ('top_cast_members', true, NULL::VARCHAR),
                      ('top_cast_members_uid', false, 'GOLD SCHEMA VALIDATION FAILED' || chr(10) || 'Unexpected column: person_uid'))
  AS t(table_name, passed, message)
"""
