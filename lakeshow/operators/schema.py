"""Schema contracts: compare a DataFrame's top-level schema with an expected one, gate writes on
it, and align incoming data to a table under a write policy.

Only schemas are inspected here (driver-side metadata); no data rows are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

DIFF_SCHEMA = "column_name string, issue string, expected_type string, found_type string"
GATE_HEADER = "GOLD SCHEMA VALIDATION FAILED"


class SchemaContractError(ValueError):
    """Raised when a DataFrame breaks its schema contract or a write policy."""


def contract_from_ddl(ddl: str) -> dict[str, str]:
    """Parse ``"a bigint, b string"`` into an ordered {name: simple type string} contract."""
    struct = _parse_datatype_string(ddl)
    assert isinstance(struct, StructType)
    return {f.name: f.dataType.simpleString() for f in struct.fields}


def _as_contract(expected: Mapping[str, str | DataType] | StructType | str) -> dict[str, str]:
    if isinstance(expected, str):
        return contract_from_ddl(expected)
    if isinstance(expected, StructType):
        return {f.name: f.dataType.simpleString() for f in expected.fields}
    return {k: (v if isinstance(v, str) else v.simpleString()) for k, v in expected.items()}


def schema_differences(
    schema: StructType, expected: Mapping[str, str | DataType] | StructType | str
) -> list[tuple[str, str, str | None, str | None]]:
    """Every difference between a schema and a contract, sorted by column name then issue.

    Names are case-sensitive; types compare as simple type strings; order and nullability are
    ignored. Issues are 'missing', 'type_mismatch' and 'unexpected'.
    """
    want = _as_contract(expected)
    have = {f.name: f.dataType.simpleString() for f in schema.fields}
    out: list[tuple[str, str, str | None, str | None]] = []
    for name, typ in want.items():
        if name not in have:
            out.append((name, "missing", typ, None))
        elif have[name] != typ:
            out.append((name, "type_mismatch", typ, have[name]))
    for name, typ in have.items():
        if name not in want:
            out.append((name, "unexpected", None, typ))
    return sorted(out, key=lambda r: (r[0], r[1]))


def schema_diff(
    spark: SparkSession, df: DataFrame, expected: Mapping[str, str] | StructType | str
) -> DataFrame:
    """The differences of :func:`schema_differences` as a DataFrame (one row per difference)."""
    return spark.createDataFrame(schema_differences(df.schema, expected), DIFF_SCHEMA)


def violation_message(diffs: Iterable[tuple[str, str, str | None, str | None]]) -> str | None:
    """One message for all violations, one line each, or None when there are none."""
    lines = []
    for name, issue, want, found in sorted(diffs, key=lambda r: (r[0], r[1])):
        if issue == "missing":
            lines.append(f"Missing column: {name}")
        elif issue == "type_mismatch":
            lines.append(f"Datatype mismatch for {name}.Expected {want},Found {found}")
        else:
            lines.append(f"Unexpected column: {name}")
    return "\n".join([GATE_HEADER, *lines]) if lines else None


def require_schema(df: DataFrame, expected: Mapping[str, str] | StructType | str) -> DataFrame:
    """Pass ``df`` through when it meets the contract, else raise one error listing every
    violation. Use as ``df.transform(require_schema, contract)`` ahead of a write."""
    message = violation_message(schema_differences(df.schema, expected))
    if message:
        raise SchemaContractError(message)
    return df


def align_to_table(df: DataFrame, table_schema: StructType, policy: str) -> DataFrame:
    """Align an incoming DataFrame to an existing table's schema under a write policy.

    ``replace`` takes the incoming schema as is. ``strict`` rejects extra columns and type
    changes and fills missing columns with NULL, in the table's column order. ``merge`` rejects
    type changes, fills missing columns with NULL and appends new columns at the end.
    ``exact`` accepts only the table's columns and types (in any order).
    """
    if policy == "replace":
        return df
    if policy not in ("strict", "merge", "exact"):
        raise ValueError(f"unknown schema policy: {policy}")
    incoming = {f.name: f.dataType for f in df.schema.fields}
    current = {f.name: f.dataType for f in table_schema.fields}
    changed = sorted(
        n for n in incoming if n in current and incoming[n].simpleString() != current[n].simpleString()
    )
    extra = [f.name for f in df.schema.fields if f.name not in current]
    problems = []
    if changed:
        problems.append(
            "type change for "
            + ", ".join(f"{n} ({current[n].simpleString()} -> {incoming[n].simpleString()})" for n in changed)
        )
    if extra and policy in ("strict", "exact"):
        problems.append("columns not in the table: " + ", ".join(extra))
    missing = [f.name for f in table_schema.fields if f.name not in incoming]
    if missing and policy == "exact":
        problems.append("columns missing from the batch: " + ", ".join(missing))
    if problems:
        raise SchemaContractError(f"{policy} write rejected: " + "; ".join(problems))
    cols = [
        F.col(f"`{f.name}`") if f.name in incoming else F.lit(None).cast(f.dataType).alias(f.name)
        for f in table_schema.fields
    ]
    if policy == "merge":
        cols += [F.col(f"`{n}`") for n in extra]
    return df.select(*cols)
