import pytest
from pyspark.sql import functions as F

from lakeshow.operators.schema import SchemaContractError, require_schema, schema_differences
from lakeshow.operators.storage import Lakehouse
from lakeshow.plans.contracts import ranking_candidates, with_person_uid
from lakeshow.plans.gold import TOP_CAST_CONTRACT
from lakeshow.plans.silver import silver_cast
from lakeshow.sources.landed import CAST, read_raw
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ranking(spark):
    return ranking_candidates(silver_cast(read_raw(spark, data_dir("sf0.001"), CAST)))["top_cast_members"]


def test_same_columns_any_order_pass(ranking):
    shuffled = ranking.select("cast_rank", "person_name", "show_count", "person_id")
    assert schema_differences(shuffled.schema, TOP_CAST_CONTRACT) == []
    require_schema(shuffled, TOP_CAST_CONTRACT)


def test_each_fault_and_all_together(ranking):
    missing = ranking.drop("show_count")
    mistyped = ranking.withColumn("cast_rank", F.col("cast_rank").cast("bigint"))
    extra = ranking.withColumn("person_uid", F.lit("x"))
    assert [d[1] for d in schema_differences(missing.schema, TOP_CAST_CONTRACT)] == ["missing"]
    assert schema_differences(mistyped.schema, TOP_CAST_CONTRACT) == [("cast_rank", "type_mismatch", "int", "bigint")]
    assert schema_differences(extra.schema, TOP_CAST_CONTRACT) == [("person_uid", "unexpected", None, "string")]
    all_three = ranking.drop("show_count").withColumn("cast_rank", F.col("cast_rank").cast("bigint")).withColumn(
        "person_uid", F.lit("x"))
    with pytest.raises(SchemaContractError) as err:
        require_schema(all_three, TOP_CAST_CONTRACT)
    # One line per violation, sorted by column name, after the header line.
    assert str(err.value) == (
        "GOLD SCHEMA VALIDATION FAILED\n"
        "Datatype mismatch for cast_rank.Expected int,Found bigint\n"
        "Unexpected column: person_uid\n"
        "Missing column: show_count"
    )


def test_write_policies(spark):
    lake = Lakehouse(spark, prefix="policies_")
    cast = silver_cast(read_raw(spark, data_dir("sf0.001"), CAST))
    lake.write(cast, "silver", "cast")
    with pytest.raises(SchemaContractError, match="person_uid"):
        lake.write(with_person_uid(cast), "silver", "cast", policy="strict")
    assert lake.table("silver", "cast").columns == cast.columns
    merged = lake.write(with_person_uid(cast), "silver", "cast", policy="merge")
    assert merged.columns == cast.columns + ["person_uid"]
    assert merged.count() == cast.count()
    replaced = lake.write(with_person_uid(cast).select("person_uid", "person_id"), "silver", "cast")
    assert replaced.columns == ["person_uid", "person_id"]
    with pytest.raises(SchemaContractError):
        lake.write(cast.withColumn("person_id", F.col("person_id").cast("string")), "silver", "cast", policy="merge")


def test_strict_fills_missing_and_exact_append_rejects(spark):
    lake = Lakehouse(spark, prefix="append_")
    df = spark.range(3).withColumn("v", F.lit("a"))
    lake.write(df, "bronze", "t")
    filled = lake.write(spark.range(2), "bronze", "t", policy="strict")
    assert [r.v for r in filled.collect()] == [None, None]
    with pytest.raises(SchemaContractError):
        lake.write(spark.range(2).withColumn("w", F.lit(1)), "bronze", "t", mode="append", policy="exact")
    assert lake.table("bronze", "t").count() == 2


def test_person_uid_skips_null_parts(spark):
    # Made-up credits covering a full, a nameless and an empty person.
    df = spark.createDataFrame([(100, "Ann"), (102, None), (None, None)], "person_id bigint, person_name string")
    assert [r.person_uid for r in with_person_uid(df).collect()] == ["100_Ann", "102", ""]
