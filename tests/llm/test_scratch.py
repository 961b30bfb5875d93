import pyarrow as pa
from pyspark.sql import functions as F

from lakeshow.llm.scratch import save

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_wide_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    before = spark.conf.get(LIMIT)
    texts = spark.range(0, 6000, 1, 1).select(F.repeat(F.lit("word "), 600).alias("text"))
    found = save(texts.mapInArrow(sizes, "rows long, bytes long"), "sizes").agg(F.sum("rows"), F.max("bytes")).first()
    assert found[0] == 6000 and found[1] < 5_000_000
    assert spark.conf.get(LIMIT) == before
