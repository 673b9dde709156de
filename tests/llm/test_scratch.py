import pyarrow as pa
from pyspark.sql import functions as F

from riverbed.llm.scratch import Scratch


def test_python_functions_get_small_batches(spark):
    """Five hundred texts of 100,000 characters do not meet in one batch."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(setting)
    texts = spark.range(0, 500, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    rows = Scratch(spark, "batches").write(texts.mapInArrow(sizes, "n long")).collect()
    assert sum(r.n for r in rows) == 500 and max(r.n for r in rows) <= 50
    assert spark.conf.get(setting) == usual
