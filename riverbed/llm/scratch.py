"""Intermediate tables in the shared checkpoint folder.

A written table cuts lineage the way ``checkpoint()`` does, but stays columnar
and compressed, and can be dropped as soon as no later step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import run_folder


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class Scratch:
    """Tables of one run, below a fresh folder of ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_folder(spark, name)
        self._written = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it read back; ``drop`` takes the returned DataFrame.

        Python functions in ``df`` get batches of about 4 MB, since each running task holds a few copies of its batch.
        """
        self._written += 1
        path = f"{self.root}/{self._written:04d}"
        schema = df.schema
        usual = self.spark.conf.get(_BATCH_BYTES)
        self.spark.conf.set(_BATCH_BYTES, str(4 << 20))
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_BATCH_BYTES, usual)
        table = self.spark.read.schema(schema).parquet(path)
        table._scratch_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table._scratch_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
