"""A durable store of cursors (high-water marks) between runs.

Each save writes a new folder with the cursors that it is given, so a crash
mid-save leaves the earlier ones intact, and tables may be saved apart from each
other and by different processes. Reading takes the newest row of each table. The
store lives below the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

CURSOR_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("cursor", TimestampType()), StructField("saved_at", TimestampType())]
)


class CursorStore:
    """Saved cursors of the tables a job reads, one folder per save."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _next(self) -> str:
        """A folder of its own that sorts after all earlier saves."""
        return f"{self.folder}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def save(self, table_name: str, cursor: dt.datetime | None) -> None:
        row = [(table_name, cursor, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, CURSOR_SCHEMA).coalesce(1).write.parquet(self._next())

    def save_table(self, marks: DataFrame, name_col: str, cursor_col: str) -> None:
        """Save many cursors at once (a watermark table), in one save."""
        out = marks.select(
            F.col(name_col).alias("table_name"), F.col(cursor_col).alias("cursor"), F.current_timestamp().alias("saved_at")
        )
        out.write.parquet(self._next())

    def load(self) -> DataFrame:
        """The newest saved cursor of each table."""
        all_versions = self.spark.read.schema(
            StructType(list(CURSOR_SCHEMA.fields) + [StructField("version", StringType())])
        ).parquet(self.folder)
        newest = all_versions.groupBy("table_name").agg(F.max_by(F.struct("cursor", "saved_at"), "version").alias("_row"))
        return newest.select("table_name", "_row.cursor", "_row.saved_at")
