"""Table loading and table metadata.

Landed tables are Parquet; each is addressed as ``<root>/<name>.parquet``. A
``TableSpec`` carries what the change operators need to know about a table:
its key, its sequence and its ingestion mode.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

INGESTION_MODES = ("snapshot", "cdc", "cdc_with_deletes", "append")


def table_path(root: str, name: str) -> str:
    """Where a landed table lives below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def written(table: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, so that using it does not compute it again."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, schema=None, max_files: int | None = None) -> DataFrame:
    """Read a landed table as a file stream with a declared schema.

    The table may be one Parquet file or a folder of files; new files landing
    in the folder are picked up by later micro-batches.
    """
    schema = schema if schema is not None else read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(root, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path) if hasattr(spark, "_jvm") and spark._jvm else None
    is_dir = False
    if jvm_path is not None:
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        is_dir = fs.isDirectory(jvm_path)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


@dataclass(frozen=True)
class TableSpec:
    """What change application needs to know about a table."""

    name: str
    primary_keys: tuple[str, ...]
    sequence_by: tuple[str, ...] = ()
    ingestion_type: str = "cdc"
    cluster_by: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        if self.ingestion_type not in INGESTION_MODES:
            raise ValueError(f"unknown ingestion type {self.ingestion_type!r}; expected one of {INGESTION_MODES}")
        if self.ingestion_type != "append" and not self.primary_keys:
            raise ValueError(f"table {self.name} needs primary keys for {self.ingestion_type}")
