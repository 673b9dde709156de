"""Session helpers: a UTC session for local runs and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riverbed") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need durable intermediate state (streaming checkpoints, change
    logs, lineage cuts) write below it. The setting is read from the session;
    when it is unset, the SparkContext's checkpoint folder is used. Failing that, a
    local session gets a folder in its warehouse; on a cluster there is no safe
    default, so the setting is asked for.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_riverbed_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder as is."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stateful job (target, log and checkpoint)."""
    return f"{checkpoint_root(spark)}/riverbed/{name}/{uuid.uuid4().hex}"


def in_utc(job):
    """Run a job with the session time zone pinned to UTC, restoring the caller's setting after.

    Spark fixes the time zone of date and time expressions when a DataFrame
    is built, so the returned DataFrame keeps UTC semantics (UTC dates,
    zone-less text read as UTC) even if the caller's session uses another zone.
    """
    import functools

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get("spark.sql.session.timeZone", None)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        try:
            return job(spark, *args, **kwargs)
        finally:
            if before is not None and before != "UTC":
                spark.conf.set("spark.sql.session.timeZone", before)

    return run
