"""Running a spec of many tables, each in its own ingestion mode, into its destination."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from riverbed.catalog import INGESTION_MODES, read_table
from riverbed.operators.changes import scd1, scd2, snapshot_history
from riverbed.operators.fanout import balanced_tasks
from riverbed.operators.ordered import latest_per_key, with_neighbours
from riverbed.plans.analytics import append_only_ingest, clustered_write
from riverbed.plans.changes import ORDER_FIELDS, PRODUCT_STATE, USER_FIELDS
from riverbed.session import in_utc, run_folder
from riverbed.sources.change_feed import order_changes, user_changes


@dataclass(frozen=True)
class IngestEntry:
    """One table of an ingestion spec.

    ``source`` names the landed feed, ``mode`` is one of snapshot, cdc,
    cdc_with_deletes or append, and ``scd_type`` picks a current-state (1) or
    full-history (2) destination; keys and sequence override the source's own.
    """

    destination: str
    source: str
    mode: str
    primary_keys: tuple[str, ...] = ()
    sequence_by: tuple[str, ...] = ()
    scd_type: int = 1

    def __post_init__(self):
        if self.mode not in INGESTION_MODES:
            raise ValueError(f"unknown ingestion mode {self.mode!r}")
        if self.scd_type not in (1, 2):
            raise ValueError("scd_type must be 1 or 2")


DEFAULT_SPEC = [
    IngestEntry("products", "entity_snapshots", "snapshot", ("product_id",), ("snapshot_at",), 1),
    IngestEntry("products_history", "entity_snapshots", "snapshot", ("product_id",), ("snapshot_at",), 2),
    IngestEntry("users", "change_feed.users", "cdc", ("record_key",), ("seq_ts", "batch_id", "page_no", "position"), 1),
    IngestEntry("users_history", "change_feed.users", "cdc", ("record_key",), ("seq_ts", "batch_id", "page_no", "position"), 2),
    IngestEntry("orders", "change_feed.orders", "cdc_with_deletes", ("record_key",), ("seq_ts", "batch_id", "page_no", "position"), 1),
    IngestEntry("product_events", "product_events", "append"),
]


def _run_entry(spark: SparkSession, root: str, entry: IngestEntry) -> DataFrame:
    if entry.source == "entity_snapshots":
        snaps = read_table(spark, root, "entity_snapshots").dropDuplicates(["product_id", "snapshot_at"])
        keys, taken = list(entry.primary_keys), entry.sequence_by[0]
        if entry.scd_type == 2:
            return snapshot_history(snaps, keys, taken, PRODUCT_STATE)
        # The current table is the latest snapshot each key appears in, less keys missing from the last one.
        last = snaps.agg(F.max(taken).alias("m")).first()["m"]
        return scd1(snaps, keys, [taken], PRODUCT_STATE).filter(F.col(taken) == F.lit(last))
    if entry.source in ("change_feed.users", "change_feed.orders"):
        prepare, values = (user_changes, USER_FIELDS) if entry.source.endswith("users") else (order_changes, ORDER_FIELDS)
        accepted, _ = prepare(read_table(spark, root, "change_feed"))
        deletes = "is_delete" if entry.mode == "cdc_with_deletes" else None
        keys, sequence = list(entry.primary_keys), list(entry.sequence_by)
        if entry.scd_type == 2:
            distinct = accepted.dropDuplicates(["change_id"])
            return scd2(distinct, keys, sequence, values, valid_from=sequence[0], delete_col=deletes, tiebreak=["change_id"])
        return scd1(accepted, keys, sequence, values, delete_col=deletes)
    if entry.source == "product_events" and entry.mode == "append":
        return append_only_ingest(spark, root)
    raise ValueError(f"no reader for source {entry.source!r} in mode {entry.mode!r}")


SUMMARY_SCHEMA = StructType(
    [
        StructField("destination", StringType()),
        StructField("source", StringType()),
        StructField("mode", StringType()),
        StructField("scd_type", LongType()),
        StructField("primary_keys", ArrayType(StringType())),
        StructField("sequence_by", ArrayType(StringType())),
        StructField("rows", LongType()),
        StructField("path", StringType()),
    ]
)


@in_utc
def ingest(spark: SparkSession, root: str, spec: list[IngestEntry], parallelism: int = 4) -> DataFrame:
    """Load every table of ``spec`` in its own mode and write it to its destination folder.

    Destinations are keyed by name (a source may feed several); each is
    written below the run folder and summarized in the returned table.
    """
    names = [e.destination for e in spec]
    if len(set(names)) != len(names):
        raise ValueError("destinations must be unique")
    base = run_folder(spark, "ingest")

    def load(entry: IngestEntry) -> tuple:
        path = f"{base}/{entry.destination}"
        _run_entry(spark, root, entry).write.mode("overwrite").parquet(path)
        count = spark.read.parquet(path).count()
        return (entry.destination, entry.source, entry.mode, entry.scd_type, list(entry.primary_keys), list(entry.sequence_by), count, path)

    # Destinations are independent, so their Spark jobs are submitted side by side
    # and share the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=max(1, min(len(spec), parallelism))) as pool:
        rows = list(pool.map(load, spec))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


@in_utc
def ingest_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """The default spec: snapshot, cdc, cdc-with-deletes and append tables with SCD 1 and SCD 2 destinations."""
    return ingest(spark, root, DEFAULT_SPEC)


@dataclass(frozen=True)
class Source:
    """A landed table as destinations see it; all fields but ``table`` are SQL expressions over its columns.

    ``row_id`` tells copies of a row apart from other rows; ``keys`` and ``sequence`` hold
    where a destination names none of its own.
    """

    table: str
    row_id: str
    keys: tuple[str, ...]
    sequence: str
    is_delete: str = "false"
    where: str = "true"


@dataclass(frozen=True)
class Destination:
    """A table to build from a source, with its own keys, sequence, history type and layout.

    ``keys`` and ``sequence`` are SQL expressions over the source's columns, so a table can
    be keyed by a field inside a payload.
    """

    name: str
    source: str
    history: str = "SCD_TYPE_1"
    keys: tuple[str, ...] = ()
    sequence: str | None = None
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self):
        if self.history not in ("SCD_TYPE_1", "SCD_TYPE_2", "APPEND_ONLY"):
            raise ValueError(f"unknown history type {self.history!r} of {self.name}")


SOURCES = {
    "orders": Source("change_feed", "change_id", ("record_key",), "seq_ts", "op = 'delete'", "source_table = 'orders'"),
    "users": Source("change_feed", "change_id", ("record_key",), "seq_ts", "op = 'delete'", "source_table = 'users'"),
    "product_events": Source("product_events", "uuid", ("user_id",), "event_time"),
}
OVERRIDES_SPEC = [
    Destination("orders_history", "orders", "SCD_TYPE_2", cluster_by=("row_key", "valid_from")),
    Destination("users_by_email", "users", keys=("try_variant_get(try_parse_json(payload), '$.email', 'string')",), sequence="ingested_at"),
    Destination("users_log", "users", "APPEND_ONLY"),
    Destination("device_state", "product_events", keys=("device_id",), sequence="event_time"),
]


def build_destination(rows: DataFrame, source: Source, to: Destination) -> DataFrame:
    """The destination's table: ``row_key``, ``source_id``, ``valid_from``, ``valid_to`` and the row itself as ``record``.

    Several keys are joined by '_'. An append-only table keeps every row, copies too,
    without times. Elsewhere a row counts once, rows with a null key or sequence are left
    out, and equal sequences are ordered upserts first, then by row id. Type 1 keeps the
    last change of a key unless it is a delete; type 2 has a row per upsert that is valid
    until the key's next change.
    """
    keys = [F.expr(k) for k in to.keys or source.keys]
    row_key = keys[0].cast("string") if len(keys) == 1 else F.when(F.forall(F.array(*keys), lambda k: k.isNotNull()), F.concat_ws("_", *keys))
    rows = rows.filter(source.where)
    changes = rows.select(
        row_key.alias("row_key"),
        F.expr(to.sequence or source.sequence).alias("valid_from"),
        F.expr(source.is_delete).alias("is_delete"),
        F.expr(source.row_id).alias("row_id"),
        F.struct(*rows.columns).alias("record"),
    )
    never = F.lit(None).cast("timestamp")
    if to.history == "APPEND_ONLY":
        out = changes.withColumns({"valid_from": never, "valid_to": never})
    else:
        order = ["valid_from", "is_delete", "row_id"]
        known = changes.filter("row_key IS NOT NULL AND valid_from IS NOT NULL")
        if to.history == "SCD_TYPE_1":
            # Copies of a row tie with it, so the last change needs no search for them.
            out = latest_per_key(known, ["row_key"], order, ["record"]).withColumn("valid_to", never)
        else:
            out = with_neighbours(known.dropDuplicates(["row_id"]), ["row_key"], order, ["valid_from"], prev=False).withColumnRenamed("next_valid_from", "valid_to")
        out = out.filter("NOT is_delete")
    return out.select("row_key", F.col("row_id").cast("string").alias("source_id"), "valid_from", "valid_to", "record")


@in_utc
def ingest_with_overrides(
    spark: SparkSession, root: str, spec: list[Destination] = OVERRIDES_SPEC, sources: dict[str, Source] = SOURCES, folder: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Load landed tables by a spec that sets keys, sequence, history type and layout per destination.

    Every destination is written as a table of its own below ``folder``, laid out by its
    cluster columns; a source may feed several. Returns the rows of all of them, without
    the records.
    """
    if len({d.name for d in spec}) != len(spec):
        raise ValueError("destinations must be unique")
    folder = folder or run_folder(spark, "destinations")

    def load(to: Destination) -> DataFrame:
        source, path = sources[to.source], f"{folder}/{to.name}"
        table = build_destination(read_table(spark, root, source.table), source, to)
        if to.cluster_by:
            clustered_write(table, path, list(to.cluster_by))
        else:
            table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).select(F.lit(to.name).alias("destination"), "row_key", "source_id", "valid_from", "valid_to")

    with ThreadPoolExecutor(max_workers=max(1, min(len(spec), parallelism))) as pool:
        tables = list(pool.map(load, spec))
    return reduce(DataFrame.unionByName, tables)


OVERRIDES_SQL = """
WITH o AS (SELECT DISTINCT record_key, change_id, seq_ts, op = 'delete' AS gone FROM change_feed
           WHERE source_table = 'orders' AND record_key IS NOT NULL AND seq_ts IS NOT NULL),
h AS (SELECT *, lead(seq_ts) OVER (PARTITION BY record_key ORDER BY seq_ts, gone, change_id) AS valid_to FROM o),
u AS (SELECT CASE WHEN json_valid(payload) THEN payload->>'$.email' END AS email, change_id, ingested_at, op = 'delete' AS gone
      FROM change_feed WHERE source_table = 'users'),
e AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY ingested_at DESC, gone DESC, change_id DESC) AS n FROM u WHERE email IS NOT NULL),
d AS (SELECT device_id, uuid, event_time, row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, uuid DESC) AS n FROM product_events)
SELECT 'orders_history' AS destination, record_key AS row_key, CAST(change_id AS VARCHAR) AS source_id, seq_ts AS valid_from, valid_to FROM h WHERE NOT gone
UNION ALL SELECT 'users_by_email', email, CAST(change_id AS VARCHAR), ingested_at, NULL FROM e WHERE n = 1 AND NOT gone
UNION ALL SELECT 'users_log', record_key, CAST(change_id AS VARCHAR), NULL, NULL FROM change_feed WHERE source_table = 'users'
UNION ALL SELECT 'device_state', device_id, uuid, event_time, NULL FROM d WHERE n = 1
"""


@in_utc
def balanced_fanout(spark: SparkSession, root: str, tasks: int = 8) -> DataFrame:
    """DICOM studies assigned to a fixed number of fetch tasks, balancing instance counts."""
    inst = read_table(spark, root, "dicom_instances")
    keys = inst.groupBy("study_instance_uid").agg(F.countDistinct("sop_instance_uid").alias("weight"))
    return balanced_tasks(keys, "study_instance_uid", "weight", tasks)
