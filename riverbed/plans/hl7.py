"""HL7 v2 jobs over landed batch files: messages, segments and typed segment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.functions.lenient import binary_encoding, to_binary_lenient, to_double_lenient, utf8_text
from riverbed.operators.cursors import CursorStore
from riverbed.operators.increments import capped_batch, instant_from_micros, ts
from riverbed.session import ensure_checkpoint_dir, in_utc, run_folder
from riverbed.sources import hl7 as H
from riverbed.streaming.merge import append_increment


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hl7_files")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return H.messages(_files(spark, root))


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return H.segments(_messages(spark, root))


@in_utc
def hl7_messages(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Batch files split into messages (CR, LF, CRLF or base64 bodies; batch wrappers dropped).

    Pass an ``Observation`` to count the files read and those holding invalid
    UTF-8 bytes (replaced when read); it is filled when the result is computed.
    """
    files = _files(spark, root)
    if observation is not None:
        files = files.observe(
            observation,
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(~F.is_valid_utf8(F.col("content").cast("string")), 1)).alias("files_with_replaced_bytes"),
        )
    msgs = H.with_delimiters(H.messages(files))
    return msgs.select(
        "path",
        "message_index",
        H.msh_field(10).alias("message_id"),
        H.msh_field(9).alias("message_type"),
        H.msh_field(12).alias("hl7_version"),
        F.size("segments").cast("int").alias("segment_count"),
        "create_time",
    )


@in_utc
@in_utc
def hl7_segments(spark: SparkSession, root: str) -> DataFrame:
    """One row per segment with its fields split by the message's own delimiters."""
    return _segments(spark, root).select("path", "message_index", "segment_index", "segment_type", "fields", "message_id")


@in_utc
def hl7_message_times(spark: SparkSession, root: str) -> DataFrame:
    """Message timestamps (MSH-7) of any precision parsed to UTC instants."""
    msgs = H.with_delimiters(_messages(spark, root))
    raw = H.msh_field(7)
    return msgs.select("path", "message_index", raw.alias("message_timestamp"), H.hl7_timestamp(raw).alias("message_time"))


@in_utc
def hl7_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every field, with all repetitions, components and subcomponents, numbered from 1.

    Fields are split by the separators of their own message, and escapes are decoded in the
    single values only. Empty values and the separators themselves (MSH-1 and MSH-2) give no rows.
    """
    return H.field_values(_segments(spark, root))


def _of_type(segs: DataFrame, kind: str) -> DataFrame:
    return segs.filter(F.col("segment_type") == kind)


@in_utc
def hl7_note_text(spark: SparkSession, root: str) -> DataFrame:
    """Note (NTE) segments with escape sequences decoded at the leaf value."""
    notes = _of_type(_segments(spark, root), "NTE")
    return notes.select(
        "path", "message_index", "segment_index", H.set_id(1).alias("set_id"), H.value(3, rep=1).alias("comment")
    )


def observations(segs: DataFrame) -> DataFrame:
    """The OBX table of a segments DataFrame."""
    obx = _of_type(segs, "OBX")
    return obx.select(
        "path",
        "message_index",
        "segment_index",
        "message_id",
        H.set_id(1).alias("set_id"),
        H.value(2).alias("value_type"),
        H.value(3, comp=1).alias("code"),
        H.value(3, comp=2).alias("code_text"),
        H.value(3, comp=3).alias("coding_system"),
        H.value(5, rep=1).alias("value"),
        H.value(6, comp=1).alias("units"),
        H.value(7, rep=None).alias("reference_range"),
        H.value(8, rep=None).alias("abnormal_flag"),
        H.value(11, rep=None).alias("result_status"),
        H.hl7_timestamp(H.field(14)).alias("observed_at"),
    )


@in_utc
def hl7_observations(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Observation (OBX) rows of the files modified in ``(since, until]``, appended by file time.

    Each run appends its increment to its own folder (keyed by the window),
    so re-running the same window replaces it instead of appending twice;
    the window end is stored as the next cursor.
    """
    files = _files(spark, root)
    if since is not None:
        files = files.filter(F.col("modification_time") > ts(since))
    if until is not None:
        files = files.filter(F.col("modification_time") <= ts(until))
    obs = observations(H.segments(H.messages(files)))
    folder = run_folder(spark, "hl7_observations")
    window_key = f"{since or 'start'}_{until or 'end'}".replace(":", "")
    append_increment(obs, f"{folder}/table", window_key)
    top = instant_from_micros(files.agg(F.unix_micros(F.max("modification_time"))).first()[0])
    CursorStore(spark, f"{folder}/_cursor").save("hl7_files", top)
    return spark.read.parquet(f"{folder}/table/increment={window_key}")


def patients(segs: DataFrame) -> DataFrame:
    """The PID table of a segments DataFrame."""
    pid = _of_type(segs, "PID")
    # An empty field has no repetitions, so it gives an empty list.
    ids = F.when(H.field(3) == "", F.array().cast("array<string>")).otherwise(
        F.transform(H.repetitions(H.field(3)), lambda r: H.decode_escapes(H.component(r, 1)))
    )
    return pid.select(
        "path",
        "message_index",
        "message_id",
        H.value(3, comp=1).alias("patient_id"),
        ids.alias("identifiers"),
        H.value(5, comp=1).alias("family_name"),
        H.value(5, comp=2).alias("given_name"),
        H.value(5, comp=3).alias("middle_name"),
        H.hl7_date(H.field(7)).alias("birth_date"),
        H.value(8, rep=None).alias("sex"),
        H.value(11, comp=3).alias("city"),
        H.value(11, comp=5).alias("postal_code"),
        "segment_index",
    )


@in_utc
def hl7_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient identification (PID) segments as a typed table."""
    return patients(_segments(spark, root)).drop("segment_index")


@in_utc
def hl7_custom_segments(spark: SparkSession, root: str) -> DataFrame:
    """Unknown and Z segments as generic positional fields field_1 to field_25 (raw text)."""
    z = _segments(spark, root).filter(F.col("segment_type").startswith("Z"))
    cols = [F.when(H.field(i) != "", H.field(i)).alias(f"field_{i}") for i in range(1, 26)]
    return z.select("path", "message_index", "segment_index", "segment_type", "message_id", *cols)


@in_utc
def column_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Declared columns of the custom-segment table that are never populated, in one aggregate pass."""
    table = hl7_custom_segments(spark, root)
    names = [f"field_{i}" for i in range(1, 26)]
    counts = table.agg(*[F.count(c).alias(c) for c in names])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null_rows")) for c in names])
    rows = counts.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.non_null_rows")
    return rows.withColumn("populated", F.col("non_null_rows") > 0)


@in_utc
def hl7_capped_file_batch(
    spark: SparkSession, root: str, since: str = "2024-02-01T00:00:00Z", n: int = 500, window_seconds: int = 86400
) -> DataFrame:
    """The next batch of messages by file time, capped at n without splitting equal times."""
    import datetime as dt

    from riverbed.operators.increments import parse_instant

    until = parse_instant(since) + dt.timedelta(seconds=window_seconds)
    msgs = _messages(spark, root).filter((F.col("create_time") > ts(since)) & (F.col("create_time") <= ts(until)))
    rows, boundary = capped_batch(msgs.select("path", "message_index", "create_time"), "create_time", since, n, "extend")
    CursorStore(spark, run_folder(spark, "cursors_hl7_batch")).save("hl7_files", boundary)
    return rows


def _segments_with_patient(files: DataFrame) -> DataFrame:
    """Segments that carry the fields of their message's first PID segment in ``_pid``."""
    msgs = H.with_delimiters(H.messages(files)).withColumn("_pid", H.first_segment_fields("PID"))
    return H.segments(msgs.drop("fs", "cs", "rs", "es", "ss", "msh"), carry=("_pid",))


def lab_values(files: DataFrame) -> DataFrame:
    """Numeric observations with the identifier of their message's patient, for joining with other sources."""
    return _of_type(_segments_with_patient(files), "OBX").select(
        F.when(F.col("_pid").isNotNull(), H.value(3, comp=1, fields="_pid")).alias("identifier"),
        F.concat_ws("#", "path", "message_index", "segment_index").alias("record_id"),
        H.value(3, comp=1).alias("code"),
        H.value(6, comp=1).alias("unit"),
        H.hl7_timestamp(H.field(14)).alias("observed_at"),
        to_double_lenient(H.value(5, rep=1)).alias("value"),
    )


@in_utc
def observations_with_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each observation enriched with its message's first patient; observations without one are kept.

    The patient is in the same message, so the message's first PID segment is
    picked out before the segments are expanded: no join and no shuffle.
    """
    obs = _of_type(_segments_with_patient(_files(spark, root)), "OBX")
    return obs.select(
        "path",
        "message_index",
        "segment_index",
        H.value(3, comp=1).alias("code"),
        H.value(5, rep=1).alias("value"),
        F.when(F.col("_pid").isNotNull(), H.value(3, comp=1, fields="_pid")).alias("patient_id"),
        F.when(F.col("_pid").isNotNull(), H.value(5, comp=1, fields="_pid")).alias("family_name"),
    )


def file_window(files: DataFrame, since, until, glob: str) -> DataFrame:
    """Whole files modified in ``(since, until]`` whose name matches ``glob``, skipping empty files.

    Works on any (path, modification_time, length, content) table, such as
    the landed files table or Spark's ``binaryFile`` source. Content is read
    as UTF-8 with invalid bytes replaced.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.filter(
        (F.col("modification_time") > ts(since))
        & (F.col("modification_time") <= ts(until))
        & (F.col("length") > 0)
        & name.rlike(glob_regex(glob))
    ).select("path", "modification_time", "length", utf8_text(F.col("content")).alias("text"))


def glob_regex(glob: str) -> str:
    """A file-name glob ('*', '?') as an anchored, case-sensitive regular expression."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


@in_utc
def file_window_scan(
    spark: SparkSession,
    root: str,
    since: str = "2024-02-01T00:00:00Z",
    until: str = "2024-02-15T00:00:00Z",
    glob: str = "*.hl7",
) -> DataFrame:
    """Whole landed files modified within a time window; the next cursor is the window end."""
    out = file_window(_files(spark, root), since, until, glob)
    from riverbed.operators.increments import parse_instant

    CursorStore(spark, run_folder(spark, "cursors_file_window")).save("hl7_files", parse_instant(until))
    return out


@in_utc
def lenient_binary(spark: SparkSession, root: str) -> DataFrame:
    """File text decoded to bytes trying base64, then hex, then plain UTF-8."""
    files = _files(spark, root).filter(F.col("length") > 0)
    t = F.regexp_replace(utf8_text(F.col("content")), r"^\s+|\s+$", "")
    staged = files.select("path", t.alias("_t"))
    return staged.select(
        "path",
        binary_encoding(F.col("_t")).alias("encoding"),
        F.octet_length(to_binary_lenient(F.col("_t"))).cast("long").alias("decoded_length"),
    )


@in_utc
def persisted_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments parsed once and cut from their lineage (reliable checkpoint) for many tables."""
    ensure_checkpoint_dir(spark)
    return _segments(spark, root).checkpoint(eager=True)


@in_utc
def hl7_all_segment_tables(spark: SparkSession, root: str, parallelism: int = 8) -> DataFrame:
    """All 23 typed segment tables, written below the run folder from segments parsed once.

    Segments are checkpointed once and every table is a filter plus a
    projection built from the layout, keyed by message (MSH to TXA) or by
    message and set id (NK1 to RXA), always with the segment position. The
    independent table writes are submitted side by side. Returns one row per
    table with its key kind, row count and columns.
    """
    from concurrent.futures import ThreadPoolExecutor

    from riverbed.sources.hl7_layouts import MESSAGE_KEYED, SEGMENT_FIELDS, SET_KEYED

    segs = persisted_segments(spark, root)
    folder = run_folder(spark, "hl7_tables")
    kinds = MESSAGE_KEYED + list(SET_KEYED)

    def write(kind: str) -> None:
        H.segment_table(segs, kind).write.mode("overwrite").parquet(f"{folder}/{kind}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write, kinds))
    # Each table holds one row per segment of its type, so one aggregate gives every count.
    counts = segs.filter(F.col("segment_type").isin(kinds)).groupBy("segment_type").agg(F.count("*").alias("rows"))
    base = ["path", "message_index", "segment_index", "message_id"]
    layout = spark.createDataFrame(
        [
            (k, "message" if k in MESSAGE_KEYED else "message_and_set_id", base + [c[0] for c in SEGMENT_FIELDS[k]] + ["all_values"])
            for k in kinds
        ],
        "segment_type string, keyed_by string, columns array<string>",
    )
    return layout.join(counts, on="segment_type", how="left").select(
        "segment_type", "keyed_by", F.coalesce("rows", F.lit(0)).alias("rows"), "columns"
    )


def _decoder(data_type: str):
    return lambda rep: H.composite(rep, data_type)


@in_utc
def hl7_composites(spark: SparkSession, root: str) -> DataFrame:
    """Composite-typed fields (CWE, XPN, XAD, CX, XCN, PL and more), each repetition as named components.

    One row per (segment, field, repetition): the data type and a map of
    component name to decoded value. Segments are read once; the fields to
    decode are chosen per segment type inside one expression.
    """
    from riverbed.sources.hl7_layouts import COMPOSITE_FIELDS

    segs = _segments(spark, root)
    by_segment: dict[str, list[tuple[int, str]]] = {}
    for seg, n, dtype in COMPOSITE_FIELDS:
        by_segment.setdefault(seg, []).append((n, dtype))
    items = None
    for seg, fields in by_segment.items():
        arr = F.array(
            *[
                F.struct(
                    F.lit(f"{seg}-{n}").alias("field"),
                    F.lit(dtype).alias("data_type"),
                    F.transform(H.repetitions(H.field(n)), _decoder(dtype)).alias("reps"),
                )
                for n, dtype in fields
            ]
        )
        cond = F.col("segment_type") == seg
        items = F.when(cond, arr) if items is None else items.when(cond, arr)
    rows = segs.filter(F.col("segment_type").isin(list(by_segment))).select(
        "path", "message_index", "segment_index", "segment_type", F.explode(items).alias("_f")
    )
    out = rows.select(
        "path", "message_index", "segment_index", "segment_type", "_f.field", "_f.data_type",
        F.posexplode("_f.reps").alias("repetition", "components"),
    ).filter(F.size("components") > 0)
    return out.withColumn("repetition", F.col("repetition").cast("int"))
