"""HL7 v2 batch files to messages, segments and typed values.

Parsing is row-local: each landed file is one row, split into messages and
segments with array expressions, so no shuffle is needed until a table is
joined or aggregated. Delimiters come from each message's own header: the
field separator is the 4th character of MSH, and MSH-2 holds the component,
repetition, escape and subcomponent characters in that order. Fields are
split first and escape sequences decoded once at the leaf value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.lenient import BASE64_STANDARD, utf8_text

# Batch wrapper segments dropped before messages are formed.
BATCH_WRAPPERS = ["FHS", "BHS", "BTS", "FTS"]


def split_on(text: Column, sep: Column) -> Column:
    """Split text on a one-character separator held in a column (empty parts kept)."""
    quoted = F.concat(F.lit("\\Q"), sep, F.lit("\\E"))
    return F.when(sep == "|", F.split(text, r"\|", -1)).when(sep == "^", F.split(text, r"\^", -1)).otherwise(
        F.split(text, quoted, -1)
    )


def file_text(content: Column) -> Column:
    """A landed file's text: base64 bodies decoded, bytes read as UTF-8, line ends made CR."""
    raw = utf8_text(content)
    compact = F.regexp_replace(raw, r"\s", "")
    decoded = utf8_text(F.try_to_binary(compact, F.lit("base64")))
    is_b64 = (F.length(compact) > 0) & compact.rlike(BASE64_STANDARD) & F.substring(decoded, 1, 3).isin("MSH", "FHS")
    text = F.when(is_b64, decoded).otherwise(raw)
    return F.regexp_replace(text, "\r\n|\n", "\r")


def messages(files: DataFrame) -> DataFrame:
    """One row per message of each file: ``message_index`` and its segments as ``segments`` (array).

    Empty lines and batch wrappers are dropped; a message starts at each
    segment beginning 'MSH' and runs to the next; text before the first MSH
    gives no message. Keeps ``path`` and ``create_time`` (the file time).
    """
    segs = F.filter(
        F.split(file_text(F.col("content")), "\r", -1),
        lambda s: (s != "") & ~F.substring(s, 1, 3).isin(*BATCH_WRAPPERS),
    )
    staged = files.select("path", F.col("modification_time").alias("create_time"), segs.alias("_s"))
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("_s"), F.lit(1))), lambda i: F.element_at("_s", i).startswith("MSH"))
    staged = staged.filter(F.size("_s") > 0).withColumn("_starts", starts)
    bounds = F.transform(
        "_starts",
        lambda s, k: F.slice(
            "_s", s, F.coalesce(F.try_element_at("_starts", k + 2), F.size("_s") + 1) - s
        ),
    )
    return staged.select("path", "create_time", F.posexplode(bounds).alias("message_index", "segments")).withColumn(
        "message_index", F.col("message_index").cast("int")
    )


def with_delimiters(msgs: DataFrame) -> DataFrame:
    """Add the message's delimiters and header fields: ``fs``, ``cs``, ``rs``, ``es``, ``ss`` and ``msh``."""
    msh = F.col("segments")[0]
    fs = F.substring(msh, 4, 1)
    out = msgs.withColumn("fs", fs)
    header = split_on(msh, F.col("fs"))
    enc = F.coalesce(F.try_element_at(header, F.lit(2)), F.lit(""))
    return out.select(
        "*",
        header.alias("msh"),
        F.substring(enc, 1, 1).alias("cs"),
        F.substring(enc, 2, 1).alias("rs"),
        F.substring(enc, 3, 1).alias("es"),
        F.substring(enc, 4, 1).alias("ss"),
    )


def msh_field(n: int) -> Column:
    """MSH-n as written (MSH-1 is the field separator itself); empty gives null."""
    if n == 1:
        return F.col("fs")
    v = F.try_element_at("msh", F.lit(n))
    return F.when(v != "", v)


def first_segment_fields(kind: str) -> Column:
    """The fields of a message's first segment of a type (split on the message's separator), or null."""
    first = F.try_element_at(F.filter("segments", lambda s: s.startswith(F.concat(F.lit(kind), F.col("fs")))), F.lit(1))
    return split_on(first, F.col("fs"))


def segments(msgs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per segment: ``segment_index``, ``segment_type`` and ``fields``.

    Element i of ``fields`` is HL7 field i: element 0 is the type, and for
    MSH element 1 is the field separator and element 2 the encoding
    characters. Values are raw text; empty fields are ''. Message-level
    columns named in ``carry`` are kept on every segment row.
    """
    m = with_delimiters(msgs).withColumn("message_id", msh_field(10))
    rows = m.select(
        "path", "create_time", "message_index", "message_id", "fs", "cs", "rs", "es", "ss", *carry,
        F.posexplode("segments").alias("segment_index", "_seg"),
    )
    parts = split_on(F.col("_seg"), F.col("fs"))
    is_msh = F.col("_seg").startswith("MSH")
    fields = F.when(is_msh, F.concat(F.array(F.lit("MSH"), F.col("fs")), F.slice(parts, 2, 1 << 30))).otherwise(parts)
    return rows.select(
        "path",
        "create_time",
        "message_index",
        F.col("segment_index").cast("int").alias("segment_index"),
        F.element_at(parts, 1).alias("segment_type"),
        fields.alias("fields"),
        "message_id",
        "fs",
        "cs",
        "rs",
        "es",
        "ss",
        *carry,
    )


def decode_escapes(text: Column) -> Column:
    """Decode HL7 escapes at a leaf value using the row's delimiters.

    ``\\F\\`` field, ``\\S\\`` component, ``\\T\\`` subcomponent, ``\\R\\`` repetition and
    ``\\E\\`` escape separators; ``\\H\\`` and ``\\N\\`` (highlighting) are removed.
    The escape character is the message's own. An empty result is null.
    """
    es = F.col("es")

    meaning = F.create_map(
        *[F.lit("F"), F.col("fs"), F.lit("S"), F.col("cs"), F.lit("T"), F.col("ss"), F.lit("R"), F.col("rs")],
        *[F.lit("E"), es, F.lit("H"), F.lit(""), F.lit("N"), F.lit("")],
    )

    def read(done: Column, part: Column) -> Column:
        # A part between two escape characters is a code; after one that is none, the next part may be.
        found = F.try_element_at(meaning, part)
        is_code = done["open"] & found.isNotNull() & (done["left"] > 1)
        plain = F.when(done["open"], F.concat(es, part)).otherwise(part)
        return F.named_struct(
            F.lit("text"), F.concat(done["text"], F.when(is_code, found).otherwise(plain)),
            F.lit("open"), ~is_code,
            F.lit("left"), done["left"] - 1,
        )

    parts = split_on(text, es)
    start = F.named_struct(F.lit("text"), F.lit(""), F.lit("open"), F.lit(False), F.lit("left"), F.size(parts))
    # Most values hold no escape character; they skip the reading.
    decoded = F.when((es != "") & (F.instr(text, es) > 0), F.aggregate(parts, start, read)["text"]).otherwise(text)
    return F.when(decoded != "", decoded)


def field(n: int, fields: str = "fields") -> Column:
    """Field n of a segment row as raw text ('' when absent); ``fields`` names the field array."""
    return F.coalesce(F.try_element_at(fields, F.lit(n + 1)), F.lit(""))


def repetitions(raw: Column) -> Column:
    """The repetitions of a raw field value, split on the message's repetition separator."""
    return split_on(raw, F.col("rs"))


def component(raw: Column, k: int) -> Column:
    """Component k (1-based) of a field value, raw; '' when absent."""
    return F.coalesce(F.try_element_at(split_on(raw, F.col("cs")), F.lit(k)), F.lit(""))


def value(
    n: int, rep: int | None = 1, comp: int | None = None, sub: int | None = None, fields: str = "fields"
) -> Column:
    """1-based access at any depth: field n, repetition, component, subcomponent, decoded at the leaf.

    ``rep=None`` keeps the whole field; ``comp=None`` the whole repetition.
    """
    v = field(n, fields)
    if rep is not None:
        v = F.coalesce(F.try_element_at(repetitions(v), F.lit(rep)), F.lit(""))
    if comp is not None:
        v = component(v, comp)
    if sub is not None:
        v = F.coalesce(F.try_element_at(split_on(v, F.col("ss")), F.lit(sub)), F.lit(""))
    return decode_escapes(v)


def field_values(segs: DataFrame) -> DataFrame:
    """One row per value of segment rows: field, repetition, component and subcomponent numbers, and the decoded text."""
    place = ["path", "message_index", "segment_index", "segment_type"]
    separators = ["fs", "cs", "rs", "es", "ss"]
    rows = segs.select(*place, *separators, F.posexplode("fields").alias("field_no", "_raw"))
    rows = rows.filter((F.col("_raw") != "") & (F.col("field_no") > F.when(F.col("segment_type") == "MSH", 2).otherwise(0)))
    numbers = ["field_no"]
    for name, separator in (("repetition_no", "rs"), ("component_no", "cs"), ("subcomponent_no", "ss")):
        parts = split_on(F.col("_raw"), F.col(separator))
        rows = rows.select(*place, *separators, *numbers, F.posexplode(parts).alias(name, "_part")).filter("_part != ''")
        rows = rows.withColumn(name, F.col(name) + 1).withColumnRenamed("_part", "_raw")
        numbers.append(name)
    return rows.select(*place, *numbers, decode_escapes(F.col("_raw")).alias("value")).filter("value IS NOT NULL")


def set_id(n: int = 1) -> Column:
    """A segment's set id (field n) as int; blank or not a number gives null."""
    t = F.trim(field(n))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


# HL7 date/time: YYYY[MM[DD[HH[MM[SS[.fraction]]]]]][+/-HHMM].
HL7_DTM = r"^(\d{4})(?:(\d{2})(?:(\d{2})(?:(\d{2})(?:(\d{2})(?:(\d{2})(?:\.\d+)?)?)?)?)?)?([+-]\d{4})?$"


def hl7_timestamp(text: Column) -> Column:
    """HL7 date/time text of any precision to a UTC instant.

    Missing month and day are 1, missing time parts 0; the fraction is
    dropped; an offset is applied to reach UTC; no offset means UTC. Text
    that does not match, or an impossible date or time, gives null.
    """
    t = F.trim(text)

    def part(i: int, default: int) -> Column:
        g = F.regexp_extract(t, HL7_DTM, i)
        return F.when(g == "", F.lit(default)).otherwise(g.try_cast("int"))

    zone = F.regexp_extract(t, HL7_DTM, 7)
    tz = F.when(zone == "", F.lit("+00:00")).otherwise(
        F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2))
    )
    made = F.try_make_timestamp(part(1, 0), part(2, 1), part(3, 1), part(4, 0), part(5, 0), part(6, 0), tz)
    return F.when(t.rlike(HL7_DTM), made)


def hl7_date(text: Column) -> Column:
    """The first 8 characters as yyyyMMdd; null if not a valid date."""
    d = F.substring(F.trim(text), 1, 8)
    return F.when(d.rlike(r"^\d{8}$"), F.try_to_date(d, "yyyyMMdd"))


def with_components(segs: DataFrame) -> DataFrame:
    """Add ``_r`` (every field's first repetition) and ``_c`` (its components), split once.

    Tables with many columns read from ``_c`` instead of re-splitting each
    field per column, which keeps each projection small enough for
    whole-stage code generation.
    """
    reps = F.transform("fields", lambda f: F.element_at(split_on(f, F.col("rs")), 1))
    staged = segs.withColumn("_r", reps)
    return staged.withColumn("_c", F.transform("_r", lambda r: split_on(r, F.col("cs"))))


def _component_of(n: int, comp: int | None) -> Column:
    """Raw text of field n's first repetition (whole, or one component); '' when absent."""
    if comp is None:
        return F.coalesce(F.try_element_at("_r", F.lit(n + 1)), F.lit(""))
    return F.coalesce(F.try_element_at(F.try_element_at("_c", F.lit(n + 1)), F.lit(comp)), F.lit(""))


def typed_value(n: int, comp: int | None, kind: str) -> Column:
    """A layout entry's value from ``_c``: first repetition, optional component, decoded, then typed."""
    if kind == "ts":
        return hl7_timestamp(_component_of(n, comp or 1))
    if kind == "d":
        return hl7_date(_component_of(n, comp or 1))
    v = decode_escapes(_component_of(n, comp))
    if kind == "i":
        t = F.trim(v)
        return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    if kind == "n":
        t = F.trim(v)
        return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double"))
    return v


def segment_table(segs: DataFrame, kind: str) -> DataFrame:
    """The typed table of one segment type from a segments DataFrame (see ``hl7_layouts``).

    Rows keep the message key and the segment position, so repeated or blank
    set ids never collide. The named columns hold a field's first repetition;
    ``all_values`` holds everything: per field its repetitions, each a list of
    components (subcomponents stay joined by the message's separator).
    """
    from riverbed.sources.hl7_layouts import SEGMENT_FIELDS

    rows = with_components(segs.filter(F.col("segment_type") == kind))
    cols = [typed_value(n, comp, k).alias(name) for name, n, comp, k in SEGMENT_FIELDS[kind]]
    return rows.select("path", "message_index", "segment_index", "message_id", *cols, all_values().alias("all_values"))


def all_values() -> Column:
    """Every field from 1 on as a list of repetitions, each a list of decoded components; the separators stay as they are."""
    fixed = F.when(F.col("segment_type") == "MSH", 2).otherwise(0)

    def read(field: Column, n: Column) -> Column:
        parts = F.transform(split_on(field, F.col("rs")), lambda r: F.transform(split_on(r, F.col("cs")), decode_escapes))
        return F.when(field == "", F.array().cast("array<array<string>>")).when(n < fixed, F.array(F.array(field))).otherwise(parts)

    return F.transform(F.slice("fields", 2, 1 << 30), read)


def composite(raw_rep: Column, data_type: str) -> Column:
    """A composite value as a map of its named components (absent or empty ones left out).

    Components are split and decoded once as an array, then paired with the
    data type's component names; those past its layout are named by their number.
    """
    from riverbed.sources.hl7_layouts import COMPOSITE_COMPONENTS

    names = F.array(*[F.lit(n) for n in COMPOSITE_COMPONENTS[data_type]])

    def entry(part: Column, i: Column) -> Column:
        name = F.coalesce(F.get(names, i), F.concat(F.lit("component_"), (i + 1).cast("string")))
        return F.struct(name.alias("key"), decode_escapes(part).alias("value"))

    entries = F.transform(split_on(raw_rep, F.col("cs")), entry)
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
