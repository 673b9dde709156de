"""Lenient scalar conversions as native Column expressions.

Landed payloads spell the same value many ways: numbers as JSON numbers or
text, booleans as words or digits, instants with or without a zone, bytes as
base64 or hex. These functions coerce them under ANSI mode without failing
the task: anything that does not fit becomes null. None of them is a Python
UDF; they compile into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.json import variant_text, variant_type

# A decimal number, optionally signed, with an optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Words accepted as booleans, compared trimmed and lower-cased.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]

# ISO-8601 date-time: 'T' or space separator, optional seconds and up to 9
# fraction digits, optional 'Z' or +hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
SLASH_DATETIME = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(text: Column | str) -> Column:
    """The trimmed text when it spells a decimal number, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMERIC_TEXT), t)


def to_decimal_lenient(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Number text to ``decimal(precision, scale)``, rounding half up; null if not a number."""
    return numeric_text(text).try_cast(f"decimal({precision},{scale})")


def to_double_lenient(text: Column | str) -> Column:
    """Number text to a double; null if not a number."""
    return numeric_text(text).try_cast("double")


def to_long_lenient(text: Column | str) -> Column:
    """Number text to a long, truncating toward zero ('3.9' gives 3, '-3.9' gives -3)."""
    number = numeric_text(text)
    whole = F.regexp_extract(number, r"^([+-]?[0-9]+)(?:\.[0-9]*)?$", 1)
    as_double = number.try_cast("double")
    return F.coalesce(
        F.when(number.rlike(r"^[+-]?\.[0-9]+$"), F.lit(0).cast("long")),
        F.when(whole != "", whole.try_cast("decimal(38,0)").try_cast("long")),
        # With an exponent.
        number.try_cast("decimal(38,10)").try_cast("long"),
        F.when(F.abs(as_double) < F.lit(9.2e18), as_double).try_cast("long"),
    )


def to_int_lenient(text: Column | str) -> Column:
    """Number text to an int, truncating toward zero; null if not a number or out of range."""
    return to_long_lenient(text).try_cast("int")


def number_from_variant(v: Column | str) -> Column:
    """Text of a variant that holds a number or a string; null for other kinds."""
    kind = variant_type(v)
    return F.when(
        kind.isin("STRING")
        | kind.startswith("DECIMAL")
        | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
        variant_text(v),
    )


def to_bool_text(text: Column | str) -> Column:
    """Word and digit booleans (any case, trimmed); anything else is null."""
    t = F.lower(F.trim(_col(text)))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def to_bool_lenient(v: Column | str) -> Column:
    """A variant holding a JSON boolean, the number 1 or 0, or a boolean word."""
    v = _col(v)
    kind = variant_type(v)
    as_number = F.try_variant_get(v, "$", "double")
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "STRING", to_bool_text(F.try_variant_get(v, "$", "string")))
        .when(
            kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
            F.when(as_number == 1, F.lit(True)).when(as_number == 0, F.lit(False)),
        )
    )


def to_timestamp_lenient(text: Column | str) -> Column:
    """Instant text by the first format that fits, as a UTC timestamp.

    ISO 8601 with 'Z' or an offset (converted to UTC), ISO without zone (UTC),
    'yyyy-MM-dd HH:mm:ss', 'yyyy/MM/dd HH:mm:ss', or all digits as epoch
    seconds. Fractions beyond microseconds are cut.
    """
    t = F.trim(_col(text))
    return (
        F.when(t.rlike(ISO_DATETIME), t.try_cast("timestamp"))
        .when(t.rlike(SLASH_DATETIME), F.try_to_timestamp(t, F.lit("yyyy/MM/dd HH:mm:ss")))
        .when(t.rlike(r"^\d{1,12}$"), F.timestamp_seconds(t.try_cast("long")))
    )


def to_instant_or_date(text: Column | str) -> Column:
    """ISO instant with 'Z' or an offset, or a bare date taken as midnight UTC; else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATETIME), t.try_cast("timestamp")).when(
        t.rlike(ISO_DATE), t.try_cast("date").cast("timestamp")
    )


def to_date_lenient(text: Column | str) -> Column:
    """Dates in 'yyyy-MM-dd', 'MM/dd/yyyy', 'dd-MM-yyyy' or 'yyyy/MM/dd', then ISO date-time."""
    t = F.trim(_col(text))
    return F.coalesce(
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "MM/dd/yyyy")),
        F.when(t.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date(t, "dd-MM-yyyy")),
        F.when(t.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(t, "yyyy/MM/dd")),
        F.to_date(to_timestamp_lenient(t)),
    )


def fraction_100ns(text: Column | str) -> Column:
    """The 7th fraction digit of an instant's text (tenths of a microsecond), 0 when absent."""
    digits = F.regexp_extract(_col(text), r"[T ]\d{2}:\d{2}:\d{2}\.(\d+)", 1)
    seventh = F.substring(F.rpad(digits, 7, "0"), 7, 1)
    return F.when(digits == "", F.lit(0)).otherwise(seventh.try_cast("int"))


def epoch_100ns(text: Column | str) -> Column:
    """An instant's text as 100-nanosecond units since 1970-01-01 UTC (bigint)."""
    ts = to_timestamp_lenient(text)
    return F.unix_micros(ts) * 10 + fraction_100ns(text)


def from_epoch_text(text: Column | str) -> Column:
    """``/Date(ms)/``, ``/Date(ms+zzzz)/`` or bare epoch milliseconds to a UTC instant.

    The zone suffix is ignored: the milliseconds already count from the UTC epoch.
    """
    t = _col(text)
    ms = F.regexp_extract(t, r"^/Date\((-?\d+)(?:[+-]\d{4})?\)/$", 1)
    bare = F.regexp_extract(t, r"^(-?\d+)$", 1)
    value = F.when(ms != "", ms).when(bare != "", bare)
    return F.timestamp_millis(value.try_cast("long"))


def relative_time(expr: str, now: Column) -> Column:
    """Resolve '*', '*-10m', '*-2h', '*-7d', '*-30s' against ``now``, or an ISO instant."""
    import re

    m = re.fullmatch(r"\s*\*\s*(?:-\s*(\d+)\s*([smhd]))?\s*", expr)
    if m is None:
        return F.lit(expr).try_cast("timestamp")
    if m.group(1) is None:
        return now
    amount = int(m.group(1))
    seconds = amount * {"s": 1, "m": 60, "h": 3600, "d": 86400}[m.group(2)]
    return now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


# Base64 in the standard alphabet with correct padding, and unpadded base64url.
BASE64_STANDARD = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
BASE64_URL_UNPADDED = r"^[A-Za-z0-9_-]*$"
HEX_TEXT = r"^([0-9A-Fa-f]{2})*$"


def binary_encoding(text: Column | str) -> Column:
    """Which decoding ``to_binary_lenient`` applies: 'base64', 'hex' or 'utf8'."""
    t = _col(text)
    url_ok = t.rlike(BASE64_URL_UNPADDED) & (F.length(t) % 4 != 1)
    return (
        F.when((F.length(t) > 0) & (t.rlike(BASE64_STANDARD) | url_ok), F.lit("base64"))
        .when((F.length(t) > 0) & t.rlike(HEX_TEXT), F.lit("hex"))
        .otherwise(F.lit("utf8"))
    )


def to_binary_lenient(text: Column | str) -> Column:
    """Text to bytes: base64 (standard or unpadded base64url), then hex, then UTF-8."""
    t = _col(text)
    enc = binary_encoding(t)
    std = F.translate(t, "-_", "+/")
    padded = F.rpad(std, ((F.length(std) + 3) / 4).cast("int") * 4, "=")
    return (
        F.when(enc == "base64", F.try_to_binary(padded, F.lit("base64")))
        .when(enc == "hex", F.try_to_binary(t, F.lit("hex")))
        .otherwise(F.encode(t, "UTF-8"))
    )


def utf8_text(content: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def pad_company_number(c: Column | str) -> Column:
    """All-digit company numbers left-padded with zeros to 8; other text unchanged."""
    c = F.trim(_col(c))
    return F.when(c.rlike(r"^\d{1,7}$"), F.lpad(c, 8, "0")).otherwise(c)


# A DICOM UID: digit groups separated by dots, at most 64 characters, no empty
# group and no leading zero unless the group is '0'.
DICOM_UID = r"^(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*))*$"


def valid_dicom_uid(c: Column | str) -> Column:
    """Whether text is a valid DICOM UID (false for null)."""
    c = _col(c)
    return F.coalesce(c.rlike(DICOM_UID) & (F.length(c) <= 64), F.lit(False))


def clean_header(c: Column | str, index: Column) -> Column:
    """Header text made an identifier: runs outside [A-Za-z0-9_] become '_', collapsed and trimmed.

    An empty result becomes ``_col<index>``.
    """
    t = F.regexp_replace(F.trim(_col(c)), r"[^A-Za-z0-9_]+", "_")
    t = F.regexp_replace(t, r"_+", "_")
    t = F.regexp_replace(t, r"^_+|_+$", "")
    return F.when(F.coalesce(t, F.lit("")) == "", F.concat(F.lit("_col"), index.cast("string"))).otherwise(t)
