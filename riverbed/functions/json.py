"""JSON payload helpers built on Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json``: malformed text becomes null
instead of failing the task, and a variant keeps the difference between a
missing key, a JSON null and a value of an unexpected kind, which
``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text to a variant; null when the text does not parse."""
    return F.try_parse_json(_col(text))


def variant_type(v: Column | str) -> Column:
    """The kind of a variant value: 'OBJECT<...>', 'ARRAY<...>', 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'BOOLEAN', 'VOID'..."""
    return F.schema_of_variant(_col(v))


def is_object(v: Column | str) -> Column:
    """True when the variant holds a JSON object (false for null and other kinds)."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column | str) -> Column:
    """True when the variant holds a JSON array (false for null and other kinds)."""
    return F.coalesce(variant_type(v).startswith("ARRAY"), F.lit(False))


def path(*keys: str | int) -> str:
    """A variant path from object keys and array positions, quoting keys safely."""
    out = "$"
    for k in keys:
        if isinstance(k, int):
            out += f"[{k}]"
        else:
            out += "['" + k.replace("'", "\\'") + "']"
    return out


def get(v: Column | str, keys: str | tuple | list, typ: str = "string") -> Column:
    """The value at ``keys`` cast to ``typ``; null when absent or not castable."""
    if isinstance(keys, str):
        keys = tuple(keys.split(".")) if keys else ()
    return F.try_variant_get(_col(v), path(*keys), typ)


def sub(v: Column | str, *keys: str | int) -> Column:
    """The variant at a path (still a variant)."""
    return F.try_variant_get(_col(v), path(*keys), "variant")


def variant_text(v: Column | str) -> Column:
    """A variant as text: strings unquoted, other scalars in their JSON spelling, containers as JSON."""
    v = _col(v)
    kind = variant_type(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(kind == "VOID", F.lit(None).cast("string"))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def text(v: Column | str, *keys: str | int) -> Column:
    """Text at a path as given: strings unquoted, JSON null or absent gives null."""
    return variant_text(sub(v, *keys))


def array(v: Column | str, *keys: str | int) -> Column:
    """The array at a path as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(_col(v), path(*keys), "array<variant>")


def object_entries(v: Column | str, *keys: str | int) -> Column:
    """The object at a path as ``map<string, variant>``; null when absent or not an object."""
    return F.try_variant_get(_col(v), path(*keys), "map<string,variant>")


# Numbers lose their spelling when JSON is parsed (2.50 becomes 2.5). Read exactly, they are kept as texts behind this mark.
_NUMBER_MARK = "\u0001"
# From the end of the last number on: everything up to the next one, with string tokens passed over as a whole.
_NEXT_NUMBER = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])"
)


def parse_exact(text: Column | str) -> Column:
    """JSON text to a variant whose numbers keep their spelling; read its texts with ``exact_text``."""
    return F.try_parse_json(F.regexp_replace(_col(text), _NEXT_NUMBER, '$1"\\\\u0001$2"'))


def exact_text(v: Column | str) -> Column:
    """An exactly parsed value as text: strings unquoted, numbers as written, lists and objects as compact JSON."""
    return F.regexp_replace(F.regexp_replace(variant_text(v), "^" + _NUMBER_MARK, ""), r'"\\u0001([^"]*)"', "$1")
