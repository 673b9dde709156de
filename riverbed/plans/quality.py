"""Type conformance and schema checks over landed user change payloads.

Payloads are parsed once to VARIANT; conversions are native expressions
(``riverbed.functions.lenient``), so a wrong shape becomes null instead of
failing a task, unless a job runs in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, StringType, StructType, TimestampType

from riverbed.catalog import read_table
from riverbed.functions import json as J
from riverbed.functions.declared import coerce, member, source_key
from riverbed.functions.lenient import (
    number_from_variant,
    to_bool_lenient,
    to_decimal_lenient,
    to_double_lenient,
    to_long_lenient,
    to_timestamp_lenient,
)
from riverbed.session import in_utc, run_folder


def _user_payloads(spark: SparkSession, root: str, objects_only: bool = False) -> DataFrame:
    feed = read_table(spark, root, "change_feed").filter(F.col("source_table") == "users")
    rows = feed.select("change_id", "payload").dropDuplicates(["change_id"]).withColumn("_v", J.parse("payload"))
    if objects_only:
        return rows.filter(J.is_object("_v"))
    return rows


@in_utc
def lenient_numbers(spark: SparkSession, root: str) -> DataFrame:
    """A score given as a JSON number or text, coerced to integer (truncated), double and decimal."""
    rows = _user_payloads(spark, root).filter(F.col("_v").isNotNull())
    text = number_from_variant(J.sub("_v", "score"))
    return rows.select(
        "change_id",
        to_long_lenient(text).alias("score_int"),
        to_double_lenient(text).alias("score_double"),
        to_decimal_lenient(text, 18, 2).alias("score_decimal"),
    )


@in_utc
def lenient_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Word and digit booleans in any case; an unknown word is null, not true."""
    rows = _user_payloads(spark, root).filter(F.col("_v").isNotNull())
    return rows.select("change_id", to_bool_lenient(J.sub("_v", "isVerified")).alias("is_verified"))


@in_utc
def lenient_datetimes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct change's cursor text parsed by the first format that fits, to a UTC instant."""
    feed = read_table(spark, root, "change_feed").select("change_id", "cursor_text").dropDuplicates(["change_id"])
    return feed.select("change_id", "cursor_text", to_timestamp_lenient("cursor_text").alias("parsed_ts"))


def _is_container(v: Column) -> Column:
    kind = J.variant_type(v)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def scalar_text(v: Column) -> Column:
    """Any exactly parsed JSON scalar as its text (strings unquoted); objects and arrays are a wrong shape (null)."""
    return F.when(~_is_container(v), J.exact_text(v))


def conform_users(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Coerce user payloads (column ``payload``, parsed as ``_v``) to the declared user schema.

    Lenient mode nulls wrong shapes: strings take any scalar, ``score`` takes
    numbers or numeric text, ``isVerified`` boolean words and digits,
    ``updatedAt`` instants by the first fitting format, ``address`` must be an
    object with a declared key, ``tags`` a list (a lone string becomes a
    one-element list). Unknown keys are dropped. Strict mode fails the run on
    the first wrong shape instead.
    """
    v = F.col("_v")
    # Texts come from a second reading that keeps the spelling of numbers.
    payloads = payloads.withColumn("_exact", J.parse_exact("payload"))
    given = F.col("_exact")
    addr = J.sub(v, "address")
    addr_ok = J.is_object(addr) & (J.sub(addr, "city").isNotNull() | J.sub(addr, "postalCode").isNotNull())
    tags = J.sub(v, "tags")
    tag_list = F.transform(J.array(given, "tags"), lambda e: scalar_text(e))
    tags_out = F.when(J.is_array(tags), tag_list).when(
        J.variant_type(tags) == "STRING", F.array(F.try_variant_get(tags, "$", "string"))
    )
    score_v = J.sub(v, "score")
    verified_v = J.sub(v, "isVerified")
    updated_v = J.sub(v, "updatedAt")
    cols = {
        "id": scalar_text(J.sub(given, "id")),
        "email": scalar_text(J.sub(given, "email")),
        "display_name": scalar_text(J.sub(given, "displayName")),
        "status": scalar_text(J.sub(given, "status")),
        "updated_at": to_timestamp_lenient(scalar_text(J.sub(given, "updatedAt"))),
        "score": to_double_lenient(number_from_variant(score_v)),
        "is_verified": to_bool_lenient(verified_v),
        "city": F.when(addr_ok, scalar_text(J.sub(given, "address", "city"))),
        "postal_code": F.when(addr_ok, scalar_text(J.sub(given, "address", "postalCode"))),
        "tags": tags_out,
    }
    out = payloads.select("change_id", *[c.alias(n) for n, c in cols.items()], "_v")
    if strict:
        def present(x: Column) -> Column:
            return x.isNotNull() & (J.variant_type(x) != "VOID")

        wrong = (
            v.isNull()
            | ~J.is_object(v)
            | (present(score_v) & F.col("score").isNull())
            | (present(verified_v) & F.col("is_verified").isNull())
            | (present(updated_v) & F.col("updated_at").isNull())
            | (present(addr) & ~addr_ok)
            | (present(tags) & F.col("tags").isNull())
        )
        # The check is folded into an output column so the optimizer cannot prune it.
        message = F.concat(F.lit("wrong shape in change "), F.col("change_id").cast("string"))
        out = out.withColumn("change_id", F.when(wrong, F.raise_error(message)).otherwise(F.col("change_id")))
    return out.drop("_v")


@in_utc
def conform_payload(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """User change payloads coerced to the declared user schema; a payload that does not parse gives nulls."""
    return conform_users(_user_payloads(spark, root), strict=strict)


ORDER_LINE = StructType([member("sku", StringType()), member("qty", IntegerType()), member("unitPrice", DecimalType(18, 2))])
ORDER_SCHEMA = StructType(
    [
        member("id", StringType()),
        member("user_id", StringType(), "userId"),
        member("amount", DecimalType(18, 2)),
        member("currency", StringType()),
        member("status", StringType()),
        member("updated_at", TimestampType(), "updatedAt"),
        member("lines", ArrayType(ORDER_LINE)),
    ]
)


def conform_strictly(rows: DataFrame, payload: str, schema: StructType, bad_field: str = "bad_field") -> DataFrame:
    """Type a JSON payload by a declared schema; a row that does not fit is bad as a whole.

    The other columns of ``rows`` are followed by those of the schema and by ``bad_field``:
    the payload's first member that does not fit, 'payload' if it is no JSON object, or
    null. A bad row has null in all columns of the schema.
    """
    kept = [c for c in rows.columns if c != payload]
    parsed = rows.select(*kept, J.parse_exact(payload).alias("_v"))
    parts = {f: coerce(J.sub("_v", source_key(f)), f.dataType) for f in schema.fields}
    bad = F.lit(None).cast("string")
    for field, (_, fits) in reversed(parts.items()):
        bad = F.when(~fits, F.lit(source_key(field))).otherwise(bad)
    checked = parsed.withColumn("_bad", F.when(~J.is_object("_v"), F.lit("payload")).otherwise(bad))
    values = [F.when(F.col("_bad").isNull(), value).alias(field.name) for field, (value, _) in parts.items()]
    return checked.select(*kept, *values, F.col("_bad").alias(bad_field))


@in_utc
def typed_orders_quarantine(spark: SparkSession, root: str, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Order payloads typed strictly by a declared schema, with the field that kept a row out.

    Good rows are written to the order table and bad ones, with their payload, apart from it.
    """
    feed = read_table(spark, root, "change_feed").filter("source_table = 'orders' AND op = 'upsert'")
    rows = feed.select("change_id", "payload").dropDuplicates(["change_id"]).withColumn("landed", F.col("payload"))
    typed = conform_strictly(rows, "payload", schema)
    # One pass writes both; a good row has no use for its landed text.
    typed = typed.withColumns({"landed": F.when(F.col("bad_field").isNotNull(), F.col("landed")), "quarantined": F.col("bad_field").isNotNull()})
    folder = run_folder(spark, "typed_orders")
    typed.write.partitionBy("quarantined").parquet(folder)
    return spark.read.schema(typed.schema).parquet(folder).drop("landed", "quarantined")


DECLARED_USER_PATHS = [
    "id",
    "email",
    "displayName",
    "status",
    "updatedAt",
    "score",
    "isVerified",
    "address",
    "address.city",
    "address.postalCode",
    "tags",
]


def object_paths(df: DataFrame, id_col: str, variant_col: str) -> DataFrame:
    """Every object-key path of each document, keys joined by '.', descending into objects only.

    Levels are expanded one at a time until no object is left (bounded by
    the documents' nesting depth); each level is a distributed explode of
    the previous level's objects, materialized once with a reliable
    checkpoint so later levels and the emptiness test do not recompute it.
    """
    from riverbed.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    level = df.select(id_col, F.lit(None).cast("string").alias("path"), F.col(variant_col).alias("_node"))
    found = []
    while True:
        entries = J.object_entries(F.col("_node"))
        kids = level.filter(J.is_object("_node")).select(id_col, "path", F.explode(entries).alias("_k", "_child"))
        kids = kids.select(
            id_col,
            F.when(F.col("path").isNull(), F.col("_k")).otherwise(F.concat_ws(".", "path", "_k")).alias("path"),
            F.col("_child").alias("_node"),
        ).checkpoint(eager=True)
        found.append(kids.select(id_col, "path"))
        level = kids.filter(J.is_object("_node"))
        if level.isEmpty():
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


@in_utc
def schema_drift(spark: SparkSession, root: str, declared: list[str] | None = None) -> DataFrame:
    """Payload paths the declared schema lacks ('extra') and declared paths never seen ('missing')."""
    declared = declared or DECLARED_USER_PATHS
    docs = _user_payloads(spark, root, objects_only=True)
    paths = object_paths(docs, "change_id", "_v").distinct()
    counts = paths.groupBy("path").agg(F.count("*").alias("payloads"))
    declared_df = spark.createDataFrame([(p,) for p in declared], "path string")
    extra = counts.join(declared_df, on="path", how="left_anti").withColumn("kind", F.lit("extra"))
    missing = (
        declared_df.join(counts, on="path", how="left_anti")
        .withColumn("kind", F.lit("missing"))
        .withColumn("payloads", F.lit(0).cast("long"))
    )
    return extra.select("path", "kind", "payloads").unionByName(missing.select("path", "kind", "payloads"))


LENIENT_BOOLEANS_SQL = """
WITH u AS (
  SELECT DISTINCT change_id, payload FROM change_feed
  WHERE source_table = 'users' AND json_valid(payload)
), v AS (
  SELECT change_id, json_type(payload, '$.isVerified') AS t, payload->>'$.isVerified' AS s FROM u
)
SELECT change_id,
  CASE WHEN t = 'BOOLEAN' THEN s = 'true'
       WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN
            CASE WHEN CAST(s AS DOUBLE) = 1 THEN true WHEN CAST(s AS DOUBLE) = 0 THEN false END
       WHEN t = 'VARCHAR' THEN
            CASE WHEN lower(trim(s)) IN ('t', 'true', 'y', 'yes', '1') THEN true
                 WHEN lower(trim(s)) IN ('f', 'false', 'n', 'no', '0') THEN false END
  END AS is_verified
FROM v
"""

LENIENT_NUMBERS_SQL = """
WITH u AS (
  SELECT DISTINCT change_id, payload FROM change_feed
  WHERE source_table = 'users' AND json_valid(payload)
), v AS (
  SELECT change_id,
    CASE WHEN json_type(payload, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
         THEN trim(payload->>'$.score') END AS s
  FROM u
), n AS (
  SELECT change_id, CASE WHEN regexp_matches(s, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN s END AS s FROM v
)
SELECT change_id, CAST(trunc(CAST(s AS DOUBLE)) AS BIGINT) AS score_int, CAST(s AS DOUBLE) AS score_double,
       CAST(s AS DECIMAL(18,2)) AS score_decimal
FROM n
"""

SCHEMA_DRIFT_SQL = """
WITH u AS (
  SELECT DISTINCT change_id, payload FROM change_feed
  WHERE source_table = 'users' AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
), k1 AS (
  SELECT change_id, unnest(json_keys(payload)) AS k, payload FROM u
), p1 AS (
  SELECT change_id, k AS path, json_extract(payload, '$."' || k || '"') AS node FROM k1
), k2 AS (
  SELECT change_id, path, unnest(json_keys(node)) AS k, node FROM p1 WHERE json_type(node) = 'OBJECT'
), p2 AS (
  SELECT change_id, path || '.' || k AS path, json_extract(node, '$."' || k || '"') AS node FROM k2
), k3 AS (
  SELECT change_id, path, unnest(json_keys(node)) AS k FROM p2 WHERE json_type(node) = 'OBJECT'
), allp AS (
  SELECT change_id, path FROM p1 UNION SELECT change_id, path FROM p2
  UNION SELECT change_id, path || '.' || k FROM k3
), c AS (SELECT path, count(DISTINCT change_id) AS payloads FROM allp GROUP BY path),
d(path) AS (VALUES ('id'), ('email'), ('displayName'), ('status'), ('updatedAt'), ('score'), ('isVerified'),
                   ('address'), ('address.city'), ('address.postalCode'), ('tags'))
SELECT path, 'extra' AS kind, payloads FROM c WHERE path NOT IN (SELECT path FROM d)
UNION ALL
SELECT path, 'missing' AS kind, CAST(0 AS BIGINT) AS payloads FROM d WHERE path NOT IN (SELECT path FROM c)
"""
