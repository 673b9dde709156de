"""Landed API response pages: one row per fetch, with the raw body.

Pages come from paged reads of many sources (CRM objects, OData entity sets,
sheets, analytics reports, usage series, search results, HR users, survey
responses, timesheets). These operators rebuild the reads from the landed
pages and turn page bodies into record rows; everything stays row-local
(JSON is parsed to VARIANT per page) except where a per-key ordering or a
latest-version choice needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riverbed.functions import json as J
from riverbed.operators.ordered import latest_per_key, with_neighbours

# Envelope paths that may hold a page's records, tried in this order.
RECORD_PATHS = [("results",), ("value",), ("d", "results"), ("items",), ("result", "responses")]


def ok_pages(pages: DataFrame, source: str | None = None) -> DataFrame:
    """Pages fetched with status 200 and a body, optionally of one source."""
    out = pages.filter((F.col("status_code") == 200) & F.col("body").isNotNull())
    if source is not None:
        out = out.filter(F.col("source") == source)
    return out


def parsed_pages(pages: DataFrame, source: str | None = None, exact: bool = False) -> DataFrame:
    """OK pages with the body parsed to VARIANT in ``_body`` (null when it does not parse).

    With ``exact`` numbers keep their spelling and are read with ``exact_text``.
    """
    return ok_pages(pages, source).withColumn("_body", (J.parse_exact if exact else J.parse)("body"))


def drain_chains(pages: DataFrame) -> DataFrame:
    """Pages of each (source, work_key) read in page order, cut at the first repeated page.

    A page whose body equals the previous kept page's body ends the chain:
    it and all later pages of the work key are dropped. The previous kept
    page is always the previous page (pages before the cut are all kept), so
    a repeat is found by comparing each page with its predecessor; bodies are
    compared through a SHA-256 digest to keep the shuffle narrow.
    """
    keys = ["source", "work_key"]
    ok = ok_pages(pages)
    # Only keys, order and a digest go through the ordering step; bodies stay put.
    rows = ok.select(*keys, "page_no", "page_id", F.sha2(F.col("body"), 256).alias("_digest"))
    linked = with_neighbours(rows, keys, ["page_no", "page_id"], ["_digest"], prev=True, next=False)
    repeats = linked.filter(F.col("has_prev") & (F.col("prev__digest") == F.col("_digest")))
    cuts = repeats.groupBy(*keys).agg(F.min(F.struct("page_no", "page_id")).alias("_cut"))
    with_cut = rows.join(cuts, on=keys, how="left")
    kept = with_cut.filter(F.col("_cut").isNull() | (F.struct("page_no", "page_id") < F.col("_cut"))).select("page_id")
    return ok.join(kept, on="page_id", how="left_semi")


def page_records(pages: DataFrame, observation: Observation | None = None, exact: bool = False) -> DataFrame:
    """One row per record of each OK page: ``record_index`` and the record as ``_rec`` (VARIANT).

    A body that is an array holds the records itself; otherwise the first of
    ``results``, ``value``, ``d.results``, ``items``, ``result.responses``
    holding an array does. Bodies with none, or that do not parse, give no
    rows; with an ``observation`` the unparsable pages are counted.
    """
    parsed = parsed_pages(pages, exact=exact)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.when(F.col("_body").isNull(), 1)).alias("unparsable_pages"),
            F.count(F.lit(1)).alias("pages"),
        )
    candidates = [F.when(J.is_array("_body"), J.array("_body"))] + [J.array("_body", *p) for p in RECORD_PATHS]
    records = F.coalesce(*candidates)
    # The same records as JSON text in the body's own spelling (key order and number forms kept).
    raw_paths = [F.when(J.is_array("_body"), F.col("body"))] + [
        F.when(J.array("_body", *p).isNotNull(), F.get_json_object("body", "$." + ".".join(p))) for p in RECORD_PATHS
    ]
    raw = F.from_json(F.coalesce(*raw_paths), "array<string>")
    zipped = F.arrays_zip(records.alias("rec"), raw.alias("raw"))
    exploded = parsed.select("*", F.posexplode(zipped).alias("record_index", "_z"))
    return exploded.select(
        *parsed.columns,
        F.col("record_index").cast("int").alias("record_index"),
        F.col("_z.rec").alias("_rec"),
        # A record that is a text keeps its quotes; the array reader above drops them.
        F.when(J.variant_type("_z.rec") == "STRING", F.to_json(F.col("_z.rec")))
        .otherwise(F.coalesce(F.col("_z.raw"), F.to_json(F.col("_z.rec"))))
        .alias("_raw"),
    )


def latest_records(
    records: DataFrame,
    keys: Sequence[str],
    version: Sequence[Column],
    payload: Column,
) -> DataFrame:
    """The latest version of each keyed record; its payload comes back as VARIANT in ``_rec``.

    ``version`` columns are compared left to right (nulls lowest). The
    payload travels as JSON text because VARIANT is not orderable.
    """
    staged = records.select(*keys, *[c.alias(f"_o{i}") for i, c in enumerate(version)], F.to_json(payload).alias("_json"))
    order = [f"_o{i}" for i in range(len(version))]
    latest = latest_per_key(staged, keys, order, ["_json"])
    return latest.withColumn("_rec", F.parse_json("_json")).drop("_json")


def odata_parents(pages: DataFrame) -> DataFrame:
    """Parent entities of OData pages, one per Id, from the latest page holding it.

    The latest page is the one with the greatest (fetched_at, page_id); the
    first occurrence within that page wins.
    """
    parents = parsed_pages(pages, "odata").select(
        "page_id", "fetched_at", F.posexplode(J.array("_body", "value")).alias("_pos", "_p")
    )
    parents = parents.withColumn("parent_id", F.try_variant_get("_p", "$.Id", "bigint")).filter(
        F.col("parent_id").isNotNull()
    )
    version = [F.col("fetched_at"), F.col("page_id"), -F.col("_pos")]
    return latest_records(parents, ["parent_id"], version, F.col("_p")).withColumnRenamed("_rec", "_parent")


def snake_case_json(text: Column) -> Column:
    """Rename every object key in JSON text to snake_case, at any depth.

    A '_' goes before an upper-case letter that follows a lower-case letter
    or digit, spaces become '_', then the key is lower-cased. String tokens
    are matched left to right, so text inside values is never mistaken for
    a key; only tokens followed by ':' are renamed.
    """
    # Possessive quantifiers read long values without recursion.
    token = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*:?'
    tokens = F.regexp_extract_all(text, F.lit(token), 0)
    between = F.split(text, token, -1)

    def rename(tok: Column) -> Column:
        inner = F.regexp_extract(tok, r'^"([^"\\]*+(?:\\.[^"\\]*+)*+)"\s*:$', 1)
        snake = F.lower(F.regexp_replace(F.regexp_replace(inner, r"([a-z0-9])([A-Z])", "$1_$2"), " ", "_"))
        return F.when(tok.rlike(r":$"), F.concat(F.lit('"'), snake, F.lit('":'))).otherwise(tok)

    renamed = F.transform(tokens, rename)
    padded = F.concat(renamed, F.array(F.lit("")))
    return F.array_join(F.zip_with(between, padded, lambda a, b: F.concat(a, b)), "")
