"""Allow or block web addresses by rules, and by what the rules' own verdicts teach.

A list of (host, path) rules decides the addresses that it fits. Their verdicts are
labels: FP-growth finds combinations of address tokens (parts of the host and of the
path) that go along with a verdict, and the combinations that are
frequent and reliable enough judge the addresses that no rule fits. An address is
looked up by its tokens in an inverted index of the learned combinations, so it meets
only combinations that share a token with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.scratch import Scratch


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, and for the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


#: The site list of the landed pages.
PAGE_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), else null; the earlier one of two equally long ones."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: each part of the host, its last two parts, and each part of the path with its place."""
    labels = F.split(host, r"\.")
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    site = F.when(F.size(labels) > 1, F.concat(F.lit("site:"), F.array_join(F.slice(labels, -2, 2), ".")))
    tokens = F.concat(
        F.transform(F.filter(labels, lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x)),
        F.array(site),
        F.transform(parts, lambda p, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), p)),
    )
    return F.array_distinct(F.array_compact(tokens))


def _twins(labelled: DataFrame, min_support: float) -> DataFrame:
    """One row: ``spare``, the frequent tokens that always stand beside an earlier one, and ``twins``, the groups (token, all) of such tokens."""
    least = min_support * labelled.count()
    entries = labelled.select("tokens", F.xxhash64(F.monotonically_increasing_id()).alias("row")).select(F.explode("tokens").alias("token"), "row")
    # Tokens of the same rows have the same count and the same digest of their rows.
    places = entries.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor("row").alias("rows")).filter(F.col("n") >= least)
    groups = places.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("all")).filter(F.size("all") > 1)
    spare = F.flatten(F.collect_list(F.slice("all", 2, F.size("all")))).alias("spare")
    return groups.agg(spare, F.map_from_entries(F.collect_list(F.struct(F.get("all", F.lit(0)), "all"))).alias("twins"))


def _with_twins(tokens: Column, twins: Column) -> Column:
    """All combinations that arise from one when its tokens are replaced by their twins."""

    def longer(done: Column, token: Column) -> Column:
        choices = F.coalesce(F.try_element_at(twins, token), F.array(token))
        return F.flatten(F.transform(done, lambda d: F.transform(choices, lambda c: F.array_append(d, c))))

    return F.aggregate(tokens, F.array(F.array().cast("array<string>")), longer)


def learned_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9, parts: int | None = None) -> DataFrame:
    """Token combinations that predict a verdict: (tokens, verdict, confidence, support).

    ``labelled`` has the columns ``tokens`` (distinct strings) and ``verdict``.
    A combination is kept if at least ``min_support`` of the rows have it with the
    verdict, if ``min_confidence`` of the rows with the tokens have that verdict,
    and if no smaller part of it is as reliable.
    """
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    # The parts of a path that many addresses share would double the combinations one by one, and say the same.
    twins = F.broadcast(_twins(labelled, min_support))
    baskets = labelled.crossJoin(twins).select(F.concat(F.array_except("tokens", "spare"), F.array(verdict)).alias("items"))
    growth = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if parts:
        growth = growth.setNumPartitions(parts)
    rules = growth.fit(baskets).associationRules
    to_verdict = F.get("consequent", F.lit(0)).startswith("verdict:") & ~F.exists("antecedent", lambda t: t.startswith("verdict:"))
    rules = rules.filter(to_verdict).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.get("consequent", F.lit(0)), len("verdict:") + 1, 1 << 20).alias("verdict"),
        "confidence",
        "support",
    )
    # A longer combination adds nothing if one of its parts is as reliable for the same verdict.
    short = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("v"), F.col("confidence").alias("c"))
    implied = (
        (F.col("v") == F.col("verdict"))
        & (F.col("c") >= F.col("confidence"))
        & (F.size("part") < F.size("tokens"))
        & (F.size(F.array_except("part", "tokens")) == 0)
    )
    first = rules.withColumn("token", F.explode("tokens"))
    short = short.withColumn("token", F.get("part", F.lit(0)))
    redundant = first.join(short, (first["token"] == short["token"]) & implied).select("tokens", "verdict").distinct()
    rules = rules.join(redundant, ["tokens", "verdict"], "left_anti").crossJoin(twins)
    rules = rules.withColumn("tokens", F.explode(_with_twins(F.col("tokens"), F.col("twins"))))
    return rules.select(F.array_sort("tokens").alias("tokens"), "verdict", "confidence", "support")


def judge_urls(
    urls: DataFrame,
    rules: Sequence[UrlRule],
    url_col: str = "url",
    default: str = "allow",
    min_support: float = 0.01,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rule`` is the longest rule that fits (host and path joined), else null. The
    verdict is that rule's; without one, the verdict of the most reliable learned
    combination (then the more frequent, the longer, the first by its tokens); and
    ``default`` if none applies. A null address, one without ``://`` and a table
    without any labelled row get the default. Existing columns with those four
    names are replaced.
    """
    scratch = Scratch(urls.sparkSession, "url_rules")
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = urls.select(*kept, host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_fit", matching_rule(F.col("host"), F.col("path"), rules))

    tokens = url_tokens(F.col("host"), F.col("path"))
    labelled = judged.filter("_fit is not null").select(tokens.alias("tokens"), F.col("_fit.verdict").alias("verdict"))
    learned = scratch.write(learned_rules(labelled, min_support, min_confidence))

    # Addresses with the same tokens of learned combinations are judged once, so a site with very many pages is a few rows here.
    telling = learned.select(F.explode("tokens").alias("token")).agg(F.collect_set("token").alias("_telling"))
    open_tokens = F.when(F.col("_fit").isNull(), F.array_sort(F.array_intersect(tokens, F.col("_telling"))))
    judged = judged.crossJoin(F.broadcast(telling)).withColumn("_open", open_tokens)
    unknown = judged.filter("_open is not null").select(F.col("_open").alias("tokens")).distinct()
    index = learned.select(F.get("tokens", F.lit(0)).alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    hits = unknown.withColumn("token", F.explode("tokens")).join(index, "token").filter(F.size(F.array_except("needed", "tokens")) == 0)
    strength = F.struct("confidence", "support", F.size("needed"), F.array_join("needed", " "))
    verdicts = scratch.write(hits.groupBy(F.col("tokens").alias("_tokens")).agg(F.max_by("verdict", strength).alias("_learned")))

    joined = judged.join(verdicts, F.col("_open") == F.col("_tokens"), "left")
    verdict = F.coalesce("_fit.verdict", "_learned", F.lit(default))
    return joined.select(*kept, "host", "path", F.col("_fit.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the address of every landed page, by the site list and the combinations learned from it."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
