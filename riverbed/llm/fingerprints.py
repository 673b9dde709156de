"""Document fingerprints as Merkle trees.

A text is a tree: sections (parted by blank lines) of paragraphs (lines) of short
runs of characters. Every node has a hash: a leaf that of its characters, a branch
that of its children's hashes. Equal roots mean equal texts; where roots differ, the
branches that differ lead to the edited sections and paragraphs without a look at the
rest. The share of equal leaves measures how much two texts have in common.

Everything is built from SQL functions and runs without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.catalog import read_table

# A leaf of 16 characters or more ends after a space that follows an e or s, or after 64 characters without one.
# So leaves line up again after an edit.
_LEAF = r"(?s).{16,64}?(?:(?<=[es])\s|\z)|.{1,64}"
_LEAF_CODE = 4


def _leaf_codes(paragraph: Column) -> Column:
    """A code of four characters (24 bits of MD5 in base 64) for each leaf; an empty paragraph has one."""
    leaves = F.regexp_extract_all(paragraph, F.lit(_LEAF), F.lit(0))
    leaves = F.when(paragraph == "", F.array(F.lit(""))).otherwise(leaves)
    return F.transform(leaves, lambda leaf: F.substring(F.base64(F.unhex(F.md5(leaf.cast("binary")))), 1, _LEAF_CODE))


def merkle_tree(text: Column) -> Column:
    """The tree of a text (null counts as empty) as a struct.

    ``root`` is the SHA-256 over the sections' hashes, ``sections`` an array of
    (hash, paragraphs), ``paragraphs`` an array of (hash, leaves), and ``leaves``
    the codes of the paragraph's runs of characters, joined.
    """

    def paragraph(line: Column) -> Column:
        return F.struct(F.sha2(line, 256).alias("hash"), F.array_join(_leaf_codes(line), "").alias("leaves"))

    def section(part: Column) -> Column:
        return F.transform(F.split(part, "\n", -1), paragraph)

    parts = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section)
    sections = F.transform(parts, lambda p: F.struct(F.sha2(F.array_join(F.transform(p, lambda x: x["hash"]), ""), 256).alias("hash"), p.alias("paragraphs")))
    return sections


def root_hash(sections: Column) -> Column:
    """The hash that stands for the whole tree."""
    return F.sha2(F.array_join(F.transform(sections, lambda s: s["hash"]), ""), 256)


def leaf_string(sections: Column) -> Column:
    """All leaf codes of a tree in page order."""
    return F.array_join(F.transform(sections, lambda s: F.array_join(F.transform(s["paragraphs"], lambda p: p["leaves"]), "")), "")


def fingerprint(text: Column) -> Column:
    """A text's fingerprint as one string: the root's hash, a colon, and the leaf codes."""
    return F.transform(F.array(merkle_tree(text)), lambda s: F.concat(root_hash(s), F.lit(":"), leaf_string(s)))[0]


def likeness(left: Column, right: Column) -> Column:
    """Share of leaves that two fingerprints have in common, from 0 to 1; 1 only for equal texts."""

    def leaves(code: Column) -> Column:
        return F.regexp_extract_all(F.substring(code, 66, 1 << 30), F.lit(f"(?s).{{{_LEAF_CODE}}}"), F.lit(0))

    def share(pair: Column) -> Column:
        # Both lists are reduced to distinct codes, so a line that a text repeats counts once.
        a, b = pair["a"], pair["b"]
        return F.lit(2.0) * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))

    pair = F.struct(F.array_distinct(leaves(left)).alias("a"), F.array_distinct(leaves(right)).alias("b"))
    found = F.transform(F.array(pair), share)[0]
    return F.when(left == right, F.lit(1.0)).otherwise(F.least(found, F.lit(1 - 1e-9)))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Where two trees differ: (section, paragraph) positions from 0, down the differing branches only.

    Positions that only one of the texts has count as changed.
    """
    sections = F.sequence(F.lit(0), F.greatest(F.size(left), F.size(right)) - 1)

    def inside(s: Column) -> Column:
        a, b = F.get(left, s), F.get(right, s)
        places = F.sequence(F.lit(0), F.greatest(F.coalesce(F.size(a["paragraphs"]), F.lit(0)), F.coalesce(F.size(b["paragraphs"]), F.lit(0))) - 1)
        changed = F.filter(places, lambda p: ~F.get(a["paragraphs"], p)["hash"].eqNullSafe(F.get(b["paragraphs"], p)["hash"]))
        return F.transform(changed, lambda p: F.struct(s.alias("section"), p.alias("paragraph")))

    differing = F.filter(sections, lambda s: ~F.get(left, s)["hash"].eqNullSafe(F.get(right, s)["hash"]))
    return F.flatten(F.transform(differing, inside))


def with_next_text(docs: DataFrame, id_col: str, text_col: str, next_col: str = "next_text", parts: int | None = None) -> DataFrame:
    """Add the text of the next document by ascending id; the last one is followed by the first.

    The ids are cut into ranges, each of which also gets the first document of
    the next range, so every document finds its successor in its own range and
    each text is shuffled once.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)]).cast("array<double>")
    bounds = docs.agg(F.percentile_approx(id_col, shares, 10_000)).first()[0] if parts > 1 else []
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds or []))]).cast("array<bigint>")
    piece = F.when(F.col(id_col).isNull(), -1).otherwise(F.size(F.filter(bounds, lambda b: b < F.col(id_col))))
    ranged = docs.withColumn("_piece", piece).withColumn("_order", F.md5(F.coalesce(F.col(text_col), F.lit(""))))

    # One row per range: its first document, which also ends the range before.
    first = ranged.groupBy("_piece").agg(F.min(F.struct(F.col(id_col).alias("id"), F.col("_order").alias("order"))).alias("first"))
    before = F.coalesce(F.lag("_piece").over(Window.orderBy("_piece")), F.max("_piece").over(Window.partitionBy()))
    first = first.select(F.col("_piece").alias("_from"), "first", before.alias("_to"))
    found = ranged.join(F.broadcast(first), (F.col("_piece") == F.col("_from")) & F.col(id_col).eqNullSafe(F.col("first.id")) & (F.col("_order") == F.col("first.order")))
    followers = found.groupBy("_to").agg(F.first(text_col).alias(text_col)).withColumnRenamed("_to", "_piece")

    order = Window.partitionBy("_piece").orderBy("_last", F.col(id_col).asc_nulls_first(), "_order")
    both = ranged.withColumn("_last", F.lit(0)).unionByName(followers.withColumn("_last", F.lit(1)), allowMissingColumns=True)
    return both.withColumn(next_col, F.lead(text_col).over(order)).filter("_last = 0").drop("_piece", "_order", "_last")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited copy and of the next document.

    In the edited copy the last quarter of the text is replaced by as many
    characters from the start of the next document.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_text(documents, "doc_id", "text")
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    prints = pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"),
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
