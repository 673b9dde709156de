"""Groups of equal texts, found by progressive refinement.

Texts are first told apart by their length, then by a hash of their beginning, and only
texts that still have a possible partner are hashed in full. The keys that occur more
than once are kept as a bitmap of fixed size over hashed keys, which every task can
hold. Two keys that share a bit only send a text on to the next step in vain, so the
groups are exact whatever the number of documents.

Texts never move between tasks. The rows that do are an id, a full hash and one of many
salts, so that the copies of one text are spread over tasks however many they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.scratch import Scratch

_SLOTS = 1 << 26  # bits of a bitmap, 8 MB
_PREFIX = 256
_SALTS = 1024


def normal_spaces(text: Column) -> Column:
    """The text with every stretch of white space (U+0020 and U+0009 to U+000D) as one space; null as empty text."""
    # Single spaces, by far the most frequent case, are left alone.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _slot(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(_SLOTS)) + 1


def _repeated(rows: DataFrame, slot: Column) -> DataFrame:
    """The slots that several rows fall into, as bitmaps: at most 2,048 rows of 4 KB."""
    often = rows.groupBy(slot.alias("slot")).count().filter("count > 1")
    return often.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def _with_partner(rows: DataFrame, slot: Column, bitmaps: DataFrame, out: str) -> DataFrame:
    """Add ``out``: whether a row's slot is among the repeated ones."""
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.expr("_byte >> _shift & 1") == 1, F.lit(False))
    joined = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
    marked = joined.select(*[F.col(c) for c in rows.columns], byte.alias("_byte"), (place % 8).cast("int").alias("_shift"))
    return marked.select(*rows.columns, found.alias(out))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``id_col``, the columns of ``carry``, ``keep_id``, ``group_size`` and ``kept``.

    Documents are equal if their texts are, after every stretch of white space became
    one space; a null text counts as an empty one. ``keep_id`` is the smallest id among
    the equal documents and ``group_size`` their number. Rows that repeat an id and its
    text all count and are all marked as kept, if the id is the smallest. A null id is
    larger than any other and kept only in a group of null ids. An empty table gives an
    empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact_duplicates")
    source = docs.select(F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *carry).alias("more"), normal_spaces(F.col(text_col)).alias("text"))
    length, start = F.length("text"), F.xxhash64(F.substring("text", 1, _PREFIX))

    facts = scratch.write(source.select(length.alias("length"), start.alias("start")))
    lengths = scratch.write(_repeated(facts, _slot(F.col("length"))))
    open_facts = _with_partner(facts, _slot(F.col("length")), lengths, "open").filter("open")
    starts = scratch.write(_repeated(open_facts, _slot(F.col("length"), F.col("start"))))

    open_texts = _with_partner(source.withColumns({"length": length, "start": start}), _slot(F.col("length"), F.col("start")), starts, "open")
    salt = F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int")
    hashed = scratch.write(open_texts.select("id", "more", F.when(F.col("open"), F.unhex(F.sha2("text", 256))).alias("hash"), salt.alias("salt")))

    # Each salt's share of a group is counted first; the group's result then goes back to the salts that it has.
    shares = hashed.filter("hash is not null").groupBy("hash", "salt").agg(F.min("id").alias("keep_id"), F.count("*").alias("size"))
    groups = shares.groupBy("hash").agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size"), F.collect_list("salt").alias("salts"))
    groups = groups.select("hash", "keep_id", "group_size", F.explode("salts").alias("salt"))
    shared = hashed.join(groups, ["hash", "salt"]).select("id", "more", "keep_id", "group_size")
    single = hashed.filter("hash is null").select("id", "more", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    rows = shared.unionByName(single)
    carried = [F.col("more")[c].alias(c) for c in carry]
    return rows.select(F.col("id").alias(id_col), *carried, "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stands for all equal ones, their number, and a digest of the text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    documents = documents.withColumn("text_sha256", F.sha2(normal_spaces(F.col("text")), 256))
    found = exact_duplicates(documents, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The same result in plain SQL, used by the tests.
DOCUMENT_COPIES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM hashed WINDOW w AS (PARTITION BY text_sha256)
"""
