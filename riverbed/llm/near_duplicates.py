"""Near-duplicate documents by bottom-k MinHash sketches.

A document is the set of its distinct word shingles, each hashed once. Two
documents are linked when their sets overlap enough (Jaccard similarity), and
linked documents form groups, of which the one with the smallest id is kept.

1. **Sketches.** One hash function serves for everything: the k smallest hashes
   of a set are its sketch. Texts with equal sets are one class from here on.
2. **Inverted lists.** Similar sets share most of their sketch, so they also
   share one of the values that remain when each sketch is reduced to its
   rarest ones. Only those values are indexed. Values of a passage that many
   documents repeat are the common ones, so they drop out unless the passage is
   most of a document.
3. **Candidates.** In a list whose members are nearly all alike, comparing all
   pairs would be quadratic and useless: the group is connected once each member
   is linked to one of them. So each list first compares its members with one
   hub, in a few rounds with changing hubs. Afterwards only pairs whose members
   are still in different groups are left. Members that resemble the first hub
   are then described by their differences from it: two of them can be linked
   only if they share enough differences, so only those that share a rare one
   meet (``_meeting``). The others are described by their whole shingle sets and
   meet in the same way, so no link between two groups is lost.
4. **Verification.** The sketch of a union estimates the similarity of each
   candidate pair and drops the clearly different ones. The others are compared
   on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.components import connect
from riverbed.llm.scratch import Scratch

_SKETCH = 64
_HUB_ROUNDS = 3
# From this similarity to its hub on, a text meets others by their differences from the hub only.
_NEAR_HUB = 0.7
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_CACHED_WORDS = 300_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _FACTORS[1]
    x = (x ^ (x >> np.uint64(27))) * _FACTORS[2]
    return x ^ (x >> np.uint64(31))


class _Words(dict):
    """Hashes of words; the first ones met, which are the common ones, are remembered."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value


def shingle_hashes(text: str | None, width: int, words: dict) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles of ``width`` words.

    A to Z are lower-cased, and words end at ASCII white space. A text with
    fewer words is one shingle; a text without words has none.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    count = max(len(tokens) - width + 1, 1)
    rolled = np.full(count, min(len(tokens), width), np.uint64)
    for place in range(min(width, len(tokens))):
        rolled = _mixed(rolled * _FACTORS[0] + hashes[place : place + count])
    return np.unique(rolled)


def _sketches(width: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        words = _Words()
        for batch in batches:
            counts, sets, sketches = [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), width, words)
                counts.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                sketches.append(shingles[:size].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
            values = np.concatenate([*sketches, np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.ListArray.from_arrays(offsets, values)],
                ["id", "n_shingles", "shingle_set", "sketch"],
            )

    return run


def _least_shared(size: int, similarity: float) -> int:
    """How many of ``size`` sketch values two sets of the given similarity share at least.

    The values of the union's sketch are shared independently with that
    probability; six and a half standard deviations leave about one pair in ten
    thousand million below the bound.
    """
    union = 2 * size / (1 + similarity)
    missed = union * (1 - similarity) + 6.5 * (union * similarity * (1 - similarity)) ** 0.5
    return max(1, int(size - missed))


def _rarest_values(classes: DataFrame, size: int, similarity: float) -> DataFrame:
    """Index entries (value, id, central): the rarest sketch values of each class of texts, of those that several classes have.

    ``central`` is the part of the sketch that other classes have, too; it is
    largest for a text that the others are edits of.

    If two sketches share m values, they share one within the first size - m + 1
    values of each in any common order. For a set smaller than its sketch the
    sketch is the whole set, and m follows from the similarity exactly.
    """
    # So small that the sketch of any partner is its whole set, too.
    whole = F.col("n_shingles") <= F.lit(size * similarity)
    # Of n values, a similar set has similarity * n at least.
    prefix = F.when(whole, F.col("n_shingles") - F.ceil(F.col("n_shingles") * similarity - 1e-9) + 1)
    prefix = prefix.otherwise(size - _least_shared(size, similarity) + 1)
    common = _by_rarity(classes.select("id", "n_shingles", F.col("sketch").alias("values")), "id", "n_shingles")
    kept = common.select("id", "common", (F.size("common") / (F.size("common") + F.col("alone"))).alias("central"), (prefix - F.col("alone")).cast("int").alias("kept"))
    kept = kept.filter("kept > 0").select(F.explode(F.slice("common", 1, F.col("kept"))).alias("entry"), "id", "central")
    return kept.select("entry.value", "id", "central")


def _by_rarity(sets: DataFrame, *keys: str) -> DataFrame:
    """Each set's values that other sets have, too, the rarest first: (keys, alone, common array of (texts, value)).

    ``alone`` counts the values that no other set has. They come first in the
    order, and are never matched. Sets that have no others are left out.
    """
    entries = sets.select(*keys, F.size("values").alias("total"), F.explode("values").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("texts")).filter("texts > 1")
    common = entries.join(shared, "value").groupBy(*keys, "total").agg(F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("common"))
    return common.select(*keys, (F.col("total") - F.size("common")).alias("alone"), "common")


def _overlap(similarity_percent: int, width: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        last_text, last = None, None
        for batch in batches:
            kept = []
            for left, right in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                left = left.as_py()
                if last_text != left:
                    last_text, last = left, shingle_hashes(left, width, words)
                other = shingle_hashes(right.as_py(), width, words)
                both = len(np.intersect1d(last, other, assume_unique=True))
                kept.append(100 * both >= similarity_percent * (len(last) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _estimated(pairs: DataFrame, classes: DataFrame, size: int, similarity: float) -> DataFrame:
    """Drop pairs whose union sketch puts them clearly below the similarity, or whose set sizes rule it out."""
    side = classes.select("id", "n_shingles", "sketch")
    both = pairs.join(side.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("s_a")), "a")
    both = both.join(side.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("s_b")), "b")
    both = both.filter(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * similarity - 1e-6)

    @F.pandas_udf("boolean")
    def likely(left: pd.Series, right: pd.Series) -> pd.Series:
        result = []
        for a, b in zip(left, right, strict=True):
            a, b = a.view(np.uint64), b.view(np.uint64)
            union = np.union1d(a, b)[:size]
            share = len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)
            result.append(share >= similarity - 6.5 * (similarity * (1 - similarity) / len(union)) ** 0.5)
        return pd.Series(result, dtype=bool)

    return both.filter(likely("s_a", "s_b")).select("a", "b")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b, text_a, text_b); texts are read again for the documents in question only."""
    right = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = right.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b")


def _hubs(entries: DataFrame, turn: int) -> DataFrame:
    """One member (value, hub, hub_component) of each list that is not yet in one group: first the most central, later any other."""
    first = -F.col("central") if turn == 0 else F.lit(0.0)
    order = F.struct(first.alias("first"), F.xxhash64(F.lit(turn), "id").alias("order"), "id", "component")
    hubs = entries.groupBy("value").agg(F.min(order).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high"))
    return hubs.filter(F.col("low") != F.col("high")).select("value", "hub.id", "hub.component").toDF("value", "hub", "hub_component")


def _hub_pairs(entries: DataFrame, turn: int) -> DataFrame:
    """Each list's members paired with one of them, where the two are not yet in one group."""
    pairs = entries.join(_hubs(entries, turn), "value").filter(F.col("component") != F.col("hub_component"))
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _open(entries: DataFrame) -> DataFrame:
    """The members (id) of lists that are not yet in one group."""
    groups = entries.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return entries.join(groups.filter(F.col("low") != F.col("high")), "value", "left_semi").select("id").distinct()


def _whole_sets(similarity_percent: int, width: int):
    """Describe texts like ``_differences`` does, with an empty hub: all shingles are new."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("id"), batch.column("text"), strict=True):
                own = shingle_hashes(text.as_py(), width, words)
                if len(own):
                    # A linked text has at least this part of them, too.
                    kept = len(own) + (-similarity_percent * len(own)) // 100 + 1
                    x = similarity_percent * len(own)
                    rows.append((None, name.as_py(), _set_number(own), None, x, x, kept, kept, own.view(np.int64)))
            yield _described(rows)

    return run


def _set_number(values: np.ndarray) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(values.tobytes()) >> 1


def _described(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_DIFFERENCES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _DIFFERENCES.values(), strict=True)], list(_DIFFERENCES))


def _differences(similarity_percent: int, width: int, least: float):
    """Describe each text b by the shingles that only it or only its hub a has, if the two are ``least`` alike.

    Let m shingles of the hub be missing in a text and d be new in it, and let
    x = m + similarity * d. The text is linked to a hub of h shingles if x is at
    most (1 - similarity) * h. Two texts are linked if they share at least
    (x1 + x2 - (1 - similarity) * h) / (1 + similarity) differences. If neither
    is linked to the hub, that is more than x / (1 + similarity) for both, and
    so it is for a linked text and a partner that is not. ``short`` and ``long``
    say how many differences, in any common order, hold a shared one then:
    ``long`` is for a text without a link that meets a linked one. ``x`` and
    ``beyond``, by which x exceeds its bound for a link, are in hundredths.
    """
    both_percent = 100 + similarity_percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        last_text, hub = None, None
        for batch in batches:
            rows = []
            for a, b, left, right in zip(*(batch.column(c) for c in ("a", "b", "text_a", "text_b")), strict=True):
                left = left.as_py()
                if last_text != left:
                    last_text, hub = left, shingle_hashes(left, width, words)
                own = shingle_hashes(right.as_py(), width, words)
                changed = np.setxor1d(hub, own, assume_unique=True)
                both = (len(hub) + len(own) - len(changed)) // 2
                alike = both / (both + len(changed))
                if alike < least:
                    continue
                x = 100 * (len(hub) - both) + similarity_percent * (len(own) - both)
                beyond = x - (100 - similarity_percent) * len(hub)
                short = len(changed) - x // both_percent
                long = len(changed) - max(1, -(-beyond // both_percent)) + 1 if beyond > 0 else short
                values = _mixed(changed + _mixed(np.full(1, a.as_py(), np.int64).view(np.uint64))).view(np.int64)
                rows.append((a.as_py(), b.as_py(), _set_number(values), alike, x, beyond, short, max(long, short), values))
            yield _described(rows)

    return run


_DIFFERENCES = {
    "hub": pa.int64(),
    "id": pa.int64(),
    "changes": pa.int64(),
    "alike": pa.float64(),
    "x": pa.int64(),
    "beyond": pa.int64(),
    "short": pa.int64(),
    "long": pa.int64(),
    "values": pa.list_(pa.int64()),
}


def _meeting(differences: DataFrame, groups: DataFrame, similarity_percent: int) -> DataFrame:
    """Pairs of texts in different groups that share one of their rarest differences from a hub, with enough others to follow."""
    keys = ["id", "changes", "x", "beyond", "short", "long"]
    common = _by_rarity(differences.select(*keys, "values"), *keys)
    entries = common.select(*keys, "alone", F.size("common").alias("size"), F.posexplode("common").alias("place", "entry"))
    place = F.col("alone") + F.col("place")
    entries = entries.filter(place < F.col("long"))
    entries = entries.select("entry.value", "id", "x", "beyond", (place < F.col("short")).alias("early"), (F.col("size") - F.col("place")).alias("left"))
    entries = entries.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    other = entries.filter("beyond > 0").select("value", *(F.col(c).alias(f"other_{c}") for c in ("id", "beyond", "early", "left", "component")))
    # The first difference that two texts share leaves room for as many as a link needs.
    enough = F.col("x") + F.col("other_beyond") <= (100 + similarity_percent) * F.least("left", "other_left")
    pairs = entries.filter("early").join(other, "value").filter((F.col("component") != F.col("other_component")) & enough)
    pairs = pairs.filter((F.col("beyond") <= 0) | (F.col("other_early") & (F.col("id") < F.col("other_id"))))
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity_percent: int = 80, width: int = 5
) -> DataFrame:
    """Groups of near-duplicate documents: (id_col, n_shingles, component_id, kept), one row per row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``similarity_percent``. ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks the document that
    has it. Texts without words (null, empty, blank) have no shingles and are
    linked with nothing. Rows that repeat an id are one document: they share
    their group, and all of them are kept or none. A row without an id is kept
    as a group of its own without a number.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near_duplicates")
    similarity = similarity_percent / 100
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, shingle_set binary, sketch array<long>"
    sketched = scratch.write(source.mapInArrow(_sketches(width, _SKETCH), schema))
    named = sketched.filter(F.col("id").isNotNull() & F.col("shingle_set").isNotNull())
    classes = named.groupBy("shingle_set").agg(F.min_by(F.struct("id", "n_shingles", "sketch"), "id").alias("first"), F.count("*").alias("copies"))
    classes = scratch.write(classes.select("shingle_set", "first.*", "copies"))

    entries = scratch.write(_rarest_values(classes, _SKETCH, similarity))
    indexed = entries.select("id").distinct()
    texts = source.join(indexed, "id", "left_semi")
    labelled = entries.withColumn("component", F.col("id"))
    groups = None
    for turn in range(_HUB_ROUNDS + 1):
        if turn < _HUB_ROUNDS:
            pairs = _hub_pairs(labelled, turn)
        else:
            # The first hubs again: links to them are known, so linked texts are in the hub's group.
            placed = scratch.write(labelled.join(_hubs(labelled, 0).select("value", "hub"), "value").filter("id != hub"))
            # A text that is linked to one near the hub cannot be further from the hub than this.
            least = max(0.0, _NEAR_HUB - (1 - similarity))
            near = _estimated(placed.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), classes, _SKETCH, least)
            schema = "hub long, id long, changes long, alike double, x long, beyond long, short long, long long, values array<long>"
            differences = scratch.write(_with_texts(near, texts).mapInArrow(_differences(similarity_percent, width, least - 1e-9), schema))
            # An id with several texts is near the hub with one of them only, perhaps.
            several = classes.groupBy("id").count().filter("count > 1").select("id")
            settled = differences.filter(F.col("alike") >= _NEAR_HUB).select("hub", "id").distinct().join(several, "id", "left_anti")
            others = _open(placed.join(settled, ["hub", "id"], "left_anti"))
            whole = texts.join(others, "id", "left_semi").mapInArrow(_whole_sets(similarity_percent, width), schema)
            pairs = _meeting(scratch.write(differences.unionByName(whole)), groups, similarity_percent)
        pairs = scratch.write(_estimated(pairs, classes, _SKETCH, similarity))
        found = scratch.write(_with_texts(pairs, texts).mapInArrow(_overlap(similarity_percent, width), "a long, b long"))
        groups = connect(found, scratch, groups)
        labelled = entries.join(groups, "id", "left").select("value", "id", "central", F.coalesce("component", "id").alias("component"))

    # Equal sets may belong to different ids; every member takes the group of its class.
    members = classes.select("shingle_set", F.col("id").alias("_first")).join(groups.withColumnRenamed("id", "_first"), "_first", "left")
    members = members.select("shingle_set", F.coalesce("component", "_first").alias("component_id"))
    joined = sketched.select("id", "n_shingles", "shingle_set").join(members, "shingle_set", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return joined.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at least 85% alike."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), similarity_percent=85, width=3)
