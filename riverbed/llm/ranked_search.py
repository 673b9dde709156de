"""Rank all documents for many queries at once, computing what queries share only once.

A document's score for a query is a sum over the query's terms. Queries have many terms
in common, so the sums are planned together before any text is read: two summands that
stand side by side in several queries, ordered by how many queries need them, become one
shared sum, and such sums can be parts of further ones. The plan is a graph in which a
query is the sum of a few nodes.

Every task then works on blocks of documents. It computes each node once per block, as
one row of partial scores, and adds up the rows that a query needs. Only documents that
can still reach a task's best k leave it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.catalog import read_table

_BLOCK_CHARS = 20_000_000  # text of the queries that are answered in one pass over the documents
_BLOCK_CELLS = 1 << 22  # partial scores that a task holds at once
_ANSWER = "query int, id long, score long"

# Letters of any script and digits make up terms: bytes from 0x80 on, 0-9 and A-Z in lower case; the rest separates them.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A-Z are lower-cased."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class SharedSums:
    """Queries as sums over a graph of shared partial sums.

    Nodes are numbered: first the leaves, each a term and how often the query has it,
    then the layers of sums of two earlier nodes. ``parts`` lists each query's nodes.
    """

    vocabulary: dict[bytes, int]
    leaf_term: np.ndarray
    leaf_times: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]
    parts: list[np.ndarray]

    def nodes(self) -> int:
        return len(self.leaf_term) + sum(len(left) for left, _ in self.layers)

    def scores(self, impact: np.ndarray) -> np.ndarray:
        """Scores of (query, document) from the impact of (term, document)."""
        values = np.empty((self.nodes(), impact.shape[1]), np.int64)
        done = len(self.leaf_term)
        np.multiply(impact[self.leaf_term], self.leaf_times[:, None], out=values[:done])
        for left, right in self.layers:
            np.add(values[left], values[right], out=values[done : done + len(left)])
            done += len(left)
        return np.stack([values[p].sum(axis=0) for p in self.parts])


def plan_sums(queries: Sequence[Sequence[bytes]]) -> SharedSums:
    """Find the sets of terms that queries share, and build the graph of their sums."""
    vocabulary: dict[bytes, int] = {}
    for query in queries:
        for term in query:
            vocabulary.setdefault(term, len(vocabulary))
    counted = [Counter(query) for query in queries]
    needed = Counter(leaf for query in counted for leaf in query.items())
    # What most queries need stands first, so equal sets become equal stretches.
    leaves = sorted(needed, key=lambda leaf: (-needed[leaf], leaf))
    number = {leaf: i for i, leaf in enumerate(leaves)}
    parts = [sorted(number[leaf] for leaf in query.items()) for query in counted]

    layers, free = [], len(leaves)
    while True:
        pairs = Counter(pair for nodes in parts for pair in set(zip(nodes, nodes[1:])))
        shared: dict[tuple[int, int], int] = {}
        for at, nodes in enumerate(parts):
            joined, i = [], 0
            while i < len(nodes):
                pair = tuple(nodes[i : i + 2])
                following = pairs[tuple(nodes[i + 1 : i + 3])]
                if pairs[pair] > 1 and pairs[pair] >= following:
                    joined.append(shared.setdefault(pair, free + len(shared)))
                    i += 2
                else:
                    joined.append(nodes[i])
                    i += 1
            parts[at] = joined
        if not shared:
            break
        layers.append(tuple(np.array(side, np.int64) for side in zip(*shared)))
        free += len(shared)
    return SharedSums(
        vocabulary,
        np.array([vocabulary[term] for term, _ in leaves], np.int64),
        np.array([times for _, times in leaves], np.int64),
        layers,
        [np.array(nodes, np.int64) for nodes in parts],
    )


def _occurrences(batches: Iterator[pa.RecordBatch], vocabulary: Mapping[bytes, int]) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Per document: its id, its number of terms, and the known terms among them."""
    find = defaultdict(lambda: -1, vocabulary).get
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            words = terms(text.as_py())
            known = np.fromiter((find(w, -1) for w in words), np.int64, len(words))
            yield key.as_py(), len(words), known[known >= 0]


def _counted(vocabulary: Mapping[bytes, int]):
    """Count documents per term, documents with terms (-1) and all their terms (-2)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for _, size, known in _occurrences(batches, vocabulary):
            documents, total = documents + (size > 0), total + size
            holding[np.unique(known)] += 1
        found = np.flatnonzero(holding)
        columns = [np.concatenate([[-1, -2], found]), np.concatenate([[documents, total], holding[found]])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "n"])

    return run


class _Best:
    """The k highest scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)
        self.rows = [np.empty(0, np.int64)] * 3
        self.limit = 4 * k * queries + 10_000

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        query, column = np.nonzero(scores >= self.least[:, None])
        new = (query, ids[column], scores[query, column])
        self.rows = [np.concatenate(pair) for pair in zip(self.rows, new, strict=True)]
        if len(self.rows[0]) > self.limit:
            self.cut()

    def cut(self) -> list[np.ndarray]:
        query, ids, scores = self.rows
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.rows = [column[rank < self.k] for column in (query, ids, scores)]
        last = rank == self.k - 1
        self.least[query[last]] = scores[last]
        return self.rows


def _scored(plan: SharedSums, weights: np.ndarray, documents: int, total: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(plan.parts), k)
        width = max(1, _BLOCK_CELLS // max(plan.nodes(), 1))
        ids, columns = [], []

        def flush() -> None:
            impact = np.zeros((len(weights), len(ids)), np.int64)
            for at, (size, known) in enumerate(columns):
                found, often = np.unique(known, return_counts=True)
                norm = 25 + 75 * size * documents // total
                impact[found, at] = weights[found] * (1_000_000_000 * often // (1000 * often + 8 * norm))
            best.add(np.array(ids, np.int64), plan.scores(impact))

        for key, size, known in _occurrences(batches, plan.vocabulary):
            if key is not None and len(known):
                ids.append(key)
                columns.append((size, known))
            if len(ids) == width:
                flush()
                ids, columns = [], []
        if ids:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array(best.cut()[0], pa.int32()), *map(pa.array, best.rows[1:])], ["query", "id", "score"])

    return run


def _answers(source: DataFrame, queries: Sequence[Sequence[bytes]], k: int) -> DataFrame:
    """The k best documents of each query, by the query's place in the list."""
    plan = plan_sums(queries)
    # One number per term of the queries, whatever the number of documents.
    counts = {r["term"]: r["n"] for r in source.mapInArrow(_counted(plan.vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(plan.vocabulary))], np.int64)
    found = source.mapInArrow(_scored(plan, weights, documents, total, k), _ANSWER)
    order = [F.col("score").desc(), F.col("id")]
    # Tasks' results are thinned out in many groups first, so no task gets those of all tasks.
    part = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*order)
    thinned = found.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= k)
    return thinned.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", doc_text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are stretches of letters and digits in any script, with A-Z lower-cased. A
    term that occurs tf times in a document of n terms adds w * (10^9 tf div (1000 tf +
    8 m)) for each time that the query has it, where w = floor(1000 ln((2N + 2) / (2 df
    + 1))), m = 25 + (75 n N) div L, N documents hold a term, L terms in all, and df of
    them this one. Only scores above 0 count; equal scores rank by ascending id.

    Document ids are whole numbers. Documents without id count in N, L and df but are
    never returned; a repeated row is returned as often as it occurs. Null and empty
    texts have no terms. Copies of a query row are answered once, and a null query id
    like any other. Queries are read in blocks of bounded text, each with two passes
    over the documents.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id).alias("key"), F.col(query_text).cast("binary").alias("text")).filter("text is not null").distinct()
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_CHARS)
    key_type = asked.schema["key"].dataType.simpleString()
    answers = spark.createDataFrame([], f"key {key_type}, rank int, id long, score long")
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        split = [terms(bytes(r["text"])) for r in rows]
        rows = [(i, r["key"]) for i, r in enumerate(rows) if split[i]]
        if rows:
            found = _answers(source, [split[i] for i, _ in rows], k)
            keys = spark.createDataFrame([(at, key) for at, (_, key) in enumerate(rows)], f"query int, key {key_type}")
            answers = answers.unionByName(found.join(F.broadcast(keys), "query").select("key", "rank", "id", "score"))
    return answers.select(F.col("key").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: The same result in plain SQL, used by the tests.
BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)
),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS total FROM sizes),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, corpus GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total)))) AS BIGINT) AS score
  FROM asked JOIN tf USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus GROUP BY ALL
),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""
