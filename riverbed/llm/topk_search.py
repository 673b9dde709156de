"""Exact top-k vector search by refining score histograms.

Sorting all scores of a query would move every (query, vector) pair. Instead
the scores stay where they are computed and only histograms travel:

1. Every task scores its share of the vectors against a block of queries and
   counts the scores per bucket. The summed counts show the bucket that holds
   each query's k-th best score.
2. That bucket is cut into finer ones and counted again, until it is a single
   score. The k-th best score of each query is then known exactly.
3. A last pass returns the vectors above that score and, of those equal to it,
   the smallest ids that a task has, at most k. Of these few rows per task the
   final ranking keeps k.

Scores are integers (inner products of integer vectors), so no rounding can
change an order. The queries are taken in blocks of bounded size, which is what
one task holds in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.scratch import Scratch

_BUCKETS = 64
_RESULT = "query_id long, rank int, vec_id long, score long"
# Products of 64-bit floats are exact up to this sum, and use the fast matrix routines.
_EXACT = 2.0**53


def scaled_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows (id, v) with v = floor(scale * x) for each component x; vectors that are null or not finite throughout are left out."""
    wide = F.col(vector_col).cast("array<double>")
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return df.filter(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("v")
    )


def _matrix(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Positions and matrix of the vectors of each length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
    found = {}
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        found[int(length)] = rows, values[starts[rows][:, None] + np.arange(length)]
    return found


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, one row per query."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    if largest < _EXACT:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


class _Block:
    """A block of queries of one length with, for each, the range of scores still in question."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.above = np.zeros(len(ids), np.int64)  # scores counted above the range
        self.low, self.span = np.zeros(len(ids), np.int64), np.ones(len(ids), np.int64)

    def scored(self, batches: Iterator[pa.RecordBatch], at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, scores and which of them count (all but a query's own row), in pieces of bounded size."""
        step = max(1, at_once // max(len(self.ids), 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("id").to_numpy()
            rows, vectors = _matrix(batch.column("v")).get(self.vectors.shape[1], (ids[:0], None))
            for at in range(0, len(rows), step):
                own = ids[rows[at : at + step]]
                yield own, _scores(self.vectors, vectors[at : at + step]), self.ids[:, None] != own[None, :]


def _extremes(block: _Block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.full(len(block.ids), np.iinfo(np.int64).max)
        high = np.full(len(block.ids), np.iinfo(np.int64).min)
        count = np.zeros(len(block.ids), np.int64)
        for _, scores, counted in block.scored(batches):
            low = np.minimum(low, np.where(counted, scores, np.iinfo(np.int64).max).min(axis=1))
            high = np.maximum(high, np.where(counted, scores, np.iinfo(np.int64).min).max(axis=1))
            count += counted.sum(axis=1)
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"q": seen, "low": low[seen], "high": high[seen], "n": count[seen]})

    return run


def _bucket_width(span: np.ndarray) -> np.ndarray:
    return -(-span // _BUCKETS)


def _histograms(block: _Block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(block.ids)
        counts = np.zeros(n * _BUCKETS, np.int64)
        first = (np.arange(n) * _BUCKETS)[:, None]
        width = _bucket_width(block.span)[:, None]
        for _, scores, counted in block.scored(batches):
            offset = scores - block.low[:, None]
            inside = counted & (offset >= 0) & (offset < block.span[:, None])
            counts += np.bincount((first + offset // width)[inside], minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"q": full // _BUCKETS, "bucket": full % _BUCKETS, "n": counts[full]})

    return run


def _winners(block: _Block):
    """Of each task, the vectors above a query's k-th score and the smallest ids equal to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 3), np.int64)]
        kept = 0
        for ids, scores, counted in block.scored(batches):
            q, c = np.nonzero(counted & (scores >= block.low[:, None]))
            best.append(np.stack([q, -scores[q, c], ids[c]], axis=1))
            kept += len(q)
            if kept > 4 * block.k * len(block.ids):
                best = [_first_k(np.concatenate(best), block.k)]
                kept = len(best[0])
        rows = _first_k(np.concatenate(best), block.k)
        yield pa.RecordBatch.from_pydict({"query_id": block.ids[rows[:, 0]], "vec_id": rows[:, 2], "score": -rows[:, 1]})

    return run


def _first_k(rows: np.ndarray, k: int) -> np.ndarray:
    """The first k rows of each query in the order (query, falling score, id)."""
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    starts = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - starts < k]


def _refine(block: _Block, vectors: DataFrame) -> None:
    """Find each query's k-th best score: ``block.low`` ends as that score, or as the least one if there are fewer."""
    found = vectors.mapInArrow(_extremes(block), "q long, low long, high long, n long").groupBy("q")
    seen = found.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).toArrow()
    q, low, high, n = (seen.column(c).to_numpy() for c in ("q", "low", "high", "n"))
    block.low[q] = low
    more = n > block.k
    block.span[q[more]] = (high - low + 1)[more]
    while (block.span > 1).any():
        counts = np.zeros((len(block.ids), _BUCKETS), np.int64)
        found = vectors.mapInArrow(_histograms(block), "q long, bucket long, n long")
        table = found.groupBy("q", "bucket").agg(F.sum("n").alias("n")).toArrow()
        counts[table.column("q").to_numpy(), table.column("bucket").to_numpy()] = table.column("n").to_numpy()
        # From the top bucket down, the first one with which at least k scores are reached.
        reached = block.above[:, None] + counts[:, ::-1].cumsum(axis=1)
        place = (reached >= block.k).argmax(axis=1)
        before = np.take_along_axis(reached, np.maximum(place - 1, 0)[:, None], axis=1)[:, 0]
        width, open_ = _bucket_width(block.span), block.span > 1
        block.above = np.where(open_ & (place > 0), before, block.above)
        block.low = np.where(open_, block.low + (_BUCKETS - 1 - place) * width, block.low)
        block.span = np.where(open_, width, 1)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs have the columns ``id`` (long) and ``v`` (array<long>). Equal
    scores rank by the smaller id. A query is not compared with rows that carry
    its own id, nor with vectors of another length; it gets fewer than ``k``
    rows when there are fewer vectors, and none when there are none. A repeated
    query row counts once, a repeated vector row as often as it stands there.

    ``block_rows`` queries at a time are sent to the tasks.
    """
    spark = queries.sparkSession
    scratch = Scratch(spark, "topk_search")
    vectors = scratch.write(vectors.select("id", "v"))
    length = F.size("v")
    queries = scratch.write(queries.select("id", "v").dropDuplicates(["id"]).withColumn("length", length))
    # Blocks of queries of one length: hash buckets sized so that a block has about block_rows rows.
    sizes = {r["length"]: r["count"] for r in queries.groupBy("length").count().collect()}
    parts = []
    for dims, n in sorted(sizes.items()):
        pieces = -(-n // block_rows)
        for piece in range(pieces):
            table = queries.filter((F.col("length") == dims) & (F.pmod(F.xxhash64("id"), F.lit(pieces)) == piece)).select("id", "v").toArrow()
            if not table.num_rows:
                continue
            found = _matrix(table.column("v").combine_chunks())
            block = _Block(table.column("id").to_numpy(), found[dims][1], k)
            _refine(block, vectors)
            parts.append(scratch.write(vectors.mapInArrow(_winners(block), "query_id long, vec_id long, score long")))
    if not parts:
        return spark.createDataFrame([], _RESULT)
    best = parts[0]
    for part in parts[1:]:
        best = best.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The 20 best matches of every 20th vector among all others, by inner product of vectors scaled to integers."""
    vectors = scaled_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", scale)
    return top_k(vectors.filter(F.col("id") % every == 0), vectors, k)
