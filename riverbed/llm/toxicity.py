"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, each with a small vector; a text is the
average of its words' vectors, and a linear softmax over it gives the probability
that the text is toxic. Vectors and softmax are trained together, so spellings that
were never seen share the vectors of their n-grams. A word that a text repeats counts
with the square root of its number, so that texts made of a few words do not stand out.

Training runs in a task, on a bounded sample of labelled texts. Scoring covers every text in
full: since a text is an average, each word adds one fixed number to it, which is
computed once per distinct word and task.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table

_WORD = re.compile(r"\w+")
_CACHED_WORDS = 300_000
_CHARS_AT_ONCE = 1 << 21
# Insults are a small share of the words even in a toxic text, so averages are scaled up to where the softmax is steep.
_SCALE = 64.0
# Neutral words added to every text, so that a single word does not decide on a very short one.
_NEUTRAL_WORDS = 20


def word_features(words: Sequence[str], buckets: int, least: int = 3, most: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' character n-grams, with marks for start and end, and of the words themselves.

    Returns the buckets and, for each, the place of its word; words may be of any length.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    if len(words) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - starts[word]
    factor = np.uint64(0x9E3779B97F4A7C15)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), factor))
    hashes, owners = [np.add.reduceat(letters * powers[place], starts)], [np.arange(len(words))]
    rolling = np.zeros(len(letters), np.uint64)
    for n in range(1, min(most, len(letters)) + 1):
        rolling[: len(letters) - n + 1] = rolling[: len(letters) - n + 1] * np.uint64(1_000_003) + letters[n - 1 :]
        if n >= least:
            inside = place + n <= sizes[word]
            hashes.append(rolling[inside] + np.uint64(n))
            owners.append(word[inside])
    mixed = np.concatenate(hashes) * factor
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """The trained model, reduced to what scoring needs: each n-gram's part in the softmax, and the intercept."""

    grams: np.ndarray
    intercept: float

    def word_weights(self, words: Sequence[str]) -> np.ndarray:
        bucket, word = word_features(words, len(self.grams))
        return np.bincount(word, self.grams[bucket], len(words)) / np.maximum(np.bincount(word, minlength=len(words)), 1)

    def scorer(self):
        """A function from texts to probabilities that remembers the words it has met."""
        weights: dict[str, float] = {}

        def score(texts: Sequence[str | None]) -> np.ndarray:
            described = [word_shares(text) for text in texts]
            if len(weights) > _CACHED_WORDS:
                weights.clear()
            new = list({word for words, _ in described for word in words if word not in weights})
            weights.update(zip(new, self.word_weights(new).tolist(), strict=True))
            sums = [np.fromiter(map(weights.__getitem__, words), np.float64, len(words)) @ shares for words, shares in described]
            return 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + self.intercept, -40, 40)))

        return score


def word_shares(text: str | None) -> tuple[list[str], np.ndarray]:
    """The distinct words of a text, lower-cased, and the part of each in the text's average."""
    counts = Counter(_WORD.findall(text.lower())) if text else {}
    shares = np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)))
    return list(counts), shares * (_SCALE / (shares.sum() + _NEUTRAL_WORDS))


def _gram_rows(texts: Sequence[str], buckets: int) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """The texts' n-grams with their part in the text's average, and the place of each text among them.

    All texts share two long arrays: thousands of small ones would leave the process
    with memory that it can't return to the system.
    """
    grams, parts_in_texts, places = array("i"), array("f"), []
    for text in texts:
        words, shares = word_shares(text)
        bucket, word = word_features(words, buckets)
        parts = (shares / np.maximum(np.bincount(word, minlength=len(words)), 1))[word]
        distinct, place = np.unique(bucket, return_inverse=True)
        places.append(slice(len(grams), len(grams) + len(distinct)))
        grams.frombytes(distinct.astype(np.int32).tobytes())
        parts_in_texts.frombytes(np.bincount(place, parts, len(distinct)).astype(np.float32).tobytes())
    return np.frombuffer(grams, np.int32), np.frombuffer(parts_in_texts, np.float32), places


def _keep_grams(grams: np.ndarray, parts: np.ndarray, places: list[slice], kept: np.ndarray) -> list[slice]:
    """Move the n-grams marked in ``kept`` to the front of both arrays, under their number among all marked ones."""
    number, end, moved = (np.cumsum(kept) - 1).astype(np.int32), 0, []
    for place in places:
        own = kept[grams[place]]
        moved.append(slice(end, end := end + int(own.sum())))
        grams[moved[-1]] = number[grams[place][own]]
        parts[moved[-1]] = parts[place][own]
    return moved


def fit(
    texts: Sequence[str],
    labels: Sequence[int],
    buckets: int = 1 << 20,
    dims: int = 8,
    epochs: int = 15,
    rate: float = 3.0,
    least_texts: int = 3,
    seed: int = 7,
) -> ToxicityModel:
    """Train n-gram vectors and the softmax jointly by gradient descent.

    Steps shrink for n-grams that have moved much already, but those of rare ones stay
    small, so names and typos of single texts are not learned by heart. N-grams of
    fewer than ``least_texts`` texts stay neutral. With no texts, or labels of one kind
    only, every text gets the share of toxic labels as its score.
    """
    labels = np.asarray(labels, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(np.log(share / (1 - share)))
    weights = np.zeros(buckets, np.float32)
    if len(labels) == 0 or labels.min() == labels.max():
        return ToxicityModel(weights, intercept)

    all_grams, all_parts, places = _gram_rows(texts, buckets)
    common = np.zeros(buckets, np.int32)
    for place in places:
        common[all_grams[place]] += 1
    common = common >= least_texts
    n = int(common.sum())
    places = _keep_grams(all_grams, all_parts, places, common)

    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (n, dims))
    softmax = rng.normal(0, 1, dims)  # difference of the two classes' weights
    softmax /= np.linalg.norm(softmax)
    vectors -= np.outer(vectors @ softmax, softmax)  # all words start neutral
    moved, moved_softmax, moved_intercept = np.ones(n), 1.0, 1.0
    # The rarer label weighs more, though not so much that both errors would be equally frequent.
    weight = np.where(labels > 0, ((1 - share) / share) ** 0.5, 1.0)
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(places)), max(1, len(places) // 64)):
            grams = np.concatenate([all_grams[places[i]] for i in chosen])
            parts = np.concatenate([all_parts[places[i]] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [places[i].stop - places[i].start for i in chosen])
            logits = np.bincount(text, parts * (vectors @ softmax)[grams], len(chosen)) + intercept
            errors = weight[chosen] * (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - labels[chosen])
            # The error's pull on each n-gram's part in the sum, which the chain rule splits between vectors and softmax.
            pull = np.bincount(grams, parts * errors[text], n)
            step_softmax = pull @ vectors
            moved += pull**2
            vectors -= rate * (pull / np.sqrt(moved))[:, None] * softmax
            moved_softmax += float((step_softmax**2).mean())
            softmax = softmax - 0.1 * rate * step_softmax / np.sqrt(moved_softmax)
            moved_intercept += float(errors.sum() ** 2)
            intercept -= 0.1 * rate * float(errors.sum()) / np.sqrt(moved_intercept)
    weights[common] = vectors @ softmax
    return ToxicityModel(weights, intercept)


def sampled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_chars: int = 15_000_000) -> DataFrame:
    """A bounded, repeatable sample of texts with their labels (0 or 1): text, label and doc_id.

    ``docs`` has the columns ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``. Labelled ids are drawn by their hash, about ``max_rows`` of them, and
    only their texts are looked at. Copies of a text count once. Texts are whole and of
    any length; if they exceed ``max_chars`` together, the last ones by hash are left out.
    """
    usable = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    spread = 1 << 30
    share = min(1.0, max_rows / max(usable.count(), 1))
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < int(share * spread)).groupBy("doc_id").agg(F.min("label").alias("label"))
    drawn = drawn.sparkSession.createDataFrame(drawn.collect(), drawn.schema)
    found = docs.join(F.broadcast(drawn), "doc_id").filter("text is not null")
    sizes = found.select("doc_id", F.length("text").alias("size"), F.xxhash64("text").alias("hash")).collect()
    taken, total = {}, 0
    for row in sorted(sizes, key=lambda r: (r["hash"], r["doc_id"])):
        if row["hash"] not in taken and total + row["size"] <= max_chars:
            taken[row["hash"]] = row["doc_id"]
            total += row["size"]
    chosen = drawn.sparkSession.createDataFrame([(i,) for i in taken.values()], drawn.select("doc_id").schema)
    return found.join(F.broadcast(chosen), "doc_id").select("text", "label", "doc_id")


def _texts_and_labels(sample: pd.DataFrame) -> tuple[list[str], list[int]]:
    """What ``fit`` learns from, one text for each id, in an order that does not depend on the partitions."""
    rows = sample.drop_duplicates("doc_id").sort_values("doc_id")
    return rows["text"].tolist(), rows["label"].tolist()


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_chars: int = 15_000_000) -> tuple[list[str], list[int]]:
    """The texts and labels of ``sampled_texts``, for training in this process."""
    return _texts_and_labels(sampled_texts(docs, labels, max_rows, max_chars).toPandas())


def fit_in_task(sample: DataFrame) -> ToxicityModel:
    """Train on the bounded ``sample`` of ``sampled_texts`` in one task.

    Only the finished model comes to the driver, which needs its memory for the jobs
    that follow, and not the texts or what training takes.
    """

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := list(batches):
            model = fit(*_texts_and_labels(pd.concat(parts)))
            yield pd.DataFrame({"grams": [model.grams.tobytes()], "intercept": [model.intercept]})

    trained = sample.repartition(1).mapInPandas(train, "grams binary, intercept double").first()
    return ToxicityModel(np.frombuffer(trained["grams"], np.float32), trained["intercept"]) if trained else fit([], [])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``: the probability from 0 to 1 that a text is toxic.

    A null text and one without words get the model's base rate. An existing
    column named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            # Groups of a bounded number of characters, however long the texts are.
            group = texts.str.len().fillna(0).cumsum() // _CHARS_AT_ONCE
            yield pd.concat([pd.Series(scorer(part.tolist())) for _, part in texts.groupby(group)] or [pd.Series(dtype="float64")])

    return docs.withColumn(score_col, score(F.col(text_col)))


def fit_on_labels(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model learned from the labelled documents, without the fifth of them that is held out for tests."""
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return fit_in_task(sampled_texts(documents, labels))


def held_out(doc_id):
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, from a model trained on the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, fit_on_labels(spark, folder), score_col="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
