"""Mix a corpus to target shares of its domains.

A document need not belong to one domain: a classifier learned from labelled texts
gives the probability of each domain. Every document gets a rate, the number of times
that it should occur, so that the expected tokens of the domains have the wanted
shares. The rates solve a least-squares problem with a lower bound on each rate, by
projected gradient descent:

* A step needs the residual of each domain, which is one aggregate over the corpus.
* It moves a document's rate by its domain probabilities times those residuals, and
  back to the bound where it falls below.

The rates themselves are never stored: the short list of residuals of all steps
determines the rate of any document, so a step reads a narrow table and writes nothing.
Everything runs as DataFrame and ML pipeline operations without Python on the executors.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.scratch import Scratch

#: Shares of the languages in the finished corpus.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}

#: Difference between a wanted and a reached share from which a warning is given.
_NOTABLE = 0.01


def word_count(text: Column) -> Column:
    """Tokens of a text for the purpose of mixing: its words."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long")


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")


def labelled_sample(docs: DataFrame, vetted: DataFrame, domain_col: str, text_col: str = "text", id_col: str = "doc_id", max_rows: int = 8000) -> DataFrame:
    """About ``max_rows`` texts with their ``domain``, and the ``weight`` of each: how many documents it stands for.

    Only documents whose id is in ``vetted`` are drawn, by the hash of their id, with the
    same number of places for every domain. Domains are counted without reading texts.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain")).filter("domain is not null")
    known = known.join(vetted.select(F.col(id_col).alias("id")), "id", "left_semi")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    places = -(-max_rows // max(len(sizes), 1))
    taken = F.lit(0.0)
    for domain, n in sizes.items():
        taken = F.when(F.col("domain") == domain, min(1.0, places / n)).otherwise(taken)
    drawn = known.withColumn("taken", taken).filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("taken") * (1 << 30))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn.distinct()), "id").select("text", "domain", (1 / F.col("taken")).alias("weight"))


def fit_domains(labelled: DataFrame, text_col: str = "text", domain_col: str = "domain", max_rows: int = 4000, features: int = 1 << 12) -> PipelineModel | None:
    """A classifier from texts to domain probabilities, learned from about ``max_rows`` labelled texts.

    Every domain has the same number of places in the sample, so that rare ones are
    learned, too; texts count by how many they stand for, on top of a column ``weight``
    if there is one. Copies of a text count once. Returns None if there are fewer than
    two domains to learn.
    """
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    usable = labelled.filter(F.col(domain_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(domain_col).alias("domain"), F.col(text_col).alias("text"), weight.alias("weight"), F.xxhash64(text_col).alias("hash")
    )
    sizes = {r["domain"]: r["n"] for r in usable.groupBy("domain").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    places = -(-max_rows // len(sizes))
    taken = F.create_map(*[F.lit(x) for domain, n in sizes.items() for x in (domain, min(1.0, places / max(n, 1)))])[F.col("domain")]
    sample = usable.withColumn("taken", taken).filter(F.pmod("hash", F.lit(1 << 30)) < F.col("taken") * (1 << 30))
    sample = sample.dropDuplicates(["domain", "hash"]).select(_words(F.col("text")).alias("words"), "domain", (F.col("weight") / F.col("taken")).alias("weight"))
    stages = [
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="counts", weightCol="weight", regParam=0.01, maxIter=30, probabilityCol="posterior"),
    ]
    return Pipeline(stages=stages).fit(sample)


def domain_probabilities(docs: DataFrame, model: PipelineModel, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the probability of each domain, in the order of ``domain_names``."""
    prepared = docs.withColumn("words", _words(F.col(text_col)))
    for stage in model.stages[1:]:
        prepared = stage.transform(prepared)
    return prepared.select(*docs.columns, vector_to_array("posterior").alias(out))


def domain_names(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def _rate(posterior: Column, steps: list[list[float]], least: float, most: float | None) -> Column:
    """A document's rate after the given steps, each a list of one correction per domain."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*[F.lit(float(c)) for c in step]) for step in steps])

    def move(rate: Column, step: Column) -> Column:
        change = F.aggregate(F.zip_with(posterior, step, lambda p, c: p * c), F.lit(0.0), lambda a, b: a + b)
        moved = F.greatest(rate + change, F.lit(least))
        return moved if most is None else F.least(moved, F.lit(most))

    return F.aggregate(taken, F.lit(1.0), move)


def fit_rates(
    weighed: DataFrame, targets: list[float], least: float = 0.0, most: float | None = None, steps: int = 40, tolerance: float = 1e-3
) -> tuple[Column, list[float]]:
    """The rate of each row as an expression over ``posterior``, and the domains' token shares that it leads to.

    ``weighed`` has the columns ``tokens`` and ``posterior`` (one probability per
    target). The expected tokens of domain k are the sum of rate * tokens *
    posterior[k]; their total is set to what the best covered domain needs when all
    rates stay above ``least``. Stops when every share is within ``tolerance``.
    """
    k = len(targets)
    part = [F.get("posterior", F.lit(i)) for i in range(k)]
    now = weighed.agg(*[F.sum(F.col("tokens") * p).alias(f"t{i}") for i, p in enumerate(part)]).first()
    mass = [float(t or 0) for t in now]
    reachable = [i for i in range(k) if mass[i] > 0 and targets[i] > 0]
    if not reachable:
        return F.lit(1.0), [0.0] * k
    wanted_total = max(max(least, 1e-9 if least else 1.0) * mass[i] / targets[i] for i in reachable) if least else sum(mass)
    wanted = [t * wanted_total for t in targets]

    # The quadratic form of the problem in the metric of tokens; its rows bound the step that is safe.
    gram = weighed.agg(*[F.sum(F.col("tokens") * part[i] * part[j]) for i in range(k) for j in range(k)]).first()
    scale = [max(sum(float(gram[i * k + j] or 0) for j in range(k)), 1e-9) for i in range(k)]
    taken: list[list[float]] = []
    shares = [m / max(sum(mass), 1e-9) for m in mass]
    for _ in range(steps):
        if all(abs(m - w) <= tolerance * wanted_total for m, w in zip(mass, wanted, strict=True)):
            break
        taken.append([(w - m) / s for m, w, s in zip(mass, wanted, scale, strict=True)])
        rate = _rate(F.col("posterior"), taken, least, most)
        found = weighed.select("tokens", "posterior", rate.alias("rate"))
        mass = [float(x or 0) for x in found.agg(*[F.sum(F.col("rate") * F.col("tokens") * p) for p in part]).first()]
        shares = [m / max(sum(mass), 1e-9) for m in mass]
    return _rate(F.col("posterior"), taken, least, most), shares


def with_mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    text_col: str = "text",
    least: float = 0.0,
    most: float | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``mix_domain`` (the likeliest domain), ``mix_tokens`` and ``mix_rate`` to every document.

    ``labelled`` has the columns ``text`` and ``domain``; ``targets`` maps domains to
    their shares of all tokens, which are scaled to sum to 1. A domain without
    target gets the share 0, and one without labelled texts is ignored. A warning names
    the targets that were missed. ``most`` limits how often a document may occur. Empty and
    null texts have no tokens and a rate like any other. If fewer than two domains
    can be told apart, every rate is 1. Existing columns with the three names are
    replaced. ``keep`` lists the columns to return, by default all; without the text,
    only narrow rows are written between the steps.
    """
    kept = [c for c in keep or docs.columns if c.lower() not in ("mix_domain", "mix_tokens", "mix_rate")]
    scratch = Scratch(docs.sparkSession, "mixing")
    labelled = scratch.write(labelled)
    model = fit_domains(labelled)
    scratch.drop(labelled)
    if model is None:
        return docs.select(*kept, F.col(text_col).alias("mix_text")).withColumns({"mix_domain": F.lit(None).cast("string"), "mix_tokens": word_count(F.col("mix_text")), "mix_rate": F.lit(1.0)}).drop("mix_text")
    names = domain_names(model)
    total = sum(targets.get(n, 0.0) for n in names) or 1.0

    # The classifier reads each text once; the steps then read only the two narrow columns.
    packed = docs.select(F.struct(*[F.col(c) for c in kept]).alias("row"), F.col(text_col).alias("text"))
    scored = domain_probabilities(packed, model, "text", "posterior")
    scored = scratch.write(scored.select("row", word_count(F.col("text")).alias("tokens"), "posterior"))
    wanted = [targets.get(n, 0.0) / total for n in names]
    rate, shares = fit_rates(scored, wanted, least, most)
    missed = [f"{n}: {share:.3f} instead of {want:.3f}" for n, share, want in zip(names, shares, wanted, strict=True) if abs(share - want) > _NOTABLE]
    missed += [f"{n}: no labelled texts" for n, want in targets.items() if want > 0 and n not in names]
    if missed:
        warnings.warn(f"target shares not reached: {'; '.join(missed)}", stacklevel=2)
    likeliest = F.get(F.array(*[F.lit(n) for n in names]), F.array_position("posterior", F.array_max("posterior")).cast("int") - 1)
    return scored.select("row.*", likeliest.alias("mix_domain"), F.col("tokens").alias("mix_tokens"), rate.alias("mix_rate"))


def copies(rate: Column, *key: Column) -> Column:
    """How often a document occurs: its rate, rounded up or down at random but repeatably by the hash of ``key``."""
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")


def vetted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded sample of texts with their language, from documents that were found good and not toxic."""
    good = read_table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return labelled_sample(read_table(spark, folder, "documents"), good, "lang")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and number of copies of every document in a corpus mixed to fixed shares of its languages."""
    documents = read_table(spark, folder, "documents")
    mixed = with_mixing_rates(documents, vetted_languages(spark, folder), LANGUAGE_TARGETS, keep=["doc_id", "source"])
    return mixed.select("doc_id", "source", "mix_domain", "mix_tokens", "mix_rate", copies(F.col("mix_rate"), F.col("doc_id")).alias("copies"))
