"""Find licence statements in documents with a trained paragraph classifier.

Each line of a text is a paragraph. A sparse logistic regression over its word n-grams
gives the probability of each licence family and of "none". It learns from wordings of
the licences' own notices, cut and completed in the ways that they occur, against
ordinary text. Two things guard against false findings: a family counts only from a
probability of any licence that wrong paragraphs practically never reached, and the
paragraph must contain enough of one of the family's wordings, or name one of its licences
in full, as headings, file headers and package files do.

A line that contains enough of a wording has at least one of its longer word pairs. Most
lines have none of those and no name, so they are passed over before the classifier runs. Everything runs as SQL
functions and ML pipeline stages without Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.scratch import Scratch

#: Short notices by which a text states its licence, for each family. ``{v}`` stands for a version number.
NOTICES = {
    "apache": ("licensed under the apache license version {v}", "apache software license version {v}", "spdx license identifier apache {v}"),
    "bsd": ("redistribution and use in source and binary forms are permitted", "released under the bsd license", "bsd {v} clause license"),
    "cc": (
        "licensed under cc by {v}",
        "licensed under cc by nc {v}",
        "licensed under cc by sa {v}",
        "this work is licensed under a creative commons attribution {v} international license",
    ),
    "gpl": (
        "this work is licensed under the gnu general public license version {v}",
        "gnu lesser general public license version {v}",
        "free software under the terms of the gnu general public license as published by the free software foundation",
    ),
    "mit": (
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    "mpl": ("this source code is subject to the terms of the mozilla public license v {v}", "mozilla public license version {v}"),
    "proprietary": ("all rights reserved", "copyright all rights reserved", "no part of this publication may be reproduced without permission"),
    "public domain": ("this work is in the public domain", "dedicated to the public domain cc0 {v} universal"),
}
#: Titles that state a licence on their own, for each family.
TITLES = {
    "apache": ("apache license", "apache software license", "apache 2 0"),
    "bsd": ("bsd license", "bsd {v} clause", "clause bsd"),
    "cc": ("creative commons attribution", "creative commons license", "creative commons by", "cc by {v}", "cc by sa", "cc by nc", "cc by nd"),
    "gpl": ("general public license", "gnu gpl", "gnu lgpl", "gnu agpl", "gpl {v}", "lgpl {v}", "agpl {v}", "gplv2", "gplv3", "lgplv2", "lgplv3", "agplv3"),
    "mit": ("mit license", "expat license"),
    "mpl": ("mozilla public license", "mpl {v}", "mplv2"),
    "proprietary": ("proprietary license", "proprietary and confidential"),
    "public domain": ("cc0 {v}", "creative commons zero", "public domain dedication", "into the public domain", "the unlicense"),
}
#: Short names that state a licence only together with a word such as "license".
SHORT_NAMES = {
    "apache": ("apache",),
    "bsd": ("bsd",),
    "cc": ("cc by", "creative commons"),
    "gpl": ("gpl", "lgpl", "agpl"),
    "mit": ("mit", "expat"),
    "mpl": ("mpl",),
    "proprietary": ("proprietary",),
    "public domain": ("cc0", "unlicense", "public domain"),
}
_NAMED = ("{n} license", "{n} licensed", "license {n}", "spdx license identifier {n}", "licensed under {n}", "licensed under the {n}", "released under the {n}")
_VERSIONS = ("1 0", "2 0", "3 0", "4 0", "2", "3")
_NONE = "none"
_NAME_PARTS = "licen[cs]e|apache|bsd|cc0|commons|cc[^a-z0-9]+by|gpl|mpl|under|proprietary|public|identifier"


def paragraph_words(paragraph: Column) -> Column:
    """Lower-cased runs of letters and digits, with "licence" spelled "license"."""
    return F.filter(F.split(F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


_GAP = r"[^\p{L}\p{N}]"


def _phrase(words: str) -> str:
    """A pattern for neighbouring words in lower-cased text; ``{v}`` is a number that may be joined to the word before it."""
    pattern = words.replace("license", "licen[cs]e").replace(" {v}", rf"{_GAP}*+(?:version{_GAP}++)?+v?[0-9]++")
    return pattern.replace(" ", f"{_GAP}++")


def _names(family: str) -> str:
    """A pattern for the ways in which lower-cased text names a licence of the family in full."""
    short = "|".join(_phrase(n) for n in SHORT_NAMES[family])
    titles = "|".join(_phrase(t) for t in TITLES[family])
    # After "license" a name needs a mark like a colon or the end of the line: "license mit" also is German for "license with".
    label = rf"(?:licen[cs]e|identifier)(?:\s*+[^\p{{L}}\p{{N}}\s]{_GAP}*+(?:{short})|\s++(?:{short})\s*+$)"
    under = rf"(?:licensed|released|distributed|available|published){_GAP}++under{_GAP}++(?:(?:the|an?){_GAP}++)?+(?:{short})"
    return rf"(?<![\p{{L}}\p{{N}}])(?:{titles}|(?:{short}){_GAP}++licen[cs]ed?|{label}|{under})(?![\p{{L}}\p{{N}}])"


def _names_license(paragraph: Column) -> Column:
    # Every name stands beside one of these words; looking for them first is quick.
    return F.lower(paragraph).rlike(_NAME_PARTS) & F.lower(paragraph).rlike("|".join(_names(f) for f in TITLES))


@dataclass(frozen=True)
class LicenseModel:
    """The classifier, its families in order, the least probability of a finding, and the wordings by family."""

    pipeline: PipelineModel
    families: tuple[str, ...]
    threshold: float
    notices: dict[str, tuple[tuple[str, ...], ...]]

    def vocabulary(self) -> set[str]:
        return {word for wordings in self.notices.values() for wording in wordings for word in wording}


def _wordings(notices: Mapping[str, Sequence[str]]) -> dict[str, tuple[tuple[str, ...], ...]]:
    return {family: tuple(tuple(n.replace("{v}", "").split()) for n in texts) for family, texts in notices.items()}


def _examples(notices: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    """Paragraphs with their family: its names, and each notice with each version, whole and without its first or last words."""
    rows = []
    for family, texts in notices.items():
        for text in texts:
            for version in _VERSIONS if "{v}" in text else ("",):
                words = text.replace("{v}", version).split()
                cuts = {(0, len(words)), (0, max(len(words) - 2, 3)), (min(2, max(len(words) - 3, 0)), len(words))}
                rows += [(" ".join(words[a:b]), family) for a, b in sorted(cuts)]
    for family in notices:
        named = [way.replace("{n}", name) for name in SHORT_NAMES.get(family, ()) for way in _NAMED]
        # Several times each, since a name is all that such a paragraph has to be known by.
        rows += [(text.replace("{v}", "2 0"), family) for text in (*TITLES.get(family, ()), *named)] * 3
    return rows


def fit_license_model(texts: DataFrame, text_col: str = "text", notices: Mapping[str, Sequence[str]] = NOTICES, ordinary_weight: float = 4000.0) -> LicenseModel:
    """Train on the notices against all ordinary paragraphs of ``texts`` that the classifier would have to judge.

    Those hold a longer word pair of a wording, but less than half of it, and name no licence.
    Together they weigh as much as ``ordinary_weight`` examples at most, so that a large corpus
    does not outweigh the notices. The threshold is set above what 99.9% of them reach.
    """
    spark = texts.sparkSession
    wordings = _wordings(notices)
    ordinary = texts.select(F.explode(F.split(F.col(text_col), "\n")).alias("paragraph")).filter(_may_cover(F.col("paragraph"), wordings, 0.5))
    ordinary = ordinary.filter((_best_cover(paragraph_words(F.col("paragraph")), wordings) < 0.5) & ~_names_license(F.col("paragraph")))
    # Words of the notices in any other order are ordinary text, too.
    loose = [(" ".join(sorted(words)), _NONE) for texts_ in wordings.values() for words in texts_ if len(words) > 3]
    known = spark.createDataFrame(_examples(notices) + loose, "paragraph string, family string")
    known = known.filter((F.col("family") != _NONE) | ~_names_license(F.col("paragraph")))
    named = [t.replace("{v}", "") for f in notices for t in (*TITLES.get(f, ()), *SHORT_NAMES.get(f, ()))]
    vocabulary = sorted({w for texts_ in wordings.values() for t in texts_ for w in t} | {w for t in named for w in t.split() if not w.isdigit()})
    listed = ", ".join(f"'{w}'" for w in vocabulary)
    described = [
        SQLTransformer(statement="SELECT *, filter(split(replace(lower(paragraph), 'licence', 'license'), '[^\\\\p{L}\\\\p{N}]+'), w -> w != '') AS words FROM __THIS__"),
        # Words outside the notices only mark a gap, so phrases do not close up over them.
        SQLTransformer(statement=f"SELECT *, transform(words, w -> if(w IN ({listed}), w, '_')) AS known FROM __THIS__"),
        NGram(n=2, inputCol="known", outputCol="pairs"),
        NGram(n=3, inputCol="known", outputCol="triples"),
        SQLTransformer(statement="SELECT *, filter(concat(known, pairs, triples), g -> g NOT LIKE '%\\\\_%') AS grams FROM __THIS__"),
    ]
    # Paragraphs with the same phrases are one example that counts as often as they occur.
    phrases = F.array_sort(F.array_distinct("grams")).alias("grams")
    ordinary = PipelineModel(described).transform(ordinary).groupBy(phrases).agg(F.count("*").alias("n")).withColumn("family", F.lit(_NONE))
    known = PipelineModel(described).transform(known).select(phrases, F.lit(1).cast("long").alias("n"), "family")
    examples = Scratch(spark, "license_examples").write(ordinary.withColumn("found", F.lit(True)).unionByName(known.withColumn("found", F.lit(False))))
    total = examples.filter("found").agg(F.sum("n")).first()[0] or 0
    share = min(1.0, ordinary_weight / max(total, 1))
    examples = examples.withColumn("weight", F.when(F.col("found"), F.col("n") * share).otherwise(1.0))
    stages = [
        CountVectorizer(inputCol="grams", outputCol="counts", binary=True, minDF=1.0),
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        LogisticRegression(featuresCol="counts", weightCol="weight", regParam=0.002, elasticNetParam=0.5, maxIter=60),
    ]
    counted, indexed, regression = Pipeline(stages=stages).fit(examples).stages
    families = tuple(indexed.labels)
    pipeline = PipelineModel([*described, counted, regression])
    scored = regression.transform(counted.transform(examples.filter(F.col("family") == _NONE)))
    # In steps of a ten-thousandth, so that the percentile needs few values however many paragraphs there are.
    reached = F.ceil(_licensed(families, vector_to_array("probability")) * 10_000) / 10_000
    reached = scored.agg(F.percentile(reached, F.lit(0.999), F.col("n"))).first()[0]
    return LicenseModel(pipeline, families, min(max(reached or 0.0, 0.5), 0.95), wordings)


def _best(families: Sequence[str], probability: Column) -> Column:
    """The likeliest licence family as a struct (p, family), from the array of all probabilities."""
    return F.greatest(*[F.struct(F.get(probability, F.lit(i)).alias("p"), F.lit(f).alias("family")) for i, f in enumerate(families) if f != _NONE])


def _licensed(families: Sequence[str], probability: Column) -> Column:
    """The probability that a paragraph states a licence of any family."""
    return 1.0 - F.get(probability, F.lit(families.index(_NONE))) if _NONE in families else F.lit(1.0)


def _cover(words: Column, wording: Sequence[str]) -> Column:
    """Share of a wording's neighbouring word pairs that stand in the paragraph as they are."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    pairs = [f" {a} {b} " for a, b in zip(wording, wording[1:])]
    return sum((text.contains(p).cast("int") for p in pairs), F.lit(0)) / len(pairs)


def _best_cover(words: Column, wordings: Mapping[str, Sequence[Sequence[str]]]) -> Column:
    return F.greatest(F.lit(0.0), *[_cover(words, w) for texts in wordings.values() for w in texts])


def _may_cover(paragraph: Column, wordings: Mapping[str, Sequence[Sequence[str]]], least_cover: float) -> Column:
    """False only for paragraphs that contain less than ``least_cover`` of every wording.

    If k of a wording's n word pairs are needed, one of any n - k + 1 is there. The
    longest pairs are looked for, since short ones like "of the" stand everywhere.
    """
    followers: dict[str, set[str]] = {}
    for wording in (w for texts in wordings.values() for w in texts):
        pairs = sorted(zip(wording, wording[1:]), key=lambda pair: (-len("".join(pair)), pair))
        needed = max(1, math.ceil(least_cover * len(pairs)))
        for first, second in pairs[: len(pairs) - needed + 1]:
            followers.setdefault(first, set()).add(second)
    starts = "|".join(rf"{first}[^\p{{L}}\p{{N}}]++(?:{'|'.join(sorted(seconds))})" for first, seconds in sorted(followers.items()))
    return F.lower(paragraph).rlike(f"(?<![a-z])(?:{starts})".replace("license", "licen[cs]e"))


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text", least_cover: float = 0.5) -> DataFrame:
    """One row per licence statement: (id_col, paragraph_no, paragraph, family, probability, cover).

    A paragraph that names licences of several families has a row for each of them.

    ``paragraph_no`` counts the lines of the text from 0. ``cover`` is the share of the
    family's best fitting wording that the paragraph contains, and 1 if it names one of
    the family's licences; below ``least_cover`` the paragraph is no finding. Null and empty texts have no rows.
    """
    lines = docs.select(F.col(id_col), F.posexplode(F.split(F.col(text_col), "\n")).alias("paragraph_no", "paragraph"))
    lines = lines.filter(_may_cover(F.col("paragraph"), model.notices, least_cover) | _names_license(F.col("paragraph")))
    # Written, so that the later filter on the result does not run the classifier once per use of it.
    likely = model.pipeline.transform(lines).select(id_col, "paragraph_no", "paragraph", "words", vector_to_array("probability").alias("probability"))
    scored = Scratch(docs.sparkSession, "licenses").write(likely)
    best = _best(model.families, F.col("probability"))["family"]
    covers = []
    for family, wordings in model.notices.items():
        named = F.lower("paragraph").rlike(_names(family)).cast("double") if family in TITLES else F.lit(0.0)
        worded = F.when(best == family, F.greatest(F.lit(0.0), *[_cover(F.col("words"), w) for w in wordings])).otherwise(0.0)
        covers.append(F.struct(F.lit(family).alias("family"), F.greatest(named, worded).alias("cover")))
    found = scored.select(id_col, "paragraph_no", "paragraph", _licensed(model.families, F.col("probability")).alias("probability"), F.explode(F.array(*covers)).alias("_found"))
    found = found.filter((F.col("probability") >= model.threshold) & (F.col("_found.cover") >= least_cover))
    return found.select(id_col, "paragraph_no", "paragraph", "_found.family", "probability", "_found.cover")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents with its family."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_licenses(documents, fit_license_model(documents))
