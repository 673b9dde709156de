"""Prepare a training corpus: from landed documents to packed token sequences.

Each stage takes (spark, docs, folder of landed tables) and works on all documents that
the stage before it kept. All but the last return documents with the columns that they
came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm import mixing, near_duplicates, packing, personal_data, toxicity
from riverbed.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.with_toxicity(docs, toxicity.fit_on_labels(spark, folder), score_col="_toxicity")
    return scored.filter("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (5-word shingles, at least 80% alike): the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = groups.filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.fit_judge(docs.select("text")), out="_spans")
    text = personal_data.redacted(F.col("text"), F.col("_spans"))
    redacted = found.withColumn("text", text)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated as often as the target shares of the languages ask for, but at least once."""
    mixed = mixing.with_mixing_rates(docs, mixing.vetted_languages(spark, folder), mixing.LANGUAGE_TARGETS, least=1.0)
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), mixing.copies(F.col("mix_rate"), F.col("doc_id")))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 1,024, one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents; each stage's result is written before the next one reads it."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for place, (_, stage) in enumerate(STAGES):
        after = scratch.write(stage(spark, docs, folder))
        if place:
            scratch.drop(docs)
        docs = after
    return docs
