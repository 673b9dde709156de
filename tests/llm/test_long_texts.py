"""Texts of a million characters are read in full, and twice the text takes about twice the time."""

import os
import time

from pyspark.sql import functions as F

from riverbed.llm import fingerprints, packing, personal_data


def seconds(run):
    began = time.perf_counter()
    run()
    return time.perf_counter() - began


def test_long_runs_of_spaces_are_encoded():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " " * 1_000_000 + "a"
    assert packing.load_encoder(path)(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_fingerprint_of_one_long_line(spark):
    def run(size):
        df = spark.createDataFrame([("some words " * (size // 11),)], "text string")
        return lambda: df.select(fingerprints.fingerprint(F.col("text"))).collect()

    run(1000)()
    assert seconds(run(4_000_000)) < 4 * seconds(run(2_000_000)) + 1


def test_leaves_line_up_after_an_edit(spark):
    text = " ".join(f"word{i} goes here and there" for i in range(300))
    prints = spark.createDataFrame([(text, text.split(" ", 1)[1])], "a string, b string").select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    assert prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] > 0.95


def test_thousands_of_spans_in_one_text(spark):
    def run(count):
        df = spark.createDataFrame([("mail x.y@example.org or 555-010-9999 now " * count,)], "text string")
        found = df.select(F.size(personal_data.candidates(F.col("text"))).alias("loose"), F.size(personal_data.base_spans(F.col("text"))).alias("plain"))
        return lambda: found.collect()

    run(10)()
    assert tuple(run(25_000)()[0]) == (50_000, 25_000)
    assert seconds(run(20_000)) < 4 * seconds(run(10_000)) + 1


def test_texts_without_an_at_sign_are_passed_over(spark):
    """Looking for addresses where none can be takes less time than cutting the text at them once."""
    pattern = personal_data._BASE["email"]
    df = spark.range(0, 160, 1, 8).select(F.repeat(F.concat(F.lit("some words "), F.col("id")), 80_000).alias("text"))

    def run(column):
        return lambda: df.agg(F.sum(F.size(column))).collect()

    cut, found = run(F.split("text", pattern, -1)), run(personal_data._positions(F.col("text"), pattern))
    cut(), found()
    assert seconds(found) < 0.7 * seconds(cut)
