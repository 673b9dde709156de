import hashlib
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import fingerprints, toxicity


def labelled_texts(n, seed):
    """Made-up texts; the toxic ones hold forms of two invented insults."""
    rng = random.Random(seed)
    plain = ["".join(rng.choice("abcdeflmnorst") for _ in range(rng.randint(2, 7))) for _ in range(600)]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(10, 120))]
        if i % 4 == 0:
            for _ in range(1 + len(words) // 25):
                words[rng.randrange(len(words))] = rng.choice(["grobnik", "vuzzled"]) + rng.choice(["", "s", "ly", "ness"])
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_model_on_held_out_texts_and_new_spellings():
    rows = labelled_texts(900, 1)
    train, test = rows[:700], rows[700:]
    model = toxicity.fit([t for t, _ in train], [y for _, y in train], buckets=1 << 16)
    score = model.scorer()
    right = sum((s >= 0.5) == bool(y) for s, (_, y) in zip(score([t for t, _ in test]), test, strict=True))
    assert right / len(test) >= 0.9
    toxic, clean = score(["what a grobnikk you are vuzzledd", "what a day you have had"])
    assert toxic > 0.5 > clean


def test_words_count_in_full():
    stem = "x" * 50
    bucket, word = toxicity.word_features([stem + "abc", stem + "xyz", ""], 1 << 20)
    assert set(bucket[word == 0]) != set(bucket[word == 1])
    rows = labelled_texts(900, 3)
    # A script without spaces: all words of a text run together into one.
    joined = [("".join(t.split()), y) for t, y in rows]
    model = toxicity.fit([t for t, _ in joined[:700]], [y for _, y in joined[:700]], buckets=1 << 16)
    scores = model.scorer()([t for t, _ in joined[700:]])
    toxic = [s for s, (_, y) in zip(scores, joined[700:], strict=True) if y]
    clean = [s for s, (_, y) in zip(scores, joined[700:], strict=True) if not y]
    assert sum(toxic) / len(toxic) > sum(clean) / len(clean) + 0.2


def test_texts_without_words_get_the_base_rate():
    model = toxicity.fit(["", " ", "...", "!"], [0, 1, 0, 0])
    assert 0 < model.scorer()([None])[0] < 0.5


def test_training_returns_its_memory():
    """The process that trains goes on to run jobs, so it must not keep what training took."""
    code = """
import random, re
from riverbed.llm import toxicity

def held():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

rng = random.Random(1)
words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(20_000)]
texts = [" ".join(rng.choices(words, k=300)) for _ in range(3000)]
toxicity.fit(texts[:100], [i % 2 for i in range(100)], epochs=1)
before = held()
model = toxicity.fit(texts, [i % 2 for i in range(3000)], epochs=1)
print(held() - before)
"""
    root = Path(toxicity.__file__).parents[2]
    kept = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True, timeout=300)
    assert float(kept.stdout) < 50


def landed(table, folder, rows):
    table([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    table([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_driver_does_not_train(spark, table, tmp_path, monkeypatch):
    """Texts and training would take memory that the driver needs for the jobs that follow."""
    folder = landed(table, tmp_path, labelled_texts(40, 4))
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: toxicity.ToxicityModel(np.zeros(1, np.float32), float(os.getpid())))
    assert toxicity.fit_on_labels(spark, folder).intercept != os.getpid()


def test_task_trains_the_same_model(spark, table, tmp_path):
    folder = landed(table, tmp_path / "some", labelled_texts(300, 5))
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.filter(~toxicity.held_out(F.col("doc_id"))).withColumnRenamed("toxic", "label")
    here, there = toxicity.fit(*toxicity.training_sample(docs, labels)), toxicity.fit_on_labels(spark, folder)
    assert here.intercept == there.intercept and here.grams.any() and np.array_equal(here.grams, there.grams)
    assert toxicity.fit_on_labels(spark, landed(table, tmp_path / "none", [("a text", None)])).scorer()(["any text"])[0] == 0.5


def test_sample_is_bounded_and_whole(table):
    docs = [(i, f"text {i % 500}") for i in range(1000)] + [(2000, "long " * 30_000), (2001, None)]
    labels = [(i, i % 2) for i in range(1000)] + [(2000, 1), (2001, 1), (None, 1), (3000, None)]
    args = table(docs, "doc_id long, text string"), table(labels, "doc_id long, label int")
    texts, found = toxicity.training_sample(*args, max_rows=5000)
    assert len(texts) == len(set(texts)) == 501 and "long " * 30_000 in texts and set(found) == {0, 1}
    texts, _ = toxicity.training_sample(*args, max_rows=100)
    assert 50 < len(texts) < 150
    texts, _ = toxicity.training_sample(*args, max_chars=1000)
    assert 0 < sum(map(len, texts)) <= 1000


def test_scores_of_odd_texts(table):
    rows = labelled_texts(300, 2)
    model = toxicity.fit([t for t, _ in rows], [y for _, y in rows], buckets=1 << 16)
    odd = [(1, None, 9), (2, "", 9), (3, "... !!", 9), (4, "word " * 200_000, 9)]
    scored = toxicity.with_toxicity(table(odd, "doc_id long, text string, toxicity int"), model).collect()
    by_id = {r.doc_id: r.toxicity for r in scored}
    assert all(0 <= s <= 1 for s in by_id.values()) and by_id[1] == by_id[2] == by_id[3] < 0.5
    assert toxicity.with_toxicity(table([], "text string"), model).count() == 0


def test_without_labels_to_learn_from():
    assert toxicity.fit([], []).scorer()(["any text"])[0] == 0.5
    assert toxicity.fit(["a", "b"], [0, 0]).scorer()(["any text"])[0] < 0.5


def test_document_scores_separate_the_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").filter("toxic is not null").collect()
    clean = [r.predicted for r in rows if r.toxic == 0]
    toxic = [r.predicted for r in rows if r.toxic == 1]
    assert sum(clean) / len(clean) < 0.03
    assert sum(toxic) / len(toxic) > 0.6


def printed(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [r[1] for r in df.select("id", fingerprints.fingerprint(F.col("text"))).orderBy("id").collect()]


def test_fingerprints_stand_for_texts(spark):
    texts = ["", None, "a", "a\n", "a\n\nb", "a\nb", "\n\na", "x" * 32, "x" * 64, "ü" * 33, "a"]
    prints = printed(spark, texts)
    assert prints[0] == prints[1] and prints[2] == prints[-1]
    assert len(set(prints)) == len(texts) - 2


def test_likeness_and_the_place_of_an_edit(spark):
    lines = [[f"section {s} paragraph {p} has words of its own {s * p}" for p in range(4)] for s in range(5)]
    left = "\n\n".join("\n".join(s) for s in lines)
    lines[3][2] = "this one was written anew"
    right = "\n\n".join("\n".join(s) for s in lines)
    df = spark.createDataFrame([(left, right, "nothing in common")], "a string, b string, c string")

    def tree(name):
        return fingerprints.merkle_tree(F.col(name))

    def mark(name):
        return fingerprints.fingerprint(F.col(name))

    row = df.select(
        fingerprints.changed_paragraphs(tree("a"), tree("b")).alias("changed"),
        fingerprints.changed_paragraphs(tree("a"), tree("a")).alias("same"),
        fingerprints.likeness(mark("a"), mark("b")).alias("near"),
        fingerprints.likeness(mark("a"), mark("c")).alias("far"),
        fingerprints.likeness(mark("a"), mark("a")).alias("equal"),
    ).first()
    assert [tuple(c) for c in row.changed] == [(3, 2)] and row.same == []
    assert 0.85 < row.near < 1 and row.far == 0 and row.equal == 1


def test_next_text_by_id_over_ranges(table):
    rng = random.Random(4)
    ids = rng.sample(range(-500, 500), 120)
    df = table([(i, f"text {i}", "x") for i in ids], "doc_id long, text string, extra string")
    ordered = sorted(ids)
    after = dict(zip(ordered, ordered[1:] + ordered[:1], strict=True))
    for parts in (1, 7):
        rows = fingerprints.with_next_text(df, "doc_id", "text", parts=parts).collect()
        assert {r.doc_id: r.next_text for r in rows} == {i: f"text {n}" for i, n in after.items()}


def test_next_text_of_odd_tables(table):
    schema = "doc_id long, text string"
    one = fingerprints.with_next_text(table([(5, "only")], schema), "doc_id", "text").collect()
    assert [tuple(r) for r in one] == [(5, "only", "only")]
    odd = table([(None, "none"), (1, "b"), (1, "b"), (2, None)], schema)
    rows = fingerprints.with_next_text(odd, "doc_id", "text", parts=3).collect()
    assert sorted((r.doc_id or 0, r.next_text or "") for r in rows) == [(0, "b"), (1, ""), (1, "b"), (2, "none")]
    assert fingerprints.with_next_text(table([], schema), "doc_id", "text").count() == 0


def test_edited_copies_of_the_documents(spark, sf):
    rows = fingerprints.document_fingerprints(spark, sf).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    ordered = sorted(texts)
    after = dict(zip(ordered, ordered[1:] + ordered[:1], strict=True))
    assert len(rows) == len(texts)
    for r in rows:
        text, n = texts[r.doc_id], len(texts[r.doc_id]) // 4
        edited = text[: len(text) - n] + texts[after[r.doc_id]][:n]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
    long = [r for r in rows if r.n_chars > 400]
    assert all(r.near_edited > 0.4 for r in long) and sum(r.near_next < 0.2 for r in long) > 0.9 * len(long)
