"""The whole pipeline over a small made-up corpus: every stage's decisions show in the packed result."""

import os
import random
import struct

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in two languages, some of them copies, toxic, or with an invented address."""
    rng = random.Random(4)
    stems = {"en": "abcdefgh", "de": "klmnopqrst"}
    kinds = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(400)] for lang, letters in stems.items()}
    docs, labels = [], []
    for i in range(400):
        lang = "de" if i % 4 == 0 else "en"
        words = rng.choices(kinds[lang], k=rng.randint(30, 80))
        toxic = i % 5 == 1
        if toxic:
            words[5:5] = ["grobnik", "vuzzled", "grobnikly"]
        if i % 50 == 2:
            words[3:3] = ["write", "to", f"person{i}@example.org", "today"]
        docs.append((i, " ".join(words), lang, "web", 0))
        labels.append((i, 1, int(toxic)))
    docs += [(1000 + i, docs[i][1], docs[i][2], "web", 0) for i in range(2, 400, 20)]
    docs += [(2000, None, None, None, None), (2001, "", "en", "web", 0)]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").coalesce(2).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{root}/labels.parquet")
    return str(root), docs, labels


def test_stages_take_effect(spark, folder):
    from tokenizers import Tokenizer

    root, docs, labels = folder
    rows = corpus_pipeline.run(spark, root).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences, texts = {}, []
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
        texts += struct.unpack(f"<{r.length}I", r.tokens)
    assert all(n == 1024 or n & (n - 1) == 0 for n in sequences.values())
    stream = tokenizer.decode(texts, skip_special_tokens=False)
    kept = {r.doc_id for r in rows}
    toxic = {i for i, _, t in labels if t}
    assert len(kept & toxic) <= 0.1 * len(toxic) and len(kept & (set(range(400)) - toxic)) >= 300
    assert not any(1000 <= i < 2000 for i in kept) and {2000, 2001} & kept
    assert "write to" in stream and "@example.org" not in stream
    pieces = {lang: sum(r.length for r in rows if r.doc_id < 400 and docs[r.doc_id][2] == lang) for lang in ("en", "de")}
    assert pieces["de"] / sum(pieces.values()) > 0.15


def test_stage_names_and_columns(spark, folder):
    root, docs, _ = folder
    table = spark.read.parquet(f"{root}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near duplicates", "personal data", "mixing", "packing"]
    assert corpus_pipeline.drop_toxic(spark, table, root).columns == table.columns
