import math
import random
import re
from collections import Counter

import pytest

from riverbed.llm import ranked_search as R
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equal_sql(spark, data_dir, scale):
    folder = str(data_dir / scale)
    assert_matches_sql(R.benchmark_matches(spark, folder), folder, R.BENCHMARK_MATCHES_SQL)


def plain_ranks(docs, queries, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    words = [(key, Counter(split(text))) for key, text in docs]
    sizes = [sum(c.values()) for _, c in words]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in words for t in c)
    out = []
    for name, text in queries:
        found = []
        for (key, c), size in zip(words, sizes, strict=True):
            score = 0
            for t in split(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * size * n // total)))
            if score > 0 and key is not None:
                found.append((-score, key))
        out += [(name, i + 1, key, -score) for i, (score, key) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_many_queries_against_a_plain_version(table, monkeypatch):
    monkeypatch.setattr(R, "_BLOCK_CHARS", 3000)
    monkeypatch.setattr(R, "_BLOCK_CELLS", 1 << 12)
    rng = random.Random(3)
    kinds = [f"w{i}" for i in range(60)] + ["Über", "straße", "ÉTÉ", "日本語"]
    text = lambda most: " ".join(rng.choices(kinds, [1 / (i + 1) for i in range(len(kinds))], k=rng.randint(1, most)))
    docs = [(i, text(40)) for i in range(150)]
    docs += [(1000 + i, t) for i, (_, t) in enumerate(docs[:20])]  # ties
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "W1 w1,w1-" * 50_000), (None, "w3 w4")]
    queries = [(f"q{i}", text(30)) for i in range(80)] + [("none", "unheard words"), ("empty", ""), ("null", None)]
    found = R.rank_documents(table([(*d, 7) for d in docs], "doc_id long, text string, score int"), table(queries, "name string, q string"), 5, query_id="name", query_text="q")
    assert found.columns == ["name", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_ranks(docs, queries, 5)


def test_shared_sums_are_planned_once():
    common = [b"the", b"old", b"stone", b"bridge"]
    plan = R.plan_sums([[*common, b"a%d" % i] for i in range(50)])
    # Four shared terms become one node in two layers; each query adds its own term.
    assert all(len(p) == 2 for p in plan.parts) and sum(len(left) for left, _ in plan.layers) == 3


def test_empty_tables(table):
    none = table([], "doc_id long, text string")
    asked = table([(1, "a b")], "item_id long, text string")
    assert R.rank_documents(none, asked).count() == 0
    assert R.rank_documents(table([(1, "a b")], "doc_id long, text string"), table([], "item_id long, text string")).count() == 0
