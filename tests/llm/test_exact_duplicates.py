from collections import defaultdict

import pytest

from riverbed.llm import exact_duplicates as E
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copies_match_sql(spark, data_dir, scale):
    folder = str(data_dir / scale)
    assert_matches_sql(E.document_copies(spark, folder), folder, E.DOCUMENT_COPIES_SQL)


def plain_groups(rows):
    groups = defaultdict(list)
    for key, text in rows:
        text = "".join(c if c not in " \t\n\v\f\r" else " " for c in text or "")
        while "  " in text:
            text = text.replace("  ", " ")
        groups[text].append(key)
    keep = {t: min((k for k in ids if k is not None), default=None) for t, ids in groups.items()}
    return sorted(((k, keep[t], len(ids), k == keep[t]) for t, ids in groups.items() for k in ids), key=repr)


def test_odd_rows(table):
    long = "x" * 300
    rows = [(1, None), (2, ""), (3, " "), (4, "\n \t"), (5, "a b"), (6, "a b"), (7, "a\r\nb"), (7, "a\r\nb"), (8, "a  b ")]
    rows += [(9, long + "a"), (10, long + "b"), (11, long + "a"), (None, "a b"), (None, "alone"), (12, "word " * 200_000), (13, "word\n" * 200_000)]
    named = [(k, t, 0, "x") for k, t in rows]
    found = E.exact_duplicates(table(named, "id long, text string, hash int, keep_id string"), "id", carry=["hash"])
    assert found.columns == ["id", "hash", "keep_id", "group_size", "kept"]
    assert sorted(((r.id, r[2], r.group_size, r.kept) for r in found.collect()), key=repr) == plain_groups(rows)
    assert E.exact_duplicates(table([], "doc_id long, text string")).count() == 0


def test_many_copies_and_full_bitmaps(spark, monkeypatch):
    monkeypatch.setattr(E, "_SLOTS", 1 << 3)
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text', concat('text ', id div 2)) as text")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in E.exact_duplicates(docs).collect()]
    assert sorted(found, key=repr) == plain_groups(rows)
