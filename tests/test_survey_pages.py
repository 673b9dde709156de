"""Progress through survey pages against a plain Python version."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from riverbed.plans import survey_pages as S
from tests import plain_pages as R
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def _page_lists(root):
    latest = {}
    for row in pq.read_table(f"{root}/survey_definitions.parquet").to_pylist():
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("pages"), list):
            version = (row["fetched_at"], row["definition_id"])
            if row["survey_id"] not in latest or version > latest[row["survey_id"]][0]:
                latest[row["survey_id"]] = (version, body["pages"])
    return {s: sorted(p, key=lambda x: (x["position"] is None, x["position"] or 0)) for s, (_, p) in latest.items()}


def test_rollup_by_page(spark, root):
    answers = defaultdict(list)
    for survey, response, question, *_ in R.survey_answers(root):
        answers[survey].append((response, question.split("_")[0]))
    want = []
    for survey, pages in _page_lists(root).items():
        place = {}
        for number, page in enumerate(pages, 1):
            for question in page["questions"]:
                place.setdefault(question["id"], number)
        visits = [(response, place[q]) for response, q in answers[survey] if q in place]
        last = {r: max(n for other, n in visits if other == r) for r, _ in visits}
        for number, page in enumerate(pages, 1):
            here = [r for r, n in visits if n == number]
            share = len(set(here)) / len(last) if last else None
            stops = sum(n == number for n in last.values())
            want.append((survey, number, page["id"], page["title"], len(page["questions"]), len(here), len(set(here)), share, stops))
    assert want
    assert_same_rows(S.survey_rollup_by_page(spark, root).collect(), want)


def test_odd_definitions(spark):
    """Made-up definitions: broken and older versions, pages without position or questions, a question on two pages."""
    body = json.dumps(
        {
            "pages": [
                {"id": "none", "position": None, "questions": [{"id": "Q3"}]},
                {"id": "second", "title": "", "position": 2, "questions": [{"id": "Q1"}, {"id": "Q2"}]},
                {"id": "tie", "position": 2, "title": None},
                {"id": "first", "title": "Start", "position": 1, "questions": [{"id": "Q1"}]},
            ]
        }
    )
    definitions = spark.createDataFrame(
        [("s", 1, 5, '{"pages": []}'), ("s", 2, 5, body), ("s", 3, 9, '{"pages": ['), ("s", 4, 9, '{"pages": {}}'), ("s", 5, 9, None)],
        "survey_id string, definition_id long, fetched_at long, body string",
    )
    answers = spark.createDataFrame(
        [("s", "a", "Q1_2"), ("s", "a", "Q1"), ("s", "a", "Q2"), ("s", "b", "Q1"), ("s", "c", "Q9"), ("other", "d", "Q1")],
        "survey_id string, response_id string, question_id string",
    )
    rows = S.page_progress(S.numbered_pages(definitions), answers).orderBy("page_number").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, "first", "Start", 1, 3, 2, 1.0, 1),
        (2, "second", "", 2, 1, 1, 0.5, 1),
        (3, "tie", None, 0, 0, 0, 0.0, 0),
        (4, "none", None, 1, 0, 0, 0.0, 0),
    ]
