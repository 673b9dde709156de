"""API page jobs checked against plain-Python versions, at a small scale and on odd rows."""

import json
from collections import Counter

import pytest

from riverbed.plans import pages as P
from tests import plain_pages as R
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def _same(got_rows, want_rows):
    assert_same_rows(got_rows, want_rows)


def test_page_drain(spark, root):
    _same(P.page_drain(spark, root).collect(), R.page_drain(root))


def test_unwrap_pages(spark, root):
    got = [(r[0], r[1], r[2], json.dumps(json.loads(r[3]), sort_keys=True)) for r in P.unwrap_pages(spark, root).collect()]
    assert Counter(got) == Counter(R.unwrap_pages(root))


def test_crm_objects(spark, root):
    want = list(R.crm_objects(root).values())
    _same(P.crm_objects_ingest(spark, root).collect(), want)


def test_crm_derived_deletes(spark, root):
    want = [(e, i, t) for (e, i), t in R.crm_deletes(root).items()]
    _same(P.crm_derived_deletes(spark, root).collect(), want)


def test_crm_contacts_current(spark, root):
    _same(P.crm_contacts_current(spark, root).collect(), R.crm_contacts_current(root))


def test_contained_entities(spark, root):
    _same(P.contained_entities_ingest(spark, root).collect(), R.contained_entities(root))


def test_sheet_values(spark, root):
    _same(P.sheet_values_ingest(spark, root).collect(), R.sheet_values(root))


def test_search_results(spark, root):
    _same(P.search_results_ingest(spark, root).collect(), R.search_results(root))


def test_hr_users(spark, root):
    _same(P.hr_users_ingest(spark, root).collect(), R.hr_users(root))


def test_survey_answers(spark, root):
    _same(P.survey_answers(spark, root).collect(), R.survey_answers(root))


def test_explode_children(spark, root):
    _same(P.explode_children(spark, root).collect(), R.explode_children(root))


def test_snake_case_keys_renames_every_level(spark, root):
    for row in P.snake_case_keys(spark, root).collect():
        doc = json.loads(row["renamed_json"])
        stack = [doc]
        while stack:
            node = stack.pop()
            if isinstance(node, dict):
                for k, v in node.items():
                    assert k == k.lower() and " " not in k
                    stack.append(v)
            elif isinstance(node, list):
                stack.extend(node)


def test_survey_rollup_shares_sum_to_one(spark, root):
    rows = P.survey_rollup(spark, root).collect()
    totals = Counter()
    for r in rows:
        totals[(r["survey_id"], r["question_id"])] += r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())
