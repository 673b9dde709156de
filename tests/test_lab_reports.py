"""Laboratory reports against a plain Python reader."""

import datetime as dt
from itertools import groupby

import pytest

from riverbed.plans.lab_reports import hl7_lab_reports, lab_reports
from riverbed.sources import hl7 as H
from tests import plain_hl7 as R
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def _reports(root):
    for (path, message), rows in groupby(R.segment_rows(root), key=lambda r: r[:2]):
        rows = list(rows)

        def value(row, n, comp=None):
            fs, cs, rs, es, ss = row[6]
            text = R._pick(R._field(row[4], n), rs, 1)
            return R.decode(R._pick(text, cs, comp) if comp else text, fs, cs, rs, es, ss)

        for i, row in enumerate(rows):
            if row[3] != "OBX":
                continue
            order = next((j for j in range(i, -1, -1) if rows[j][3] == "OBR"), None)
            head = (None,) * 5
            if order is not None:
                end = next((j for j in range(order + 1, len(rows)) if rows[j][3] == "OBR"), len(rows))
                specimen = next((value(r, 4, 1) for r in rows[order:end] if r[3] == "SPM"), None)
                head = (*[value(rows[order], n, c) for n, c in ((2, 1), (3, 1), (4, 1), (4, 2))], specimen)
            below = next((j for j in range(i + 1, len(rows)) if rows[j][3] != "NTE"), len(rows))
            notes = [value(r, 3) for r in rows[i + 1 : below]]
            yield (path, message, row[2], *head, value(row, 3, 1), value(row, 5), value(row, 6, 1), [n for n in notes if n is not None])


def test_reports(spark, root):
    want = list(_reports(root))
    assert any(row[-1] for row in want)
    assert_same_rows(hl7_lab_reports(spark, root).collect(), want)


def test_orders_specimens_and_notes_of_a_message(spark):
    """A made-up message: a result before any order, two orders, specimens after the results, notes at several places."""
    lines = [
        "MSH|^~\\&|LAB|||||||1", "SPM|1|||EARLY", "OBX|1|NM|A||1|g", "OBR|1|P1^x|F1|CBC^Blood", "NTE|1||order note", "OBX|1|NM|B||2|g",
        "NTE|1||first", "NTE|2||", "NTE|3||a\\T\\b", "OBX|2|NM|C||3", "SPM|1|||", "SPM|2|||BLD", "NTE|1||specimen note", "OBR|2||F2|", "OBX|1|ST|D||x~y|",
    ]
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("f", now, 1, bytearray("\r".join(lines).encode()))], "path string, modification_time timestamp, length long, content binary")
    rows = {r["code"]: tuple(r)[3:8] + tuple(r)[9:] for r in lab_reports(H.segments(H.messages(files))).collect()}
    assert rows == {
        "A": (None, None, None, None, None, "1", "g", []),
        "B": ("P1", "F1", "CBC", "Blood", None, "2", "g", ["first", "a&b"]),
        "C": ("P1", "F1", "CBC", "Blood", None, "3", None, []),
        "D": (None, "F2", None, None, None, "x", None, []),
    }
