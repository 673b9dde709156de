"""HL7 jobs checked against a plain-Python reader, at a small scale and on odd rows.

The hand-written messages below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverbed.plans import hl7 as P
from riverbed.sources import hl7 as H
from tests import plain_hl7 as R
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_messages(spark, root):
    assert_same_rows(P.hl7_messages(spark, root).collect(), list(R.message_rows(root)))


def test_segments(spark, root):
    want = [(p, mi, si, t, tuple(f), mid) for p, mi, si, t, f, mid, _ in R.segment_rows(root)]
    assert_same_rows(P.hl7_segments(spark, root).collect(), want)


def test_message_times(spark, root):
    want = []
    for path, _, mi, segs in R.messages(root):
        parts = R.delimiters(segs[0])[5]
        raw = R.msh_field(parts, 7)
        want.append((path, mi, raw, R.hl7_time(raw)))
    assert_same_rows(P.hl7_message_times(spark, root).collect(), want)


def test_observations(spark, root):
    assert_same_rows(P.hl7_observations(spark, root).collect(), list(R.observation_rows(root)))


def test_patients(spark, root):
    assert_same_rows(P.hl7_patients(spark, root).collect(), list(R.patient_rows(root)))


def _one_file(spark, text: bytes):
    row = [("/t/a.hl7", dt.datetime(2024, 1, 1), len(text), bytearray(text))]
    return spark.createDataFrame(row, "path string, modification_time timestamp, length long, content binary")


def test_wrappers_line_ends_and_custom_separators(spark):
    text = (
        b"FHS|^~\\&\r\nBHS|^~\\&\nMSH#$~\\&#A#B#C#D#20240101##ADT$A01#M1#P#2.5\r"
        b"PID#1##X1$$$H~X2###DOE$JOHN\rNTE#1##a \\F\\ b \\S\\ c \\H\\x\\N\\ \\E\\\nBTS|1\rFTS|1"
    )
    segs = H.segments(H.messages(_one_file(spark, text)))
    rows = {r["segment_type"]: r for r in segs.collect()}
    assert set(rows) == {"MSH", "PID", "NTE"}
    assert rows["MSH"]["fields"][1] == "#" and rows["MSH"]["message_id"] == "M1"
    note = segs.filter(F.col("segment_type") == "NTE").select(H.value(3).alias("c")).first()["c"]
    assert note == "a # b $ c x \\"


def test_timestamp_precision_and_offsets(spark):
    df = spark.createDataFrame(
        [("2024",), ("202402",), ("20240229",), ("2024022913",), ("20240229133015.1234-0500",), ("20241301",), ("2024x",)],
        "t string",
    )
    got = [r[0] for r in df.select(H.hl7_timestamp(F.col("t"))).collect()]
    assert got == [
        dt.datetime(2024, 1, 1),
        dt.datetime(2024, 2, 1),
        dt.datetime(2024, 2, 29),
        dt.datetime(2024, 2, 29, 13),
        dt.datetime(2024, 2, 29, 18, 30, 15),
        None,
        None,
    ]


def test_segment_tables_agree_with_dedicated_tables(spark, root):
    segs = P._segments(spark, root)
    obx = H.segment_table(segs, "OBX").select(
        "path", "message_index", "segment_index", "set_id", "observation_code", "units", "observation_datetime"
    )
    want = [(r[0], r[1], r[2], r[4], r[6], r[10], r[14]) for r in R.observation_rows(root)]
    assert_same_rows(obx.collect(), want)
    pid = H.segment_table(segs, "PID").select("path", "message_index", "family_name", "birth_date", "postal_code")
    assert_same_rows(pid.collect(), [(r[0], r[1], r[5], r[8], r[11]) for r in R.patient_rows(root)])


def test_all_segment_tables_summary(spark, root):
    rows = {r["segment_type"]: r for r in P.hl7_all_segment_tables(spark, root).collect()}
    assert len(rows) == 23
    counts = {}
    for _, _, _, kind, _, _, _ in R.segment_rows(root):
        counts[kind] = counts.get(kind, 0) + 1
    for kind, r in rows.items():
        assert r["rows"] == counts.get(kind, 0)


def test_composites_match_patient_names(spark, root):
    comps = P.hl7_composites(spark, root).filter((F.col("field") == "PID-5") & (F.col("repetition") == 0))
    got = {(r["path"], r["message_index"]): r["components"].get("family_name") for r in comps.collect()}
    for r in R.patient_rows(root):
        if r[5] is not None:
            assert got[(r[0], r[1])] == r[5]


def test_observations_with_patient(spark, root):
    first_pid = {}
    for path, mi, si, kind, f, mid, d in R.segment_rows(root):
        if kind == "PID" and (path, mi) not in first_pid:
            fs, cs, rs, es, ss = d
            first_pid[(path, mi)] = (
                R.decode(R._pick(R._pick(R._field(f, 3), rs, 1), cs, 1), *d),
                R.decode(R._pick(R._pick(R._field(f, 5), rs, 1), cs, 1), *d),
            )
    want = [(o[0], o[1], o[2], o[6], o[9], *first_pid.get((o[0], o[1]), (None, None))) for o in R.observation_rows(root)]
    assert_same_rows(P.observations_with_patient(spark, root).collect(), want)


def test_message_job_counts_files_with_replaced_bytes(spark, root):
    from pyspark.sql import Observation

    import pyarrow.parquet as pq

    obs = Observation("hl7_files")
    P.hl7_messages(spark, root, observation=obs).collect()
    files = pq.read_table(f"{root}/hl7_files.parquet").to_pylist()
    bad = 0
    for f in files:
        try:
            f["content"].decode("utf-8")
        except UnicodeDecodeError:
            bad += 1
    assert obs.get == {"files": len(files), "files_with_replaced_bytes": bad}


def test_composites_match_identifiers_and_addresses(spark, root):
    comps = P.hl7_composites(spark, root).filter(F.col("field").isin("PID-3", "PID-11")).collect()
    ids, cities = {}, {}
    for r in comps:
        key = (r["path"], r["message_index"])
        if r["field"] == "PID-3":
            ids.setdefault(key, {})[r["repetition"]] = r["components"].get("id_number")
        elif r["repetition"] == 0:
            cities[key] = r["components"].get("city")
    for p in R.patient_rows(root):
        key = (p[0], p[1])
        want_ids = [i for i in p[4] if i is not None]
        got_ids = [v for _, v in sorted(ids.get(key, {}).items()) if v is not None]
        assert got_ids == want_ids, key
        assert cities.get(key) == p[10], key


def test_repetitions_and_extra_components_are_kept(spark):
    pid = "PID|1||A^^^X~B^^^Y||Doe^Jo~Roe^Jo|||F"
    coded = "OBX|1|TX|" + "^".join(f"c{i}" for i in range(1, 13)) + "||v"
    files = spark.createDataFrame([("a.hl7", f"MSH|^~\\&|app\r{pid}\r{coded}".encode())], "path string, content binary")
    files = files.selectExpr("path", "timestamp'2024-01-01' AS modification_time", "length(content) AS length", "content")
    segs = H.segments(H.messages(files))
    values = H.segment_table(segs, "PID").first()["all_values"]
    assert values[2] == [["A", None, None, "X"], ["B", None, None, "Y"]] and values[4] == [["Doe", "Jo"], ["Roe", "Jo"]] and values[3] == []
    assert H.segment_table(segs, "MSH").first()["all_values"][:3] == [[["|"]], [["^~\\&"]], [["app"]]]
    parts = segs.filter("segment_type = 'OBX'").select(H.composite(H.field(3), "CWE").alias("c")).first()["c"]
    assert len(parts) == 12 and parts["identifier"] == "c1" and parts["component_12"] == "c12"
