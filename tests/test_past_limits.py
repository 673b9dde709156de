"""Inputs that are longer, deeper or odder than the usual ones, with their results written out."""

import datetime as dt
import gzip
import io
import json
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from riverbed.functions import lenient
from riverbed.operators import increments
from riverbed.operators.cursors import CursorStore
from riverbed.sources import archives, hl7, pages

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def process_zone(request):
    """Run with the Python process in another time zone."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield request.param
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_cursors_do_not_depend_on_the_process_time_zone(spark, process_zone):
    df = spark.sql("SELECT timestamp '2024-02-29 20:00:00Z' + make_interval(0, 0, 0, 0, id) AS t, id FROM range(6)")
    since = "2024-02-29T20:30:00Z"
    last = dt.datetime(2024, 3, 1, 1, tzinfo=UTC)
    assert increments.next_cursor(df, "t", since) == last
    rows, boundary = increments.capped_batch(df, "t", since, 3)
    assert (rows.count(), boundary) == (3, dt.datetime(2024, 2, 29, 23, tzinfo=UTC))
    rows, end = increments.windowed_increment(df, "t", 3600, 0, "2024-03-01T01:00:00Z")
    assert (rows.count(), end) == (5, last)


def test_each_table_keeps_its_newest_cursor(spark, tmp_path):
    folder = str(tmp_path / "cursors")
    first, second = CursorStore(spark, folder), CursorStore(spark, folder)
    hour = [dt.datetime(2024, 1, 1, h, tzinfo=UTC) for h in range(4)]
    first.save("a", hour[3])
    second.save("b", hour[1])
    CursorStore(spark, folder).save("a", hour[2])
    found = first.load().select("table_name", F.unix_micros("cursor") / 3_600_000_000).collect()
    assert {r[0]: r[1] % 24 for r in found} == {"a": 2, "b": 1}


def test_keys_are_renamed_next_to_very_long_values(spark):
    value = "x\\\"Y: " * 200_000
    text = '{"aKey": "' + value + '", "In Side": {"lastName": ["someText"]}}'
    df = spark.createDataFrame([(text,)], "t string")
    renamed = df.select(pages.snake_case_json(F.col("t"))).first()[0]
    assert json.loads(renamed) == {"a_key": json.loads(f'"{value}"'), "in_side": {"last_name": ["someText"]}}


@pytest.mark.parametrize(
    ("text", "decoded"),
    [
        ("A\\E\\T\\E\\B", "A\\T\\B"),
        ("a\\F\\b\\S\\c\\T\\d\\R\\e", "a|b^c&d~e"),
        ("\\H\\bold\\N\\ text", "bold text"),
        ("\\X41\\ and \\.br\\", "\\X41\\ and \\.br\\"),
        ("ends with \\", "ends with \\"),
        ("\\T", "\\T"),
        ("\\Q\\T\\", "\\Q&"),
        ("plain", "plain"),
        ("\\H\\", None),
    ],
)
def test_escapes_are_read_once_from_left_to_right(spark, text, decoded):
    df = spark.createDataFrame([(text, "|", "^", "~", "\\", "&")], "t string, fs string, cs string, rs string, es string, ss string")
    assert df.select(hl7.decode_escapes(F.col("t"))).first()[0] == decoded


@pytest.mark.parametrize(
    ("text", "number"),
    [("3.99999999999", 3), ("-3.99999999999", -3), ("3.9", 3), ("7", 7), (" 12. ", 12), (".5", 0), ("-.99999999999", 0), ("1e3", 1000), ("x", None), ("", None)],
)
def test_fractions_are_cut_off(spark, text, number):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient.to_long_lenient(F.col("t"))).first()[0] == number


def files(spark, *contents):
    moment = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(f"f{i}", moment, bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, content binary")


def test_csv_with_long_cells_and_blank_lines(spark):
    long = "y" * 300_000
    rows = archives.csv_records(files(spark, f"A,B\r\n1,{long}\r\n\r\n2,z\r\n".encode())).orderBy("record_index").collect()
    assert [(r.record_index, r.cells) for r in rows] == [(1, ["1", long]), (2, ["2", "z"])]


def test_damaged_archive_member_gives_an_error_row(spark):
    good = gzip.compress(b"line")
    damaged = good[:10] + b"\xff\xff\xff\xff" + good[14:]  # deliberately corrupted for this test
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("good.gz", good)
        archive.writestr("damaged.gz", damaged)
    rows = {r.member: r for r in archives.archive_members(files(spark, buffer.getvalue())).collect()}
    assert bytes(rows["good.gz"].data) == b"line" and rows["good.gz"].error is None
    assert rows["damaged.gz"].data is None and rows["damaged.gz"].error.startswith("bad member")


def test_objects_of_any_depth_are_listed(spark):
    from riverbed.plans.quality import object_paths

    body = '{"k":' * 70 + "1" + "}" * 70
    df = spark.createDataFrame([(1, body)], "id int, body string").select("id", F.parse_json("body").alias("v"))
    assert max(len(r.path.split(".")) for r in object_paths(df, "id", "v").collect()) == 70


def test_text_records_keep_their_quotes(spark):
    moment = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(1, "crm", "e", "w", 0, moment, 200, '{"results": ["abc", {"b": 1, "a": 2.0}]}', None)]
    schema = "page_id long, source string, endpoint string, work_key string, page_no int, fetched_at timestamp, status_code int, body string, next_token string"
    found = pages.page_records(spark.createDataFrame(rows, schema)).orderBy("record_index").collect()
    assert [r["_raw"] for r in found] == ['"abc"', '{"b":1,"a":2.0}']
