"""Landed export files: ZIP archives (of gzip NDJSON or JSON documents), NDJSON and CSV reports.

Only the container formats need Python: unzipping, gunzipping and splitting
CSV records (quoted cells may hold line breaks). Those run per file inside
``mapInArrow`` on the executors, emitting Arrow batches of bounded size;
JSON parsing, typing and selection happen afterwards in Spark expressions.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-file helpers below run in executor Python workers; shipping this
# module's functions by value means executors need only the standard library
# and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS_SCHEMA = "path string, modification_time timestamp, member string, data binary, error string"
CSV_SCHEMA = "path string, modification_time timestamp, record_index int, header array<string>, cells array<string>"

BATCH_ROWS = 1024
BATCH_BYTES = 64 << 20

MEMBERS_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("modification_time", pa.timestamp("us", tz="UTC")),
        ("member", pa.string()),
        ("data", pa.binary()),
        ("error", pa.string()),
    ]
)
CSV_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("modification_time", pa.timestamp("us", tz="UTC")),
        ("record_index", pa.int32()),
        ("header", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
    ]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def _members(path, mtime, content) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        yield (path, mtime, None, None, f"bad archive: {exc}")
        return
    with archive:
        for info in archive.infolist():
            if info.is_dir():
                continue
            try:
                data = archive.read(info)
                if info.filename.endswith(".gz"):
                    data = gzip.decompress(data)
                yield (path, mtime, info.filename, data, None)
            except (OSError, EOFError, zipfile.BadZipFile, zlib.error) as exc:
                yield (path, mtime, info.filename, None, f"bad member: {exc}")


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buf: list[tuple] = []
    size = 0
    for batch in batches:
        cols = batch.to_pydict()
        for path, mtime, content in zip(cols["path"], cols["modification_time"], cols["content"]):
            for row in _members(path, mtime, content or b""):
                buf.append(row)
                size += len(row[3] or b"")
                if len(buf) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield _batch(buf, MEMBERS_ARROW)
                    buf, size = [], 0
    if buf:
        yield _batch(buf, MEMBERS_ARROW)


def archive_members(files: DataFrame) -> DataFrame:
    """One row per member of each ZIP file, gzip members decompressed; bad archives give an ``error`` row."""
    return files.select("path", "modification_time", "content").mapInArrow(_unzip_batches, MEMBERS_SCHEMA)


def text_lines(df: DataFrame, data_col: str) -> DataFrame:
    """Split decoded text into lines: ``line_no`` (1-based) and ``line`` (CR stripped, invalid UTF-8 replaced)."""
    text = F.make_valid_utf8(F.col(data_col).cast("string"))
    exploded = df.select("*", F.posexplode(F.split(text, "\n", -1)).alias("_pos", "_line"))
    return exploded.select(
        *[c for c in df.columns if c != data_col],
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_line", "\r$", "").alias("line"),
    )


def _csv_rows(path, mtime, content) -> Iterator[tuple]:
    text = (content or b"").decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    reader = csv.reader(io.StringIO(text, newline=""))
    header = None
    n = 0
    for cells in reader:
        if not cells:  # a blank line is no record
            continue
        if header is None:
            header = cells
            continue
        n += 1
        yield (path, mtime, n, header, cells)


def _csv_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buf: list[tuple] = []
    for batch in batches:
        cols = batch.to_pydict()
        for path, mtime, content in zip(cols["path"], cols["modification_time"], cols["content"]):
            for row in _csv_rows(path, mtime, content):
                buf.append(row)
                if len(buf) >= BATCH_ROWS:
                    yield _batch(buf, CSV_ARROW)
                    buf = []
    if buf:
        yield _batch(buf, CSV_ARROW)


def csv_records(files: DataFrame) -> DataFrame:
    """CSV records of each file with its header: ``record_index`` is the 1-based data record.

    A leading UTF-8 BOM is removed; quoting follows RFC 4180 (quoted cells
    may hold commas, doubled quotes and line breaks); CRLF ends records.
    """
    return files.select("path", "modification_time", "content").mapInArrow(_csv_batches, CSV_SCHEMA)


def normalize_header(name) -> F.Column:
    """Report headers lower-cased with spaces as '_'."""
    return F.regexp_replace(F.lower(F.trim(name)), " ", "_")


def cell(name: str) -> F.Column:
    """The cell under a normalized header name; empty or absent cells are null."""
    headers = F.transform("header", normalize_header)
    pos = F.array_position(headers, name)
    v = F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))
    return F.when(v != "", v)
