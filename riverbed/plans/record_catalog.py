"""One catalogue of the records of all sources in common columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.functions import json as J
from riverbed.functions.lenient import ISO_DATETIME, from_epoch_text
from riverbed.session import in_utc
from riverbed.sources.pages import page_records

#: Per source, the paths of each common column; a later path stands in where the earlier ones give nothing.
RECORD_PATHS: dict[str, dict[str, Sequence[str]]] = {
    "crm": {"record_id": ["id"], "label": ["properties.email"], "modified_at": ["updatedAt", "createdAt"]},
    "odata": {"record_id": ["Id"], "label": ["Name"], "modified_at": ["ModifiedAt"]},
    "search": {"record_id": ["id.videoId"], "label": ["snippet.title"], "modified_at": ["snippet.publishedAt"]},
    "hr": {"record_id": ["userId"], "label": ["lastName"], "modified_at": ["lastModifiedDateTime"]},
    "surveys": {"record_id": ["responseId"], "label": [], "modified_at": ["values.recordedDate", "values.endDate"]},
}


def instant(text: Column) -> Column:
    """An ISO instant or '/Date(ms+zone)/' in UTC; anything else is null."""
    iso = F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))
    return F.coalesce(iso, F.when(text.startswith("/Date("), from_epoch_text(text)))


def given_text(text: Column) -> Column:
    return F.when(text != "", text)


def mapped(record: Column, source: Column, paths: Mapping[str, Mapping[str, Sequence[str]]], column: str, read: Callable[[Column], Column]) -> Column:
    """One common column of records from many sources, by the first path of a record's source that gives a value."""
    value = read(F.lit(None).cast("string"))
    for name, columns in paths.items():
        found = [read(J.exact_text(J.sub(record, *path.split(".")))) for path in columns.get(column, [])]
        if found:
            value = F.when(source == name, F.coalesce(*found)).otherwise(value)
    return value


@in_utc
def record_catalog(spark: SparkSession, root: str, paths: Mapping[str, Mapping[str, Sequence[str]]] = RECORD_PATHS) -> DataFrame:
    """Identifier, label and last change of every landed record, across sources; equal rows appear once.

    ``paths`` maps sources to the places of the three columns, so a new source is a new
    entry. All sources are read in one pass.
    """
    pages = read_table(spark, root, "api_pages").filter(F.col("source").isin(*paths))
    records = page_records(pages, exact=True)
    columns = {"record_id": given_text, "label": given_text, "modified_at": instant}
    flat = records.select("source", "endpoint", *[mapped(F.col("_rec"), F.col("source"), paths, c, read).alias(c) for c, read in columns.items()])
    return flat.filter("record_id IS NOT NULL").distinct()
