"""Nested-to-relational helpers that are not tied to one source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_to_rows(df: DataFrame, entity: str, links: str) -> DataFrame:
    """A map column of relation -> href turned into (entity, relation, href) rows, skipping null links."""
    rows = df.select(F.col(entity).alias("entity"), F.explode(links).alias("relation", "href"))
    return rows.filter(F.col("href").isNotNull())


def union_sources(frames: dict[str, DataFrame], tag: str = "origin") -> DataFrame:
    """Stack one table from many accounts or sources by column name, tagged with where each row came from."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources to stack")
    return out


def flatten_paths(df: DataFrame, variant_col: str, mapping: dict[str, list[str]], typ: str = "string") -> DataFrame:
    """Nested paths to flat columns: each output takes the first of its paths that is present.

    ``mapping`` is output column -> candidate paths ('a.b.c'), such as a
    modify time falling back to a create time.
    """
    from riverbed.functions import json as J

    cols = []
    for out, paths in mapping.items():
        options = [J.get(variant_col, tuple(p.split(".")), typ) for p in paths]
        cols.append(F.coalesce(*options).alias(out))
    return df.select("*", *cols)


def nullify_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    """Empty strings, empty arrays and empty maps in ``cols`` become null (other values pass)."""
    out = df
    types = dict(df.dtypes)
    for c in cols:
        t = types[c]
        if t == "string":
            expr = F.when(F.col(c) != "", F.col(c))
        elif t.startswith("array") or t.startswith("map"):
            expr = F.when(F.size(c) > 0, F.col(c))
        else:
            expr = F.col(c)
        out = out.withColumn(c, expr)
    return out


def distinct_records(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed; map columns compare by their sorted entries.

    Maps cannot be grouped, so each map is replaced by its entries sorted by
    key for the comparison, and the first row of each group is kept.
    """
    maps = [name for name, t in df.dtypes if t.startswith("map")]
    if not maps:
        return df.dropDuplicates()
    staged = df
    for m in maps:
        staged = staged.withColumn(f"_{m}_entries", F.array_sort(F.map_entries(m)))
    keys = [c for c in df.columns if c not in maps] + [f"_{m}_entries" for m in maps]
    return staged.dropDuplicates(keys).drop(*[f"_{m}_entries" for m in maps])


def enrich_detail(rows: DataFrame, details: DataFrame, keys: list[str], fill: dict[str, str] | None = None) -> DataFrame:
    """Rows with their detail columns where a detail row exists; rows without one are kept.

    ``fill`` maps a detail column to a row column that supplies its value
    when the detail is missing or null (for example a parent's field).
    """
    detail_cols = [c for c in details.columns if c not in keys]
    joined = rows.join(details, on=keys, how="left")
    fill = fill or {}
    out = [F.col(c) for c in rows.columns]
    for c in detail_cols:
        if c in rows.columns:
            continue
        out.append((F.coalesce(F.col(c), F.col(fill[c])) if c in fill else F.col(c)).alias(c))
    return joined.select(*out)
