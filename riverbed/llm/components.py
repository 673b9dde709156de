"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.scratch import Scratch


def connect(links: DataFrame, scratch: Scratch, known: DataFrame | None = None) -> DataFrame:
    """(id, component) for every id that occurs in ``links`` (a, b); component is the smallest id reachable.

    ``known`` is the result for earlier links, which stay valid: the new links only
    join its components, and its ids are part of the result.

    Each round hooks every component to its smallest neighbour, follows the
    hooks to their ends, and keeps only the links that still join two different
    components. At least half of the linked components vanish per round, and the
    minima are taken before the shuffle, so a component with very many links is
    no burden to one task. An empty table gives an empty result.
    """
    if known is not None:
        earlier = known.select(F.col("id").alias("at"), F.col("component").alias("to"))
        links = _relabelled(_relabelled(links, earlier, "a"), earlier, "b")
    ends = links.filter(F.col("a") != F.col("b")).select("a", "b")
    open_links = scratch.write(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    if known is not None and open_links.isEmpty():
        scratch.drop(open_links)
        return known
    labels = scratch.write(open_links.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id")))
    while not open_links.isEmpty():
        hooks = open_links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("at"), F.least("a", "b").alias("to"))
        hooks = _followed(scratch.write(hooks), scratch)
        moved = scratch.write(_relabelled(labels, hooks, "component"))
        rest = _relabelled(_relabelled(open_links, hooks, "a"), hooks, "b")
        rest = scratch.write(rest.filter(F.col("a") != F.col("b")).distinct())
        scratch.drop(labels, open_links, hooks)
        labels, open_links = moved, rest
    scratch.drop(open_links)
    if known is None:
        return labels
    joined = _relabelled(known, labels.select(F.col("id").alias("at"), F.col("component").alias("to")), "component")
    return scratch.write(joined.unionByName(labels.join(known, "id", "left_anti")))


def _followed(hooks: DataFrame, scratch: Scratch) -> DataFrame:
    """Hooks (at, to) that lead straight to the end of their chain; the length of a chain halves with each pass."""
    while True:
        onward = hooks.filter(F.col("at") != F.col("to")).select(F.col("at").alias("_via"), F.col("to").alias("_end"))
        longer = hooks.join(onward, F.col("to") == F.col("_via"), "left")
        longer = scratch.write(longer.select("at", F.coalesce("_end", "to").alias("to"), F.col("_end").isNotNull().alias("moved")))
        scratch.drop(hooks)
        if longer.filter("moved").isEmpty():
            return longer
        hooks = longer


def _relabelled(table: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    to = hooks.select(F.col("at").alias("_at"), F.col("to").alias("_to"))
    joined = table.join(to, F.col(column) == F.col("_at"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).select(*table.columns)
