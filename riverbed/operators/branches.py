"""Totals over every branch of a forest, in about log2(depth) joins.

A branch is a node with everything below it. Each round doubles the distance
that a node looks up the tree, so no join depends on the depth and a node is
never expanded into all of its ancestors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import ensure_checkpoint_dir


def _ancestors(nodes: DataFrame, node: str, parent: str) -> Iterator[DataFrame]:
    """Each node's ancestor 1, 2, 4, 8 ... levels up (``_above``), one table per distance while there are any."""
    ensure_checkpoint_dir(nodes.sparkSession)
    jump = nodes.select(node, F.col(parent).alias("_above")).filter("_above IS NOT NULL").checkpoint()
    while not jump.isEmpty():
        yield jump
        further = jump.select(F.col(node).alias("_above"), F.col("_above").alias("_next"))
        jump = jump.join(further, "_above").select(node, F.col("_next").alias("_above")).checkpoint()


def branch_totals(nodes: DataFrame, node: str, parent: str, sums: Sequence[str] = (), tops: Sequence[str] = ()) -> DataFrame:
    """Each node with ``sums`` added up and the greatest of ``tops`` over its branch.

    ``nodes`` holds one row per node of a forest without cycles; every parent must be in it, or null.
    """
    gained = [F.sum(c).alias(f"_{c}") for c in sums] + [F.max(c).alias(f"_{c}") for c in tops]
    totals = nodes.select(node, *sums, *tops)
    for jump in _ancestors(nodes, node, parent):
        below = totals.join(jump, node).groupBy(F.col("_above").alias(node)).agg(*gained)
        totals = totals.join(below, node, "left").select(
            node,
            *[(F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in sums],
            *[F.greatest(F.col(c), F.col(f"_{c}")).alias(c) for c in tops],
        ).checkpoint()
    return totals


def branch_members(nodes: DataFrame, node: str, parent: str, members: DataFrame, member: str) -> DataFrame:
    """The distinct ``member`` values of every branch, from those at each node: rows of (node, member).

    The result has up to depth rows for each row of ``members``, so keep it to
    members that sums cannot count, such as those at several nodes.
    """
    found = members.select(node, member).distinct()
    for jump in _ancestors(nodes, node, parent):
        above = found.join(jump, node).select(F.col("_above").alias(node), member)
        found = found.unionByName(above).distinct().checkpoint()
    return found
