"""Assigning fetch keys to a fixed number of tasks, balancing expected work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.ordered import with_running_sum


def balanced_tasks(keys: DataFrame, key: str, weight: str, n: int) -> DataFrame:
    """Give each key a task in ``0..n-1`` so that no task exceeds total/n plus the largest weight.

    Keys are laid end to end in key order (a distributed running sum of
    weights); a key goes to the task whose share of the line holds the
    point where the key starts. A task therefore holds at most one share,
    plus the overhang of its last key.
    """
    total = keys.agg(F.sum(weight).alias("t")).first()["t"] or 0
    if total == 0:
        return keys.select(key, weight, F.lit(0).alias("task"))
    running = with_running_sum(keys.select(key, weight), [], [key], weight, "_upto")
    start = F.col("_upto") - F.col(weight)
    task = F.least(F.floor(start * F.lit(n) / F.lit(total)), F.lit(n - 1)).cast("int")
    return running.select(key, weight, task.alias("task"))
