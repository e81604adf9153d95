"""Unions of half-open intervals at minute or day granularity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from slotbook.operators.ordering import ordered_window


def disjoint_intervals(
    df: DataFrame, keys: Sequence[str], start: str, stop: str
) -> DataFrame:
    """Trim each group's ``[start, stop)`` intervals to remove overlaps while preserving coverage.

    Returns the keys, ``start``, ``stop`` and ``opens_block``, which is false for an interval
    contiguous with the previous one. Pre-aggregating to the longest interval per start limits
    each window partition to one row per minute or day, regardless of group size.
    """
    longest_per_start = df.groupBy(*keys, start).agg(F.max(stop).alias(stop))
    return trim_overlaps(longest_per_start, keys, start, stop)


def trim_overlaps(
    df: DataFrame, keys: Sequence[str], start: str, stop: str
) -> DataFrame:
    """Compute ``disjoint_intervals`` with one fewer shuffle. Groups must be of bounded size."""
    preceding_window = ordered_window(keys, start).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_max_stop = col("_reach")
    return (
        df.withColumn("_reach", F.max(stop).over(preceding_window))
        .select(
            *keys,
            greatest(start, prev_max_stop).alias(start),
            stop,
            (prev_max_stop.isNull() | (col(start) > prev_max_stop)).alias(
                "opens_block"
            ),
        )
        .where(col(start) < col(stop))
    )


def coverage_steps(
    df: DataFrame, keys: Sequence[str], start: str, stop: str
) -> DataFrame:
    """Count each group's active ``[start, stop)`` intervals at every point where the count changes.

    Returns the keys, the change point ``at`` and the count ``depth`` from that point on. Deltas
    are summed per point first, which bounds the window size as in ``disjoint_intervals``.
    """
    events = df.selectExpr(*keys, f"stack(2, {start}, 1, {stop}, -1) AS (at, step)")
    deltas = (
        events.groupBy(*keys, "at").agg(F.sum("step").alias("step")).where("step <> 0")
    )
    cumulative_window = ordered_window(keys, "at").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return deltas.select(
        *keys, "at", F.sum("step").over(cumulative_window).alias("depth")
    )
