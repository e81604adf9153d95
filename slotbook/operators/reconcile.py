"""Reconciliation of loaded data against expected data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from slotbook.operators.frames import count_rows_by_key
from slotbook.scratch import materialize


def reconcile(
    expected: DataFrame, partition_keys: Sequence[str] = (), /, **stored: DataFrame
) -> DataFrame:
    """Count the expected, loaded, missing and extra rows for each DataFrame in ``stored``.

    Returns one row per DataFrame, with its name in ``phase``. Rows are compared on all columns
    with null-safe equality, and duplicates are counted. All comparisons share one shuffle.

    ``partition_keys`` lists columns the data tends to be clustered by. Shuffling on them keeps
    similar rows adjacent, which compresses far better. If given, ``expected`` is materialized first.
    """

    def build_summary(phase: str):
        metrics = {
            "expected_rows": "_expected",
            "loaded_rows": f"_{phase}",
            "missing_rows": f"greatest(_expected - _{phase}, 0)",
            "extra_rows": f"greatest(_{phase} - _expected, 0)",
        }
        totals = (
            F.expr(f"coalesce(sum({expr}), 0)").alias(name)
            for name, expr in metrics.items()
        )
        return struct(lit(phase).alias("phase"), *totals)

    if partition_keys:
        expected = materialize(expected, "expected")
    frames = {f"_{name}": df for name, df in {"expected": expected, **stored}.items()}
    counts = count_rows_by_key(expected.columns, partition_keys, **frames)
    summaries = counts.agg(array(*map(build_summary, stored)).alias("phases"))
    return summaries.select(inline("phases"))
