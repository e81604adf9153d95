"""Order-dependent operators that avoid sorting an entire table or large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import lag, lead, lit

from slotbook.functions.names import as_column, order_keys_tenant_last


def ordered_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Build an ordered window partitioned by ``keys``. Use only for groups of bounded size."""
    return Window.partitionBy(*order_keys_tenant_last(keys)).orderBy(*order_by)


def head(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (ascending, nulls last), or any ``n`` if unset."""
    sort_cols = [as_column(name).asc_nulls_last() for name in order_by]
    return (df.orderBy(*sort_cols) if sort_cols else df).limit(n)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    period: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the group's next row, or null for the last row.

    Equivalent to ``lead``, for groups too large for one task. The ordering must have no ties, and
    ``period`` must be non-decreasing in that order, such as a timestamp truncated to the hour. Each
    period is sorted separately, and only its first and last rows enter the group-level window.
    """
    period_window = ordered_window([*keys, "_period"], *order_by)
    group_window = ordered_window(keys, *order_by)
    period_leads = df.withColumn("_period", period).withColumns(
        {
            name: lead(value).over(period_window),
            "_opens": lag(lit(False), 1, True).over(period_window),
            "_closes": lead(lit(False), 1, True).over(period_window),
        }
    )
    boundary_leads = period_leads.where("_opens OR _closes").withColumn(
        name, lead(value).over(group_window)
    )
    return (
        period_leads.where("NOT _closes")
        .unionByName(boundary_leads.where("_closes"))
        .drop("_period", "_opens", "_closes")
    )
