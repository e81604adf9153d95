"""Column expressions and DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from slotbook.operators.joins import splittable_join

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = "struct<doc_id: long, content: long>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))


def row_key(*content_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, so ids may be null or duplicated."""
    # Match the stored type so that joins need no cast, which would cause an extra shuffle.
    return struct("doc_id", xxhash64(*content_cols)).cast(ROW_KEY)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Runs log n passes, doubling the stride each time. Appending to an accumulator would copy
    the array once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def running_sums(values: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return prefix_scan(values, lambda acc, x: acc + x)


def extract_spans(tokens: Column, spans: Column) -> Column:
    """Concatenate the ``tokens`` in each span (0-based ``start``, exclusive ``end``)."""

    def slice_spans(array: Column) -> Column:
        return transform(
            spans,
            lambda s: array_join(
                F.slice(array, s["start"] + 1, s["end"] - s["start"]), ""
            ),
        )

    return let(tokens, slice_spans)


def with_cumulative_offset(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the preceding rows of the same group.

    Rows are ordered by ``bucket``, then ``order_by``. Each bucket is sorted separately and only
    the bucket totals are combined, so no task has to process a whole group. Null is a valid group
    key, and the null bucket sorts last. ``df`` is read twice.
    """
    bucketed = df.withColumn(
        "_lane", struct(col(group_col).alias("of"), bucket.alias("number"))
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = preceding.partitionBy("_lane.of").orderBy(
        asc_nulls_last("_lane.number")
    )
    bucket_offsets = (
        bucketed.groupBy("_lane")
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_lane",
            coalesce(F.sum("_total").over(preceding_buckets), lit(0)).alias("_base"),
        )
    )
    local_offset = coalesce(
        F.sum(amount).over(preceding.partitionBy("_lane").orderBy(*order_by)), lit(0)
    )
    with_offsets = bucketed.join(bucket_offsets, "_lane").withColumn(
        "offset", col("_base") + local_offset
    )
    return with_offsets.drop("_lane", "_base")


def lookup_rows_by_key(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join ``keys_df`` to ``docs`` deduplicated by ``key``, adding the document as a ``row`` struct.

    Nesting the document's columns in a struct avoids name collisions with the operator's columns.
    """
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    return keyed.dropDuplicates(["key"]).join(keys_df, "key")


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row with a join, which unlike a window can split a skewed key."""
    return splittable_join(df, df.groupBy(key).agg(*aggregates), [key])
