"""Per-key transformations with partitions sized by row count.

Spark sizes tasks by compressed bytes, but these tables take 10 to 50 times that space in a sort or
hash table. It also partially aggregates each file split before the shuffle. When rows are not
clustered by key, that holds most of the split in memory for little benefit.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from slotbook.functions.names import as_column

ROWS_PER_TASK = 1_000_000

# Up to this many partitions, Spark by default writes a shuffle without sorting it in memory.
_MAX_STREAMED_PARTITIONS = 200
_HOT_KEY_TASK_FRACTION = 0.25
_SAMPLE_FRACTION = 0.01


def estimate_partition_count(stored: DataFrame, fan_out: int = 1) -> int:
    """Estimate the partitions a materialized DataFrame needs if each row yields ``fan_out`` rows.

    The result is capped at 200 or ``spark.sql.shuffle.partitions``, whichever is larger.
    """
    shuffle_partitions = int(
        stored.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = math.ceil(stored.count() * fan_out / ROWS_PER_TASK)
    return min(required_partitions, max(shuffle_partitions, _MAX_STREAMED_PARTITIONS))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` into at least ``num_partitions`` partitions that are never coalesced.

    Groups must be of bounded size. Input that fits in one partition is returned unchanged.
    """
    if num_partitions <= 1:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_partitions, parallelism), *map(as_column, keys))


def find_skewed_keys(
    stored: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> dict[int, int]:
    """Map the ``xxhash64`` of each skewed key to the number of salt buckets it needs.

    The counts are estimated from a sample, so use them only to guide partitioning.
    """
    sample_counts = (
        stored.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*map(as_column, keys)))
        .count()
    )
    skew_threshold = ROWS_PER_TASK * _HOT_KEY_TASK_FRACTION * _SAMPLE_FRACTION / fan_out
    skewed_counts = sample_counts.where(col("count") > skew_threshold).collect()
    return {
        key_hash: math.ceil(count / skew_threshold) for key_hash, count in skewed_counts
    }


def gathered(
    rows: DataFrame, keys: Sequence[str], reference_df: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Apply ``repartition_by_keys`` to groups of any size, salting hot keys across all partitions.

    ``rows`` is computed only once. Group sizes are estimated from ``reference_df``, a materialized
    DataFrame with roughly as many rows per key, or more.
    """
    num_partitions = estimate_partition_count(reference_df, fan_out)
    hot_key_hashes = list(find_skewed_keys(reference_df, keys, fan_out))
    if not hot_key_hashes:
        return repartition_by_keys(rows, keys, num_partitions)
    row_hash = F.hash(*map(as_column, rows.columns), spark_partition_id())
    salt = when(xxhash64(*map(as_column, keys)).isin(hot_key_hashes), row_hash)
    return repartition_by_keys(
        rows.withColumn("_lane", salt), [*keys, "_lane"], num_partitions
    ).drop("_lane")


def transform_by_key(
    stored: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    fan_out: int = 1,
) -> DataFrame:
    """Apply ``transform`` to ``stored``. It must never combine rows with different ``keys``.

    Rows are repartitioned first, so groups are co-located for every aggregate and window in
    ``transform``. Hot keys skip that shuffle and use normal map-side aggregation. They are found
    by sampling, which affects partitioning but never the result. ``stored`` is scanned several
    times, so it should be materialized.
    """
    num_partitions = estimate_partition_count(stored, fan_out)
    if num_partitions <= 1:
        return transform(stored)
    hot_key_hashes = list(find_skewed_keys(stored, keys, fan_out))
    if not hot_key_hashes:
        return transform(repartition_by_keys(stored, keys, num_partitions))
    is_hot_key = xxhash64(*map(as_column, keys)).isin(hot_key_hashes)
    non_skewed_df = repartition_by_keys(stored.where(~is_hot_key), keys, num_partitions)
    return transform(non_skewed_df).unionByName(transform(stored.where(is_hot_key)))
