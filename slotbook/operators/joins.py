"""Equi-joins that handle skewed join keys.

Put the potentially skewed side on the left: Spark streams that side and buffers the other.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from slotbook.functions.names import quoted, order_keys_tenant_last
from slotbook.operators.grouping import (
    find_skewed_keys,
    repartition_by_keys,
    estimate_partition_count,
)

BROADCAST_BYTES = 16 * 2**20
NARROW_ROW_BYTES = 128

_MOST_LISTED_KEYS = 512
_BLOOM_FILTER_BITS = 64 * BROADCAST_BYTES // NARROW_ROW_BYTES
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 20
_MAX_SALTED_KEYS = 50
_SALTS_PER_PARTITION = 8


def is_broadcastable(row_count: int, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Return whether the estimated size is within the broadcast threshold."""
    return row_count * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, row_count: int | None = None, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable``, counting rows unless ``row_count`` is given.

    A larger DataFrame is returned unchanged and falls back to a shuffle join.
    """
    row_count = rows.count() if row_count is None else row_count
    return broadcast(rows) if is_broadcastable(row_count, row_bytes) else rows


def narrowed(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Pre-filter ``rows`` for a join with ``other``, which has ``row_count`` rows.

    If ``other`` is small, a broadcast semi join drops unmatched rows before any shuffle. If it is
    very small, an ``IN`` filter per key column is used instead, which enables data skipping. If it
    is too large to broadcast, a Bloom filter is used. Both filters can keep some unmatched rows.
    If the Bloom filter would be saturated, ``rows`` is returned unchanged.
    """
    if not is_broadcastable(row_count):
        return (
            _apply_bloom_filter(rows, other, keys)
            if row_count <= _BLOOM_FILTER_BITS
            else rows
        )
    keys_df = other.select(*keys)
    if row_count > _MOST_LISTED_KEYS:
        return rows.join(broadcast(keys_df), list(keys), "left_semi").select(
            rows.columns
        )
    key_rows = keys_df.collect()
    for key in keys:
        rows = rows.where(
            col(key).isin(sorted({row[key] for row in key_rows} - {None}))
        )
    return rows


def _apply_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` with a fixed-size, single-hash Bloom filter of the keys in ``other``."""
    bit_index = f"int(pmod({_key_hash_sql(rows, keys)}, {_BLOOM_FILTER_BITS}))"
    word_index = f"{bit_index} DIV 64"
    bit_mask = f"shiftleft(1L, {bit_index} % 64)"
    bloom_filter = other.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_contain = expr(f"_word = {word_index} AND _bits & {bit_mask} <> 0")
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression that hashes ``keys`` after casting them to their types in ``rows``."""
    types = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {types[key]})' for key in keys)})"


def tenant_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Mapping[str, str],
    tenant: str = "source_db",
) -> DataFrame:
    """Inner join on an ID and the tenant, since IDs are scoped to a tenant.

    ``on`` is the ID column name, or ``{left name: right name}`` if the names differ.
    """
    key_mapping = {on: on} if isinstance(on, str) else on
    renamed_right = right.withColumnsRenamed(
        {right_key: left_key for left_key, right_key in key_mapping.items()}
    )
    return left.join(renamed_right, [*key_mapping, tenant])


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions, even next to an aggregation by ``keys``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next
    operator does not rely on their partitioning. A redundant join key ensures both, at the cost
    of reshuffling aggregated rows.
    """
    redundant_key = f"{keys[0]} IS NULL AS _fresh"
    join_keys = [*order_keys_tenant_last(keys), "_fresh"]
    return (
        left.selectExpr("*", redundant_key)
        .join(right.selectExpr("*", redundant_key), join_keys, how)
        .drop("_fresh")
    )


def salted_join(
    large: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join with salting to spread each hot key of ``large`` across several tasks.

    Use this when rows fan out after the join. Spark plans by input size, so it would not split a
    partition that is about to grow many times over, and would broadcast a well-compressed
    ``large`` to the few tasks that read ``other``. This join therefore always shuffles.

    The salt is a hash of the row's values and its input partition ID. This also spreads exact
    duplicates, and is independent of row order, so it is deterministic across task retries.
    """
    if how == "inner":
        large = large.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    hash_sql = _key_hash_sql(large, keys)
    salt_counts = _estimate_salt_counts(large, hash_sql)
    if not salt_counts:
        return splittable_join(large, other.hint("merge"), keys, how)
    salted_df, replicated_df = _salt_join_inputs(large, other, hash_sql, salt_counts)
    return salted_df.join(
        replicated_df.hint("merge"), [*order_keys_tenant_last(keys), "_lane"], how
    ).drop("_lane")


def sized_join(
    stored: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    fan_out: int = 1,
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Inner join ``expand(stored)`` with ``other``, sizing partitions by row count.

    Spark sizes tasks by compressed bytes, ignoring the memory needed by the two sorts and any
    downstream aggregation. Hot keys in ``stored`` are salted as in ``salted_join``. ``expand``
    runs after the shuffle, so it must operate row by row and preserve all columns. ``stored`` is
    scanned several times, so it should be materialized.
    """
    num_partitions = estimate_partition_count(stored, fan_out)
    join_keys = order_keys_tenant_last(keys)
    stored = stored.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    if salt_counts := find_skewed_keys(stored, keys, fan_out):
        stored, other = _salt_join_inputs(
            stored, other, _key_hash_sql(stored, keys), salt_counts
        )
        join_keys = [*join_keys, "_lane"]
    expanded_df = expand(repartition_by_keys(stored, join_keys, num_partitions))
    return expanded_df.join(
        repartition_by_keys(other, join_keys, num_partitions).hint("merge"), join_keys
    ).drop("_lane")


def _salt_join_inputs(
    large: DataFrame, other: DataFrame, hash_sql: str, salt_counts: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``_lane``, to ``large`` and replicate ``other`` across each key's salts."""
    cases = " ".join(
        f"WHEN {key_hash}L THEN {count}" for key_hash, count in salt_counts.items()
    )
    num_salts_sql = f"CASE _fingerprint {cases} ELSE 1 END"

    def with_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        hashed_df = rows.selectExpr("*", f"{hash_sql} AS _fingerprint")
        return hashed_df.selectExpr("* EXCEPT (_fingerprint)", f"{salt_sql} AS _lane")

    columns_sql = ", ".join(map(quoted, large.columns))
    salted_df = with_salt(
        large, f"pmod(hash({columns_sql}, spark_partition_id()), {num_salts_sql})"
    )
    return salted_df, with_salt(other, f"explode(sequence(0, {num_salts_sql} - 1))")


def _estimate_salt_counts(rows: DataFrame, hash_sql: str) -> dict[int, int]:
    """Map the hash of each of the most frequent keys to the number of salt buckets it needs.

    Key frequencies are estimated from a sample. They affect partitioning but never the join
    result, and AQE still splits any hot key that is missed here.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{hash_sql} AS fingerprint")
        .rollup("fingerprint")
        .count()
        .where(col("count") >= _MIN_SAMPLE_HITS)
    )
    sample_counts = dict(counts_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS + 1))
    samples_per_salt = max(
        sample_counts.pop(None, 0) / (shuffle_partitions * _SALTS_PER_PARTITION),
        _MIN_SAMPLE_HITS,
    )
    return {
        key_hash: math.ceil(n / samples_per_salt)
        for key_hash, n in sample_counts.items()
        if n > samples_per_salt
    }
