"""Select rows by position without sorting or shuffling the full table.

This follows Floyd and Rivest, "Expected Time Bounds for Selection" (CACM 18(3), 1975). Pivots
on both sides of each position are estimated from a sample, the rows between the pivots are counted
exactly, and the search continues in the few percent of rows that must contain the target. Poor
pivots increase the runtime but cannot change the result.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from slotbook.functions.literals import struct_to_json, struct_array_literal
from slotbook.functions.names import quoted
from slotbook.operators.frames import union_all, with_column_no_pushdown
from slotbook.scratch import materialize

# Maximum row count at which a position is found by sorting directly.
SORTED_ROWS = 50_000

# Each position retains about 4% of the rows as candidates, so only a few can share a search.
_POSITIONS_PER_SEARCH = 8


class _SearchState(NamedTuple):
    """The candidate sort keys, their count, and each target position's rank among them."""

    keys: DataFrame
    size: int
    ranks: dict[int, int]


def rows_at(
    rows: DataFrame, positions: Iterable[int], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows at a few zero-based sort positions (nulls last), with ``row_position``.

    The remaining columns break ties. Out-of-range positions are ignored.
    """
    sort_cols = list(dict.fromkeys([*order_by, *rows.columns]))
    key_fields = (
        f"{name} IS NULL, {name} AS value_{i}"
        for i, name in enumerate(map(quoted, sort_cols))
    )
    sort_keys = rows.selectExpr(f"struct({', '.join(key_fields)}) AS key")
    output_cols = [
        f"key.value_{sort_cols.index(name)} AS {quoted(name)}" for name in rows.columns
    ]

    def unpack_with_position(key_df: DataFrame, position: int) -> DataFrame:
        return key_df.selectExpr(f"{position}L AS row_position", *output_cols)

    row_count = rows.count()
    targets = sorted({position for position in positions if 0 <= position < row_count})
    results = [unpack_with_position(sort_keys.limit(0), 0)]
    for start in range(0, len(targets), _POSITIONS_PER_SEARCH):
        state = _SearchState(
            sort_keys,
            row_count,
            {pos: pos for pos in targets[start:][:_POSITIONS_PER_SEARCH]},
        )
        while state.size > SORTED_ROWS:
            state = _narrow_search(state)
        ordered = state.keys.orderBy("key")
        results += [
            unpack_with_position(ordered.offset(rank).limit(1), pos)
            for pos, rank in state.ranks.items()
        ]
    return union_all(results)


def value_at(
    rows: DataFrame, column: str, index: int, order_by: Sequence[str]
) -> DataFrame:
    """Return ``column`` at position ``index`` as a one-row DataFrame, empty if out of range."""
    projected = rows.select(*map(quoted, dict.fromkeys([*order_by, column])))
    return rows_at(projected, [index], order_by).select(quoted(column))


def _narrow_search(state: _SearchState) -> _SearchState:
    """Bucket the keys by pivot and keep only the buckets that contain a target rank.

    Bucket ``2i`` holds the keys just below pivot ``i``. Bucket ``2i + 1`` holds the keys equal to
    the pivot, which are deduplicated to a single row.
    """
    json_pivots = _select_pivots(state)
    pivots = struct_array_literal(json_pivots, state.keys.schema["key"].dataType)
    cases = " ".join(
        f"WHEN key <= pivots[{i}] THEN {2 * i} + int(key = pivots[{i}])"
        for i in range(len(json_pivots))
    )
    bucket_id = expr(f"CASE {cases} ELSE {2 * len(json_pivots)} END")
    bucketed = with_column_no_pushdown(
        state.keys.withColumn("pivots", pivots), "stretch", bucket_id
    )
    sizes = dict(sorted(bucketed.groupBy("stretch").count().collect()))
    offsets = _starts(sizes)
    target_buckets = {
        pos: max(b for b in sizes if offsets[b] <= rank)
        for pos, rank in state.ranks.items()
    }
    retained_sizes = {
        b: 1 if b % 2 else sizes[b] for b in sorted(set(target_buckets.values()))
    }
    ranks = {
        pos: _starts(retained_sizes)[bucket]
        + min(state.ranks[pos] - offsets[bucket], retained_sizes[bucket] - 1)
        for pos, bucket in target_buckets.items()
    }
    range_keys = bucketed.where(
        col("stretch").isin([b for b in retained_sizes if b % 2 == 0])
    ).select("key")
    one_row = state.keys.sparkSession.range(1, numPartitions=1)
    pivot_rows = [
        one_row.select(pivots[b // 2].alias("key")) for b in retained_sizes if b % 2
    ]
    candidates = materialize(union_all([range_keys, *pivot_rows]), "candidates")
    return _SearchState(candidates, sum(retained_sizes.values()), ranks)


def _starts(sizes: dict[int, int]) -> dict[int, int]:
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def _select_pivots(state: _SearchState) -> list[str]:
    """Return sorted pivot keys, as JSON, that bracket each target rank with high probability."""
    sample_size = SORTED_ROWS // 5
    margin = 2 / math.sqrt(sample_size)
    target_quantiles = [rank / state.size for rank in state.ranks.values()]
    pivot_quantiles = sorted(
        {
            min(max(q + delta, 0), 1)
            for q in target_quantiles
            for delta in (-margin, margin)
        }
    )
    pivot_cols = (
        struct_to_json(expr(f"drawn[int({q}D * (size(drawn) - 1))]"))
        for q in pivot_quantiles
    )
    sample = state.keys.sample(sample_size / state.size, seed=0)
    sorted_sample = sample.selectExpr("sort_array(collect_list(key)) AS drawn")
    return list(dict.fromkeys(sorted_sample.select(*pivot_cols).first()))
