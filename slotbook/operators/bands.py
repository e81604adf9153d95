"""Range joins between a numeric column and bands with inclusive bounds.

A small set of bands is inlined as a single ``CASE`` expression, which avoids the join entirely.
Otherwise, ``expected_range`` is divided into bins and the bin is used as the join key, so each
row is compared only with nearby bands. Values outside that range fall into the first or last
bin, so the range affects performance but never the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from slotbook.functions.literals import struct_to_json, struct_array_literal
from slotbook.functions.names import as_column, quoted
from slotbook.operators.joins import broadcast_if_small

DAY_HOURS_RANGE = (0.0, 24.0)

INLINE_BANDS = 32

_NUM_BINS = 48


def band_join(
    rows: DataFrame,
    bands: DataFrame,
    value: str = "hours_worked",
    low: str = "min_hours",
    high: str = "max_hours",
    payload: Sequence[str] = ("fte",),
    expected_range: tuple[float, float] = DAY_HOURS_RANGE,
) -> DataFrame:
    """Inner join each row to the payload of every band with ``low <= value <= high``.

    Unmatched rows are dropped, and a value on a boundary shared by two bands produces two rows.
    Null and NaN never match.
    """
    valid_bands = _filter_valid_bands(bands, low, high, payload)
    if inline := _build_inline_bands(valid_bands, value, payload):
        matched = rows.selectExpr("*", f"explode({inline.matches}) AS _index")
        return _with_band_columns(matched, inline.payloads[col("_index")]).drop(
            "_index"
        )
    binned_bands = broadcast_if_small(_explode_to_bins(valid_bands, expected_range))
    return rows.join(binned_bands, _band_join_condition(value, expected_range)).drop(
        "_cell", "_low", "_high"
    )


def band_lookup(
    rows: DataFrame,
    bands: DataFrame,
    value: str = "hours_worked",
    low: str = "min_hours",
    high: str = "max_hours",
    payload: Sequence[str] = ("fte",),
    expected_range: tuple[float, float] = DAY_HOURS_RANGE,
) -> DataFrame:
    """Add the first matching band's payload, or nulls, without adding or dropping rows.

    Bands are ordered by ``(low, high, *payload)`` ascending, nulls last. A matching band is the
    first match exactly when the value exceeds the upper bound of every preceding band, so only
    the bands need a window and the input rows need no ranking.
    """
    valid_bands = _filter_valid_bands(bands, low, high, payload)
    if inline := _build_inline_bands(valid_bands, value, payload):
        return _with_band_columns(
            rows, inline.payloads[expr(f"get({inline.matches}, 0)")]
        )
    bin_window = Window.partitionBy("_cell").orderBy(*_band_sort_order(payload))
    prev_max_high = F.max("_high").over(
        bin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    binned_bands = _explode_to_bins(valid_bands, expected_range)
    ranked_bands = broadcast_if_small(
        binned_bands.withColumn("_reach", prev_max_high), binned_bands.count()
    )
    is_first_match = col("_reach").isNull() | (as_column(value) > col("_reach"))
    joined = rows.join(
        ranked_bands,
        _band_join_condition(value, expected_range) & is_first_match,
        "left",
    )
    return joined.drop("_cell", "_low", "_high", "_reach")


class _InlineBands(NamedTuple):
    """Band payloads as an array literal, and a SQL expression for the matching band indexes."""

    payloads: Column
    matches: str


def _filter_valid_bands(
    bands: DataFrame, low: str, high: str, payload: Sequence[str]
) -> DataFrame:
    bounds = f"double({quoted(low)}) AS _low", f"double({quoted(high)}) AS _high"
    projected = bands.selectExpr(*bounds, *map(quoted, payload))
    return projected.where("_low <= _high AND NOT isnan(_high)")


def _band_sort_order(payload: Sequence[str]) -> list[Column]:
    return [expr(quoted(name)).asc_nulls_last() for name in ("_low", "_high", *payload)]


def _build_inline_bands(
    valid_bands: DataFrame, value: str, payload: Sequence[str]
) -> _InlineBands | None:
    payload_struct = expr(f"struct({', '.join(map(quoted, payload))})")
    sorted_bands = valid_bands.orderBy(*_band_sort_order(payload)).select(
        "_low", "_high", struct_to_json(payload_struct)
    )
    band_rows = sorted_bands.take(INLINE_BANDS + 1)
    if len(band_rows) > INLINE_BANDS:
        return None
    cases = [f"WHEN {quoted(value)} IS NULL THEN CAST(array() AS ARRAY<INT>)"]
    for edge in sorted({bound for low, high, _ in band_rows for bound in (low, high)}):
        matches_below = [
            str(i) for i, (low, high, _) in enumerate(band_rows) if low < edge <= high
        ]
        matches_at = [
            str(i) for i, (low, high, _) in enumerate(band_rows) if low <= edge <= high
        ]
        cases.append(
            f"WHEN {quoted(value)} < double('{edge}') THEN array({', '.join(matches_below)})"
        )
        cases.append(
            f"WHEN {quoted(value)} = double('{edge}') THEN array({', '.join(matches_at)})"
        )
    payloads = struct_array_literal(
        (payload_json for _, _, payload_json in band_rows), valid_bands.schema[2:]
    )
    return _InlineBands(payloads, f"CASE {' '.join(cases)} END")


def _with_band_columns(rows: DataFrame, band: Column) -> DataFrame:
    return rows.withColumn("_band", band).selectExpr("* EXCEPT (_band)", "_band.*")


def _cell(value: Column, expected_range: tuple[float, float]) -> Column:
    lower, upper = expected_range
    clamped = least(greatest(value, lit(lower)), lit(upper))
    return floor((clamped - lower) * (_NUM_BINS / (upper - lower)))


def _explode_to_bins(
    valid_bands: DataFrame, expected_range: tuple[float, float]
) -> DataFrame:
    bins = sequence(
        _cell(col("_low"), expected_range), _cell(col("_high"), expected_range)
    )
    return valid_bands.withColumn("_cell", explode(bins))


def _band_join_condition(value: str, expected_range: tuple[float, float]) -> Column:
    value_col = as_column(value)
    return (_cell(value_col, expected_range) == col("_cell")) & value_col.between(
        col("_low"), col("_high")
    )
