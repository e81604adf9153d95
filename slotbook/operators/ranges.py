"""Point-in-range joins over dates.

Spark runs a plain ``BETWEEN`` join as a nested loop join. These operators bin the dates and use
the bin as an equi-join key instead, so the cost scales with the number of matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotbook.functions.names import quoted, order_keys_tenant_last
from slotbook.operators.joins import broadcast_if_small, splittable_join

_MAX_INLINE_RANGES = 5
_MIN_GAP_TO_SKIP = 16


@dataclass(frozen=True)
class DateBins:
    """The ranges of bins in which a date column has values.

    Intervals are clipped to these ranges, so sentinel dates such as 1900-01-01 and
    9999-12-31 add no overhead on either side of a join.
    """

    days: int
    stretches: tuple[tuple[int, int], ...]
    row_count: int

    @classmethod
    def of(cls, dates: DataFrame, point: str, days: int) -> "DateBins":
        """Build bin ranges from column ``point``, collecting only one count per non-empty bin."""
        binned = dates.groupBy(expr(_date_bin_sql(quoted(point), days)))
        counts = {
            bin_id: count
            for bin_id, count in binned.count().collect()
            if bin_id is not None
        }
        bins = sorted(counts) or [0]
        gaps = [(a, b) for a, b in pairwise(bins) if b - a > _MIN_GAP_TO_SKIP]
        start_bins = [bins[0], *(after for _, after in gaps)]
        end_bins = [*(before for before, _ in gaps), bins[-1]]
        return cls(days, tuple(zip(start_bins, end_bins)), sum(counts.values()))

    def explode(
        self, intervals: DataFrame, start: str, end: str, bin_col: str
    ) -> DataFrame:
        """Explode each interval to one row per overlapping bin, dropping null or reversed ones."""

        def clipped_bins_sql(first_bin: int | str, last_bin: int | str) -> str:
            lower = f"greatest(_first, {first_bin})"
            upper = f"least(_last, {last_bin})"
            return f"if({lower} <= {upper}, sequence({lower}, {upper}), array())"

        if len(self.stretches) <= _MAX_INLINE_RANGES:
            bin_arrays = [clipped_bins_sql(*bin_range) for bin_range in self.stretches]
            bins_sql = (
                bin_arrays[0]
                if len(bin_arrays) == 1
                else f"concat({', '.join(bin_arrays)})"
            )
        else:
            start_bins, end_bins = (f"array{bounds}" for bounds in zip(*self.stretches))
            bins_sql = f"flatten(zip_with({start_bins}, {end_bins}, (_a, _b) -> {clipped_bins_sql('_a', '_b')}))"
        return _explode_bins(intervals, start, end, self.days, bins_sql, bin_col)

    def join(
        self,
        intervals: DataFrame,
        dates: DataFrame,
        start: str,
        end: str,
        point: str,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``date_range_join`` on the dates used to build these bins, or an aggregate of them."""
        key_aliases = {name: f"_on_{i}" for i, name in enumerate(on)}
        points = dates.withColumnsRenamed(key_aliases).selectExpr(
            "*", f"{_date_bin_sql(quoted(point), self.days)} AS _point_bin"
        )
        join_conditions = [
            *(
                f"{quoted(name)} = {key_aliases[name]}"
                for name in order_keys_tenant_last(on)
            ),
            "_bin = _point_bin",
            f"{quoted(start)} <= {quoted(point)} AND {quoted(point)} <= {quoted(end)}",
        ]
        return (
            self.explode(intervals, start, end, "_bin")
            .join(
                broadcast_if_small(points, self.row_count),
                expr(" AND ".join(join_conditions)),
            )
            .drop("_bin", "_point_bin", *key_aliases.values())
        )


def _date_bin_sql(date_sql: str, days: int) -> str:
    return f"int(floor(unix_date(date({date_sql})) / {days}))"


def _explode_bins(
    intervals: DataFrame, start: str, end: str, days: int, bins_sql: str, bin_col: str
) -> DataFrame:
    """Explode the array ``bins_sql``, which may use an interval's ``_first`` and ``_last`` bins."""
    first_bin, last_bin = (_date_bin_sql(quoted(bound), days) for bound in (start, end))
    return (
        intervals.where(f"{quoted(start)} <= {quoted(end)}")
        .selectExpr("*", f"{first_bin} AS _first", f"{last_bin} AS _last")
        .selectExpr("* EXCEPT (_first, _last)", f"explode({bins_sql}) AS {bin_col}")
    )


def date_range_join(
    intervals: DataFrame,
    dates: DataFrame,
    start: str,
    end: str,
    point: str,
    on: Sequence[str] = (),
    bin_days: int = 7,
) -> DataFrame:
    """Join each interval to every row of ``dates`` where ``start <= point <= end``.

    Full timestamps are compared; null or reversed bounds never match. ``on`` lists additional
    equi-join keys. Each date belongs to exactly one bin, so binning introduces no duplicate
    matches. ``dates`` is broadcast only if it is small.
    """
    return DateBins.of(dates, point, bin_days).join(
        intervals, dates, start, end, point, on
    )


def matching_bins_by_key(
    intervals: DataFrame,
    dates: DataFrame,
    start: str,
    end: str,
    point: str,
    keys: Sequence[str],
    bin_days: int,
) -> DataFrame:
    """Return one row per interval and overlapping ``_bin`` that has a date with the same key."""
    non_empty_bins = expr(
        f"collect_set({_date_bin_sql(quoted(point), bin_days)}) AS _occupied"
    )
    intervals_with_bins = splittable_join(
        intervals, dates.groupBy(*keys).agg(non_empty_bins), keys
    )
    bins_sql = "filter(_occupied, _b -> _b BETWEEN _first AND _last)"
    return _explode_bins(
        intervals_with_bins, start, end, bin_days, bins_sql, "_bin"
    ).drop("_occupied")


def keyed_range_join(
    intervals: DataFrame,
    dates: DataFrame,
    start: str,
    end: str,
    point: str,
    keys: Sequence[str],
    bin_days: int = 56,
) -> DataFrame:
    """Join like ``date_range_join``, for high-cardinality keys that each have their own dates.

    Uses ``matching_bins_by_key``, so outlier dates under one key add no overhead for other keys.
    """
    points = dates.selectExpr("*", f"{_date_bin_sql(quoted(point), bin_days)} AS _bin")
    binned = matching_bins_by_key(intervals, dates, start, end, point, keys, bin_days)
    in_range = f"{quoted(point)} BETWEEN {quoted(start)} AND {quoted(end)}"
    return (
        binned.join(points, [*order_keys_tenant_last(keys), "_bin"])
        .where(in_range)
        .drop("_bin")
    )
