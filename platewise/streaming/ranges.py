"""Build compact range predicates for the rows a batch needs, so that scans can skip files and pages."""

from __future__ import annotations

import heapq
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence

from platewise.functions.times import period_number
from platewise.operators.keyed import BatchKeyFilter
from platewise.sources.tables import ArrivalSortedLayout

MAX_RANGES = 256

# Intervals are aggregated into this many bins before being collected to the driver.
_NUM_BINS = 16_384


def compute_covering_ranges(
    intervals: DataFrame, gap_threshold: int = 0
) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` ranges that cover all ``[low, high]`` intervals and exclude the widest gaps."""
    min_low, max_low = (
        intervals.agg(agg_func("low")).scalar().cast("double")
        for agg_func in (F.min, F.max)
    )
    bins = intervals.withColumn(
        "cell", floor((col("low") - min_low) / (max_low - min_low + 1) * _NUM_BINS)
    ).groupBy("cell")
    bin_ranges = sorted(bins.agg(F.min("low"), F.max("high")).drop("cell").collect())
    if not bin_ranges:
        return []
    lows = [low for low, _ in bin_ranges]
    highs = list(accumulate((high for _, high in bin_ranges), max))
    gaps = [
        (prev_end, next_start)
        for prev_end, next_start in zip(highs, lows[1:])
        if next_start - prev_end > gap_threshold
    ]
    widest_gaps = heapq.nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    boundaries = [lows[0], *chain.from_iterable(sorted(widest_gaps)), highs[-1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def build_range_filter(intervals: DataFrame, column: str = "seq") -> Column:
    """Build a pushdown predicate that matches at least every sequence number in the ``[low, high]`` intervals."""
    ranges = compute_covering_ranges(intervals, ArrivalSortedLayout.page_rows)
    return expr(
        " OR ".join(
            f"({column} >= {low} AND {column} <= {high})" for low, high in ranges
        )
        or "false"
    )


class TimeWindowLookup(BatchKeyFilter):
    """Selects rows that share a key with one of the stored ``requests`` and whose ``ts`` is within ``seconds`` of it.

    Timestamps are bucketed into periods of that length, so rows up to twice as far away may also match.
    """

    def __init__(self, requests: DataFrame, key: str, seconds: int) -> None:
        self._period = period_number("ts", seconds)
        periods = requests.select(
            key, explode(sequence(self._period - 1, self._period + 1)).alias("_period")
        )
        intervals = periods.selectExpr(
            f"_period * {seconds} AS low", f"(_period + 1) * {seconds} AS high"
        )
        predicates = [
            f"(ts >= timestamp_seconds({low}) AND ts < timestamp_seconds({high}))"
            for low, high in compute_covering_ranges(intervals)
        ]
        super().__init__(
            periods, key, "_period", within=expr(" OR ".join(predicates) or "false")
        )

    def pick(self, df: DataFrame) -> DataFrame:
        return super().pick(df.withColumn("_period", self._period)).drop("_period")
