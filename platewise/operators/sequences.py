"""Skew-tolerant row numbers, running aggregates and as-of joins.

A window sends all rows of a key to one task, and a single restaurant, email or token can account
for a third of a table. This module detects such hot keys by sampling and range-partitions their
rows into slices, each a fraction of a shuffle partition. Windows run per slice, and one summary row
per slice carries over the aggregate of the preceding slices. Sampling only determines the split
points, so results are exact regardless of the sample.

The input is scanned more than once, so pass a stored table or a materialized DataFrame. Sort order
is ascending and must be unique within a key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    isnull,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from platewise.functions.json_shapes import JSON_WRITE_OPTIONS
from platewise.session import materialize

SLICE_COLUMN = "_slice"
UNSLICED = -1
SLICES_PER_PARTITION = 8
MAX_SPLIT_POINTS = 20_000
# Splitting at every Nth sampled row, rather than at every one, gives more evenly sized slices.
SAMPLES_PER_SPLIT_POINT = 4
# A key is hot once it has enough rows to fill this many slices, well under one shuffle partition.
HOT_KEY_SLICES = 3

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a value, up to and including the current row."""

    value: Column
    frame_end = Window.currentRow

    def fold(self, value: Column) -> Column:
        return F.sum(value)

    def summarise(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def resume(self, carry_over: Column, slice_value: Column) -> Column:
        return coalesce(carry_over + slice_value, slice_value, carry_over)


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum of a value, up to and including the current row."""

    value: Column
    frame_end = Window.currentRow

    def fold(self, value: Column) -> Column:
        return F.max(value)

    def summarise(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def resume(self, carry_over: Column, slice_value: Column) -> Column:
        return greatest(carry_over, slice_value)


@dataclass(frozen=True)
class PreviousNonNull:
    """Last non-null value before the current row."""

    value: Column
    frame_end = -1

    def fold(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def summarise(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def resume(self, carry_over: Column, slice_value: Column) -> Column:
        return coalesce(slice_value, carry_over)


Measure = RunningSum | RunningMax | PreviousNonNull


@dataclass(frozen=True)
class _SlicePlan:
    is_hot: Column
    number: Column

    def add_to(self, rows: DataFrame) -> DataFrame:
        # explode() hides the binary search from constraint inference, which can copy it across a join and then fail.
        return rows.withColumn(SLICE_COLUMN, explode(array(self.number)))


def newest_first_sort_key(timestamp: Column | str) -> Column:
    """Return an ascending sort key that puts later timestamps first."""
    return -unix_micros(timestamp)


def with_slices(rows: DataFrame, key: str, order: Order) -> DataFrame:
    """Add ``SLICE_COLUMN``: a slice ID that increases in sort order for hot keys, ``UNSLICED`` for the rest."""
    slicing = _plan_slices(rows, key, order)
    return (
        slicing.add_to(rows)
        if slicing
        else rows.withColumn(SLICE_COLUMN, lit(UNSLICED))
    )


def with_running_measures(
    rows: DataFrame, key: str, order: Order, **measures: Measure
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in sort order."""
    return plan_running_measures(rows, key, order)(rows, **measures)


def plan_running_measures(
    rows: DataFrame, key: str, order: Order, ties: Order = ()
) -> Callable[..., DataFrame]:
    """Return a ``with_running_measures`` that reuses one slice plan, for measures that depend on earlier ones.

    ``ties`` are tie-breakers appended to the sort order. They are never sampled, so they may be large values.
    """
    return partial(_with_measures, _plan_slices(rows, key, order), key, [*order, *ties])


def _with_measures(
    slicing: _SlicePlan | None,
    key: str,
    order: Order,
    rows: DataFrame,
    /,
    **measures: Measure,
) -> DataFrame:
    if slicing is None:
        return _apply_window_measures(
            rows, Window.partitionBy(key).orderBy(*order), measures
        )

    sliced = slicing.add_to(rows)
    slice_summaries = (
        sliced.filter(slicing.is_hot)
        .groupBy(key, SLICE_COLUMN)
        .agg(
            *[
                measure.summarise(struct(*order)).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    prior_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_cols = [
        measure.fold(col(name)).over(prior_slices).alias(name)
        for name, measure in measures.items()
    ]
    # Safe to broadcast: one row per slice, so at most 2 * MAX_SPLIT_POINTS rows regardless of input size.
    carry_overs = broadcast(
        slice_summaries.select(SLICE_COLUMN, struct(*carry_over_cols).alias("_carried"))
    )
    combined_cols = {
        name: measure.resume(col(f"_carried.{name}"), col(name))
        for name, measure in measures.items()
    }
    return (
        _apply_window_measures(
            sliced, Window.partitionBy(key, SLICE_COLUMN).orderBy(*order), measures
        )
        .join(carry_overs, SLICE_COLUMN, "left")
        .withColumns(combined_cols)
        .drop(SLICE_COLUMN, "_carried")
    )


def with_position(
    rows: DataFrame, key: str, order: Order, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each key, as a 64-bit integer."""
    return with_running_measures(rows, key, order, **{name: RunningSum(lit(1))})


def join_as_of(
    probes: DataFrame, versions: DataFrame, key: str, at: Column, since: Column
) -> DataFrame:
    """Join each probe row to the ``version`` of its key effective at ``at``, or null if there is none.

    ``versions`` has the columns ``key``, ``seq`` and ``version``. The effective version has the greatest
    ``(since, seq)`` with ``since <= at``. Both sides are unioned into one sorted sequence per key, so a
    probe row never fans out to multiple versions. Each side is scanned once.
    """
    # The hash tie-breaker spreads probe rows with the same key and timestamp across several slices.
    probe_rows = probes.withColumns(
        {"_at": at, "_is_probe": lit(True), "_tie": xxhash64(*probes.columns)}
    )
    version_rows = versions.select(
        key,
        "version",
        since.alias("_at"),
        lit(False).alias("_is_probe"),
        col("seq").alias("_tie"),
    )
    unioned = materialize(
        probe_rows.unionByName(version_rows, allowMissingColumns=True)
    )
    filled = with_running_measures(
        unioned,
        key,
        ["_at", "_is_probe", "_tie"],
        _in_force=PreviousNonNull(col("version")),
    )
    return filled.filter("_is_probe").select(
        *probes.columns, col("_in_force").alias("version")
    )


def _apply_window_measures(
    rows: DataFrame, window: WindowSpec, measures: dict[str, Measure]
) -> DataFrame:
    def build_window_expr(measure: Measure) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, measure.frame_end
        )
        return measure.fold(measure.value).over(running_window)

    return rows.withColumns(
        {name: build_window_expr(measure) for name, measure in measures.items()}
    )


def _plan_slices(rows: DataFrame, key: str, order: Order) -> _SlicePlan | None:
    """Plan slice IDs for the hot keys, or return None if there are none. IDs are unique across hot keys."""
    sort_key = struct(key, *order)
    sort_keys = rows.select(sort_key.alias("place"))
    split_rows = _choose_split_points(sort_keys, key)
    if not split_rows:
        return None

    hot_keys = {row.key for row in split_rows}
    is_hot = coalesce(col(key).isin(hot_keys - {None}), lit(False))
    if None in hot_keys:
        is_hot |= isnull(key)
    # Send thousands of split points to the JVM as a single JSON literal, which is parsed once.
    split_json = lit(f"[{','.join(row.document for row in split_rows)}]")
    split_points = sort_array(
        from_json(
            split_json,
            ArrayType(sort_keys.schema["place"].dataType),
            JSON_WRITE_OPTIONS,
        )
    )
    strides = [1 << bit for bit in reversed(range(len(split_rows).bit_length()))]

    def bisect_step(index: Column, stride: Column) -> Column:
        return when(
            get(split_points, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    def to_slice_id(index: Column) -> Column:
        # A key's last slice and the next key's first slice share an index, so the low bit distinguishes them.
        next_split = get(split_points, index)
        return 2 * index + (
            next_split.isNotNull() & next_split[key].eqNullSafe(col(key))
        ).cast("int")

    slice_id = aggregate(lit(strides), lit(0), bisect_step, to_slice_id)
    return _SlicePlan(is_hot, when(is_hot, slice_id).otherwise(UNSLICED))


def _choose_split_points(sort_keys: DataFrame, key: str) -> list[Row]:
    """Return up to ``MAX_SPLIT_POINTS`` evenly spaced split points in the hot keys, as (key, JSON) rows."""
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS)
    row_count = sort_keys.count()
    if row_count <= num_slices:
        return []
    sample = (
        sort_keys.sample(
            fraction=min(1.0, num_slices * SAMPLES_PER_SPLIT_POINT / row_count), seed=0
        )
        .orderBy("place")
        .select(
            col("place")[key].alias("key"),
            to_json("place", JSON_WRITE_OPTIONS).alias("document"),
        )
        .take(MAX_SPLIT_POINTS * SAMPLES_PER_SPLIT_POINT)
    )
    key_counts = Counter(row.key for row in sample)
    return [
        row
        for row in sample
        if key_counts[row.key] >= HOT_KEY_SLICES * SAMPLES_PER_SPLIT_POINT
    ][::SAMPLES_PER_SPLIT_POINT]
