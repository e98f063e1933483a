"""Deduplication, top-k and join helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    from_json,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from platewise.functions.json_shapes import JSON_WRITE_OPTIONS
from platewise.session import materialize
from platewise.sources.folders import scanned_bytes

REQUEST_SORT_COLUMNS = ("ts", "seq")
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20
# Broadcasts go through the driver. Above SMALL_TABLE_BYTES, only broadcast to avoid shuffling a table
# at least MIN_BROADCAST_GAIN times as large.
SMALL_TABLE_BYTES = 256 << 10
MIN_BROADCAST_GAIN = 16

_ROW_OVERHEAD_BYTES = 32
_join_counter = count()


class Scope(Protocol):
    """A filter that selects a subset of a table, such as the rows with certain keys."""

    def pick(self, table: DataFrame) -> DataFrame: ...


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Keep rows where each named column equals the given value. Filters set to None are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``seq``. Rows with the same ``seq`` are identical, so any one can be kept."""
    return requests.dropDuplicates(["seq"])


def select_requests_by_kind(
    log: DataFrame, kinds: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select ``seq``, ``ts`` and the given columns from requests of the given kinds, deduplicated."""
    return deduplicate_requests(
        log.filter(col("kind").isin(*kinds)).select("seq", "ts", *columns)
    )


def first_per_key(
    df: DataFrame, key: str, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row per key by ``order``, which must have no ties. Aggregates map-side before the shuffle."""
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    first_values = [
        expr(f"min_by({name}, {sort_key}) AS {name}")
        for name in df.columns
        if name != key
    ]
    return df.groupBy(key).agg(*first_values)


def oldest_per_key(table: DataFrame, key: str) -> DataFrame:
    """Keep the oldest row per key of a service table, guarding against duplicates in a key that should be unique."""
    return first_per_key(table, key, ["created_at", "id"])


def top_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with a 1-based ``position``.

    Spark plans this as a window group limit both before and after the shuffle.
    """
    position = row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def join_skewed(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the skewed partitions of ``df``.

    AQE only optimizes a skewed join if both sides come directly from an exchange and no downstream
    operator relies on the join's partitioning, so grouping by the join key on either side normally
    prevents it. Joining on a struct of the key, with field names unique to this join, forces dedicated
    exchanges. A side that turns out to be small is still broadcast. Null keys match each other.
    """
    key_columns = [on] if isinstance(on, str) else list(on)
    join_id = next(_join_counter)
    join_key = expr(
        f"struct({', '.join(f'{name} AS {name}_{join_id}' for name in key_columns)})"
    )
    return df.join(
        other.withColumn("_key", join_key).drop(*key_columns),
        join_key == col("_key"),
        how,
    ).drop("_key")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that this side is not broadcast.

    Spark greatly underestimates narrow projections of compressed tables and would collect them to the driver.
    """
    return df.hint("merge")


class KeyFilter:
    """An exact semi-join filter for a much larger table, built from a DataFrame with a single string column.

    The keys are sized up front. If they are small relative to the table and within ``MAX_BROADCAST_BYTES``, they are
    broadcast to avoid shuffling it; otherwise they stay on the executors. The same pass collects into ``places`` the
    distinct values of ``partition_expr``, a low-cardinality expression such as a partition number.
    The input is read twice.
    """

    def __init__(self, keys: DataFrame, partition_expr: Column | None = None) -> None:
        (self._column,) = keys.columns
        self._values = keys.dropna().distinct()
        size_bytes = F.sum(octet_length(self._column) + _ROW_OVERHEAD_BYTES)
        self._size, self.places = self._values.agg(
            size_bytes,
            collect_set(lit(0) if partition_expr is None else partition_expr),
        ).first()

    def are_few_for(self, table: DataFrame) -> bool:
        """Return whether the keys are small enough for ``pick`` to filter this stored table without a shuffle."""
        broadcast_threshold = max(
            SMALL_TABLE_BYTES, scanned_bytes(table) // MIN_BROADCAST_GAIN
        )
        return (self._size or 0) <= min(broadcast_threshold, MAX_BROADCAST_BYTES)

    def pick(self, table: DataFrame) -> DataFrame:
        """Semi-join the table to the keys on the column of the same name."""
        if not self._size:
            return table.limit(0)
        lookup = (
            broadcast(self._values)
            if self.are_few_for(table)
            else disable_broadcast(self._values)
        )
        return table.join(lookup, self._column, "left_semi").select(*table.columns)

    def thin(self, table: DataFrame) -> DataFrame:
        """Apply ``pick`` if it needs no shuffle; otherwise return the table unfiltered."""
        return self.pick(table) if self.are_few_for(table) else table


class BatchKeyFilter:
    """A semi-join filter that looks up the history of a batch's keys in a much larger table. Keys must be non-null.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast, so the table is scanned but not shuffled; larger
    key sets use a regular join. Each non-string key column's min/max range is pushed down to the scan,
    which skips older files if the column is a timestamp or sequence number. Other keys allow no file
    skipping unless the caller supplies ``within``, a predicate that all matching rows satisfy.

    Keys are compared as 64-bit hashes, so a rare collision can match a key outside the batch. Such a
    false positive matches consistently in every table and only causes that key to be recomputed.
    """

    def __init__(
        self, batch: DataFrame, *columns: str, within: Column | None = None
    ) -> None:
        self._keys = batch.select(*columns).distinct()
        self._within = lit(True) if within is None else within

    def pick(self, table: DataFrame) -> DataFrame:
        """Return the table's rows that match one of the batch's keys."""
        keys, key_count, ranges = self._summary
        if key_count == 0:
            return table.limit(0)
        for column, (low, high) in ranges.items():
            table = table.filter(col(column).between(low, high))
        key_hash = xxhash64(*keys.columns)
        hashes = keys.select(key_hash.alias("_hash"))
        lookup = broadcast(hashes) if key_count <= MAX_BROADCAST_KEYS else hashes
        return table.filter(self._within).join(
            lookup, key_hash == col("_hash"), "left_semi"
        )

    @cached_property
    def _summary(self) -> tuple[DataFrame, int, dict[str, tuple[Column, Column]]]:
        keys = materialize(self._keys)
        bounds = [
            struct(*[agg_fn(name).alias(name) for name in keys.columns])
            for agg_fn in (F.min, F.max)
        ]
        # Collect the bounds as JSON so that timestamps are not converted through Python's local time zone.
        key_count, *json_bounds = keys.agg(
            F.count("*"), *[to_json(bound, JSON_WRITE_OPTIONS) for bound in bounds]
        ).first()
        low, high = (
            from_json(lit(json_bound), keys.schema, JSON_WRITE_OPTIONS)
            for json_bound in json_bounds
        )
        range_columns = [
            name for name, column_type in keys.dtypes if column_type != "string"
        ]
        return (
            keys,
            key_count,
            {name: (low[name], high[name]) for name in range_columns},
        )
