"""Hash-bucketed tables read and rewritten by key, so a run's cost scales with the data it touches, not table size."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from platewise.operators.keyed import KeyFilter
from platewise.sources.folders import Folder, scanned_bytes
from platewise.sources.tables import Table

BUCKET_BYTES_SETTING = "spark.platewise.bucketBytes"
BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 8
# Rebucket a table once its average bucket size exceeds the target by this factor.
REBUCKET_GROWTH_FACTOR = 4

_BUCKET, _INDEX = "bucket", "_buckets.json"


class BucketedTable(Table):
    """A table with one partition per hash bucket of ``key``. Reads return ``initial`` until the first write.

    Each commit stores only the buckets it changed, plus an index mapping every bucket to the commit that holds it.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, initial: DataFrame | None = None
    ) -> None:
        super().__init__(spark, path)
        self.key, self._initial = key, initial

    def read(self, commit: int | None = None) -> DataFrame:
        """Return all rows as of ``commit``, which defaults to the latest commit."""
        index = self._index(commit)
        return self._rows(index, range(len(index["homes"])))

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_df`` on the column of the same name, without shuffling the table.

        A lookup by ``key`` reads only the matching buckets. ``lookup_df`` is evaluated twice.
        """
        key_filter, df = self._locate(lookup_df)
        return key_filter.pick(df)

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of ``find`` for a job that merges next. The first merge reads all rows anyway."""
        if not self.commits():
            return self.read()
        key_filter, df = self._locate(lookup_df)
        return key_filter.thin(df)

    def merge(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets containing these keys with ``transform``, which must not modify any other keys."""
        index = self._index()
        if not index["homes"]:
            self.replace(
                _cast_to_schema(self.read(), transform(self.read())),
                scanned_bytes(self.read()),
            )
        elif buckets := KeyFilter(
            keys_df.select(self.key), self._bucket(len(index["homes"]))
        ).places:
            existing_df = self._rows(index, buckets)
            bytes_written = self._commit_buckets(
                _cast_to_schema(existing_df, transform(existing_df)),
                index["homes"],
                buckets,
            )
            max_bytes = REBUCKET_GROWTH_FACTOR * self._bucket_bytes()
            if bytes_written > max_bytes * len(buckets) and (
                size := scanned_bytes(self.read())
            ) > max_bytes * len(index["homes"]):
                self.replace(self.read(), size)

    def put(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows for the given keys with ``df``."""
        keys_df = keys_df.select(self.key)
        self.merge(
            keys_df,
            lambda existing: existing.join(keys_df, self.key, "anti").unionByName(
                df.select(*existing.columns)
            ),
        )

    def replace(self, df: DataFrame, size: int) -> None:
        """Overwrite the table with ``df``, deriving the bucket count from its estimated ``size`` in bytes."""
        num_buckets = max(MIN_BUCKETS, size // self._bucket_bytes())
        self._commit_buckets(df, [None] * num_buckets, range(num_buckets))

    def _locate(self, lookup_df: DataFrame) -> tuple[KeyFilter, DataFrame]:
        """Return a key filter for the lookup values and the rows of the buckets that may contain them."""
        index = self._index()
        all_buckets = range(len(index["homes"]))
        if lookup_df.columns != [self.key] or not all_buckets:
            return KeyFilter(lookup_df), self._rows(index, all_buckets)
        key_filter = KeyFilter(lookup_df, self._bucket(len(all_buckets)))
        return key_filter, self._rows(index, key_filter.places)

    def _commit_buckets(
        self, df: DataFrame, bucket_commits: list[int | None], buckets: Collection[int]
    ) -> int:
        """Overwrite the given buckets with ``df`` in a new commit and return the number of bytes written."""
        commit = self.next_number()
        staging_path = self._draft()
        rewritten = set(buckets)
        # Rebalance so that a bucket skewed by a hot key is split across several tasks.
        bucketed_df = df.withColumn(_BUCKET, self._bucket(len(bucket_commits))).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.sortWithinPartitions(_BUCKET, self.key).write.partitionBy(
            _BUCKET
        ).parquet(staging_path)
        folder = Folder(self.spark, staging_path)
        new_commits = dict.fromkeys(folder.numbers(f"{_BUCKET}="), commit)
        bucket_commits = [
            new_commits.get(bucket) if bucket in rewritten else prev
            for bucket, prev in enumerate(bucket_commits)
        ]
        folder.write_text(
            _INDEX,
            json.dumps(
                {"schema": ", ".join(map(" ".join, df.dtypes)), "homes": bucket_commits}
            ),
        )
        size = folder.size()
        folder.rename(self._folder(commit))
        return size

    def _index(self, commit: int | None = None) -> dict:
        commit_id = self.next_number() - 1 if commit is None else commit
        if commit_id >= 0:
            return json.loads(
                Folder(self.spark, self._folder(commit_id)).read_text(_INDEX)
            )
        if self._initial is None:
            raise FileNotFoundError(f"No rows have been written to {self.path}.")
        return {"homes": []}

    def _rows(self, index: dict, buckets: Collection[int]) -> DataFrame:
        if not (commits := index["homes"]):
            return self._initial
        paths = [
            f"{self._folder(commits[bucket])}/{_BUCKET}={bucket}"
            for bucket in buckets
            if commits[bucket] is not None
        ]
        df = self.spark.read.schema(index["schema"]).parquet(*paths)
        return df if paths else df.limit(0)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_buckets))

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))


def _cast_to_schema(target_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *[
            f"cast({name} AS {column_type}) AS {name}"
            for name, column_type in target_df.dtypes
        ]
    )
