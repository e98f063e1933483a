"""Spark session configuration and helpers for persisting intermediate results to a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rows consist mostly of hexadecimal ids, which Snappy fails to compress.
PARQUET_CODEC = "zstd"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch reuses the same generated classes, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # With large rows, default-sized Arrow batches in flight to Python would use much of an executor's memory.
    ARROW_BATCH_SETTING: str(2 << 20),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "platewise") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Job results do not depend on these settings."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="platewise-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory to avoid recomputation in plans that read it several times.

    The checkpoint survives executor loss.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, *partition_by: str, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet so that readers benefit from column and partition pruning."""
    path = path or new_temp_path(df.sparkSession)
    df.write.partitionBy(list(partition_by)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps executors busy while a job waits on its last tasks. If one action fails, the others still finish.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
        return [future.result() for future in futures]
