"""Scheduled incremental runs of the account and order jobs against a single warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from platewise.functions.money import MONEY_SUM_TYPE
from platewise.operators.keyed import union_by_name, disable_broadcast
from platewise.plans.access.accounts import inactivity_sweep, upsert_users
from platewise.plans.operations.moves import order_lifecycle
from platewise.plans.operations.orders import place_orders
from platewise.plans.state import Platform

RUN_TIMES = tuple(datetime(2025, 2, day, tzinfo=timezone.utc) for day in (3, 5, 7))

# Maps each table to the SQL expressions for its state and amount columns.
_REPORT_COLUMNS = {
    "user_accounts": ("is_active", "NULL"),
    "food_orders": ("status", "total_amount"),
}


def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """At each run time, upsert users, deactivate idle accounts, place orders and apply status transitions.

    Each run processes the pending requests before its run time; the last run processes all remaining requests.
    Completed runs are skipped, so the job is idempotent and can be called again with later times.
    Returns a summary of the tables after each run, grouped by state.
    """
    platform = Platform(spark, data_dir, out_dir)
    job_dirs = (data_dir, platform.warehouse.folder)
    reports = platform.warehouse.log("run_reports")
    for run_at in sorted(run_times):
        last_versions = {}
        if reports.commits():
            if not reports.read().filter(col("run_at") >= run_at).isEmpty():
                continue
            last_versions = dict(
                reports.read().groupBy("table_name").max("version").collect()
            )
        cutoff = None if run_at == max(run_times) else run_at
        upsert_users(spark, *job_dirs, before=cutoff)
        inactivity_sweep(spark, *job_dirs, as_of=run_at)
        place_orders(spark, *job_dirs, before=cutoff)
        order_lifecycle(spark, *job_dirs, before=cutoff, followups=True)
        report = union_by_name(
            _build_status_report(platform, name, last_versions.get(name))
            for name in _REPORT_COLUMNS
        )
        reports.commit(report.select(lit(run_at).alias("run_at"), "*"))
    return reports.read().drop("version")


def _build_status_report(
    platform: Platform, table_name: str, last_version: int | None
) -> DataFrame:
    """Aggregate a table by state, counting rows added since ``last_version``, or since the export if it is None."""
    table, (state_expr, amount_expr) = (
        platform.table(table_name),
        _REPORT_COLUMNS[table_name],
    )
    baseline = (
        platform.export.read(table_name)
        if last_version is None
        else table.read(last_version)
    )
    return (
        table.read()
        .join(
            disable_broadcast(baseline.selectExpr("id", "true AS is_old")), "id", "left"
        )
        .groupBy(
            lit(table_name).alias("table_name"),
            expr(state_expr).cast("string").alias("state"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("is_old")).alias("new_rows"),
            F.max("updated_at").alias("last_updated_at"),
            F.sum(expr(amount_expr)).cast(MONEY_SUM_TYPE).alias("amount"),
            lit(table.commits()[-1]).alias("version"),
        )
    )
