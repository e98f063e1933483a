"""Streaming order processing from both command logs, on the same tables that batch jobs write and lookups read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from platewise.operators.keyed import union_by_name
from platewise.plans.operations.ordering import process_orders
from platewise.plans.state import Platform
from platewise.schemas import LOGS
from platewise.streaming.consumer import CATCH_UP_TRIGGER, Consumer, Pace

_COMMAND_LOGS = ("order_commands", "followup_commands")


class OrderFlow(Consumer):
    """Places orders with their tickets and bills, and applies commands to any stored row.

    A command that arrives before its order is placed is provisionally rejected, then re-evaluated when the
    placement arrives. The journals record every request, so retrying a batch is idempotent.
    """

    name = "order_flow"
    subscription = "true"

    def __init__(self, platform: Platform) -> None:
        super().__init__(platform.warehouse)
        self.platform = platform

    def follow_logs(self, trigger: Pace = CATCH_UP_TRIGGER) -> StreamingQuery:
        """Start consuming both command logs from the platform's input directory."""
        logs = {
            name: self.platform.export.stream(name, trigger.files_per_batch)
            for name in _COMMAND_LOGS
        }
        return self.start(
            union_by_name(
                log.withColumn("log", lit(name)) for name, log in logs.items()
            ),
            trigger,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.filed(batch_df, "log") as staged_df:
            process_orders(
                self.platform,
                *[
                    staged_df.filter(col("log") == name).select(LOGS[name].columns)
                    for name in _COMMAND_LOGS
                ],
            )
