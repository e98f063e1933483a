"""Published messages, stored as an append-only log that supports corrections and withdrawals.

Each record applies an ``action`` (ADD, CORRECT or WITHDRAW) to the message identified by ``message_id``, which is
the event's ``event_id``. For each ID, the record with the highest ``revision`` determines the current state. A
withdrawal is itself an event, of type ``WITHDRAWN_EVENT``, that carries the ID and payload of the withdrawn event.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from platewise.functions.ids import derived_id
from platewise.functions.json_shapes import JSON_WRITE_OPTIONS
from platewise.operators.keyed import BatchKeyFilter
from platewise.schemas import MESSAGE_SCHEMA
from platewise.session import materialize
from platewise.sources.tables import ArrivalSortedLayout, AppendOnlyTable

ADD = "ADD"
CORRECT = "CORRECT"
WITHDRAW = "WITHDRAW"
WITHDRAWN_EVENT = "event.withdrawn"

# Serialize concurrent steps of a job that publish to the same topic.
_topic_locks: dict[str, Lock] = defaultdict(Lock)


class Topic(AppendOnlyTable):
    """A message log. ``read`` returns the current messages; ``records`` and ``stream`` return the full history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            ArrivalSortedLayout(),
            f"{MESSAGE_SCHEMA.ddl}, action string, revision int",
        )

    def publish(
        self,
        messages_df: DataFrame,
        replaced: DataFrame | None = None,
        located_by: str = "received_at",
    ) -> None:
        """Upsert ``messages_df`` and withdraw the ``replaced`` messages that are not in it, in a single commit.

        Only differences from the topic's current contents are appended, so publishing is idempotent. The comparison
        scans only the Parquet pages that overlap the messages' range of ``located_by`` values.
        """
        messages_df = messages_df.select(*MESSAGE_SCHEMA.columns)
        replaced = (
            messages_df.limit(0)
            if replaced is None
            else replaced.select(*MESSAGE_SCHEMA.columns)
        )
        with _topic_locks[self.path]:
            revision = self.next_number()
            records_df = messages_df.withColumn("action", lit(ADD))
            if revision:
                requested_df = materialize(
                    records_df.union(replaced.withColumn("action", lit(WITHDRAW)))
                )
                records_df = _diff_messages(
                    requested_df,
                    resolve_current_messages(
                        BatchKeyFilter(requested_df, "message_id", located_by).pick(
                            self.records()
                        )
                    ),
                )
            payload = when(
                col("action") == WITHDRAW, _build_withdrawal_payload(revision)
            ).otherwise(col("payload"))
            self.commit(
                records_df.withColumns({"payload": payload, "revision": lit(revision)}),
                revision,
            )

    def records(self) -> DataFrame:
        return super().read()

    def read(self) -> DataFrame:
        return resolve_current_messages(self.records())


def resolve_current_messages(
    records_df: DataFrame, columns: Sequence[str] = tuple(MESSAGE_SCHEMA.columns)
) -> DataFrame:
    """Return the latest revision of each message, excluding withdrawn messages.

    Records are joined only against the few corrections and withdrawals. Plain messages have no ID and cannot be
    superseded, so they bypass the join, where their null key would send them all to one task.
    """
    candidates_df = records_df.filter(col("action") != WITHDRAW)
    overrides_df = records_df.filter(col("action") != ADD).selectExpr(
        "message_id AS _replaced", "revision AS _since"
    )
    if overrides_df.isEmpty():
        return candidates_df.select(*columns)
    is_superseded = expr("message_id = _replaced AND revision < _since")
    current_df = candidates_df.filter(isnotnull("message_id")).join(
        overrides_df, is_superseded, "anti"
    )
    return current_df.union(candidates_df.filter(isnull("message_id"))).select(*columns)


def effective_payload() -> Column:
    """Return the payload of the message that a record adds, corrects or withdraws."""
    withdrawn_payload = get_json_object("payload", "$.data.payload")
    return when(col("action") == WITHDRAW, withdrawn_payload).otherwise(col("payload"))


def supports_revisions(log_df: DataFrame) -> bool:
    """Return whether the log has a ``revision`` column and can therefore contain corrections and withdrawals."""
    return "revision" in log_df.columns


def resolve_withdrawals(log_df: DataFrame) -> DataFrame:
    """Replace each withdrawal's payload with that of the withdrawn message, and default a null ``action`` to ADD."""
    if not supports_revisions(log_df):
        return log_df
    return log_df.withColumns(
        {"payload": effective_payload(), "action": coalesce("action", lit(ADD))}
    )


def _diff_messages(requested_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the ADD, CORRECT and WITHDRAW records that bring the current messages to the requested state."""
    message = struct(*MESSAGE_SCHEMA.columns)
    desired_df = requested_df.groupBy("message_id").agg(
        F.max(when(col("action") == ADD, message)).alias("new")
    )
    action = when(isnull("old"), ADD).when(isnull("new"), WITHDRAW).otherwise(CORRECT)
    return (
        desired_df.join(
            current_df.select("message_id", message.alias("old")), "message_id", "left"
        )
        .filter("new.payload IS DISTINCT FROM old.payload")
        .select(coalesce("new", "old").alias("message"), action.alias("action"))
        .select("message.*", "action")
    )


def _build_withdrawal_payload(revision: int) -> Column:
    event = struct(
        derived_id("withdrawal", "message_id", lit(revision)).alias("event_id"),
        lit(WITHDRAWN_EVENT).alias("event_type"),
        col("received_at").alias("timestamp"),
        struct(col("message_id").alias("event_id"), "payload").alias("data"),
    )
    return to_json(event, JSON_WRITE_OPTIONS)
