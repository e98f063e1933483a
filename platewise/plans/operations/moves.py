"""Apply order, ticket and bill commands, and emit events and notifications for the accepted ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platewise.functions.rules import is_accepted
from platewise.operators import commands, events, kitchen, lifecycle
from platewise.operators.commands import ORDERS, TARGETS, TICKETS, CommandTarget
from platewise.operators.event_types import BILL_PAID, ORDER_STATUS_UPDATED, EventType
from platewise.operators.keyed import BatchKeyFilter, union_by_name
from platewise.plans.state import Platform
from platewise.session import run_concurrently, materialize
from platewise.sources.journal import Journal, JournalRevision
from platewise.sources.topics import ADD, effective_payload

_NOTIFICATION_SCHEMA = "seq bigint, ticket_id string, order_id string, email string, restaurant_name string, ready_at timestamp"
_TRANSITION_COLUMNS = ("verdict", "status_before", "status AS status_after")


def order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: datetime | None = None,
    followups: bool = False,
) -> DataFrame:
    """Apply status commands to the orders table, publish the accepted transitions, and return the verdicts."""
    platform = Platform(spark, data_dir, out_dir)
    command_log = platform.requests("order_commands", before)
    if followups:
        command_log = union_by_name(
            [
                command_log,
                lifecycle.convert_followups_to_commands(
                    platform.requests("followup_commands", before)
                ),
            ]
        )
    return carry_out(platform, ORDERS, command_log).selectExpr(
        "seq", "target_id AS order_id", *_TRANSITION_COLUMNS
    )


def ticket_lifecycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply status commands to the tickets table, publish the accepted transitions, and return the verdicts."""
    platform = Platform(spark, data_dir, out_dir)
    verdicts = carry_out(platform, TICKETS, platform.requests("order_commands"))
    return verdicts.selectExpr(
        "seq", "target_id AS ticket_id", "order_id", *_TRANSITION_COLUMNS
    )


def status_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the order and ticket commands, and return the ``order.status_updated`` messages that stand for them."""
    platform = Platform(spark, data_dir, out_dir)
    targets = (ORDERS, TICKETS)
    verdicts_by_target = zip(
        targets,
        execute_all_commands(
            platform, platform.requests("order_commands"), targets=targets
        ),
    )
    verdicts = union_by_name(
        df.withColumn("source", lit(target.entity)) for target, df in verdicts_by_target
    )
    return lifecycle.status_messages(verdicts).select(
        "seq",
        "source",
        "msg_key",
        "restaurant_id",
        "old_status",
        "new_status",
        "event_time",
        "payload",
    )


def ready_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the ticket commands, and write an outbox notification for each transition to READY. No email is sent."""
    platform = Platform(spark, data_dir, out_dir)
    outbox = platform.warehouse.keyed("ready_notices", _NOTIFICATION_SCHEMA, ["seq"])

    def update_outbox(revision: JournalRevision) -> None:
        users = platform.find("user_accounts", revision.verdicts, id="user_id")
        restaurants = platform.find(
            "restaurants", revision.verdicts, id="restaurant_id"
        )
        notifications = kitchen.ready_notices(revision.verdicts, users, restaurants)
        outbox.refresh(
            revision.number, BatchKeyFilter(revision.replaced, "seq"), notifications
        )

    carry_out(platform, TICKETS, platform.requests("order_commands"))
    get_command_journal(platform, TICKETS).deliver(notices=update_outbox)
    return outbox.read()


def late_command_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the on-time commands, then the late-arriving ones, and return the resulting corrections to the topics.

    A command is late if one that arrived before it has a later timestamp. Each row is a published record that adds,
    corrects or retracts a command's message, with the fields of that message.
    """
    platform = Platform(spark, data_dir, out_dir)
    flagged_commands = materialize(
        commands.flag_late_arrivals(platform.requests("order_commands"))
    )
    for predicate in ("NOT is_late", "is_late"):
        execute_all_commands(platform, flagged_commands.filter(predicate))

    def read_published_events(event_type: EventType) -> DataFrame:
        records = (
            platform.warehouse.topic(event_type.topic)
            .records()
            .withColumn("payload", effective_payload())
        )
        return events.decode_unchecked(
            records, event_type, keep=["seq", "action"]
        ).withColumn("event_type", lit(event_type.name))

    replaced_verdicts = union_by_name(
        get_command_journal(platform, target).replaced() for target in TARGETS
    )
    previously_rejected = (
        replaced_verdicts.filter(~is_accepted())
        .selectExpr("seq", "true AS was_refused")
        .distinct()
    )
    return (
        union_by_name(map(read_published_events, (ORDER_STATUS_UPDATED, BILL_PAID)))
        .join(flagged_commands.select("seq", "ts", "is_late"), "seq")
        .join(previously_rejected, "seq", "left")
        .filter((col("action") != ADD) | col("is_late") | col("was_refused"))
        .selectExpr(
            *("seq", "action", "event_type", "is_late", "ts AS event_time"),
            *("order_id", "old_status", "new_status", "payment_method"),
        )
    )


def get_command_journal(platform: Platform, target: CommandTarget) -> Journal:
    return Journal(
        platform.warehouse,
        f"{target.entity}_commands",
        commands.VERDICT_SCHEMA,
        "target_id",
    )


def carry_out(
    platform: Platform,
    target: CommandTarget,
    log: DataFrame,
    placements: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the log's new commands for one target entity, update its table and topic, and return all verdicts.

    Rows created by the accepted ``placements`` are treated as existing only from their placement time onward.
    """
    table = platform.table(target.table)

    def evaluate_commands(
        new_commands: DataFrame, replayed_commands: DataFrame
    ) -> DataFrame:
        referenced_rows = table.around(
            new_commands.selectExpr(f"target_id AS {target.named_by}")
        )
        return commands.evaluate_commands_incrementally(
            target, new_commands, replayed_commands, referenced_rows
        )

    def update_table(revision: JournalRevision) -> None:
        accepted = revision.verdicts.filter(is_accepted())
        table.merge(
            accepted,
            lambda existing: commands.apply_verdicts(target, existing, accepted),
        )

    def publish_events(revision: JournalRevision) -> None:
        platform.warehouse.publish(
            target.topic, *map(target.messages, (revision.verdicts, revision.replaced))
        )

    target_commands = commands.get_target_commands(target, log, placements)
    return (
        get_command_journal(platform, target)
        .process(
            target_commands, evaluate_commands, table=update_table, topic=publish_events
        )
        .filter("NOT is_birth")
    )


def execute_all_commands(
    platform: Platform,
    log: DataFrame,
    placements: DataFrame | None = None,
    targets: Sequence[CommandTarget] = TARGETS,
) -> list[DataFrame]:
    """Run ``carry_out`` concurrently for each target entity."""
    return run_concurrently(
        platform.spark,
        *[partial(carry_out, platform, target, log, placements) for target in targets],
    )
