"""Evaluate order, ticket and bill commands incrementally using a common schema.

Each verdict records its target's state just before the command. When a command arrives late, the target is
rolled back to the state before the first verdict that follows it, and only commands from there on are replayed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    some,
    struct,
    when,
)

from platewise.domain import BILL_TOPIC, ORDER_TOPIC
from platewise.functions.ids import derived_id
from platewise.functions.rules import (
    Rule,
    is_not_true,
    first_matching_label,
    is_accepted,
)
from platewise.operators import billing, lifecycle
from platewise.operators.keyed import (
    REQUEST_SORT_COLUMNS,
    join_skewed,
    union_by_name,
    disable_broadcast,
    deduplicate_requests,
)
from platewise.operators.sequences import RunningMax, with_running_measures
from platewise.session import materialize

COMMAND_COLUMNS = ("seq", "ts", "kind", "target_id", "new_status", "payment_method")

# Columns from ``id`` onward describe the target row and are null if it was not found.
VERDICT_SCHEMA = (
    "seq bigint, ts timestamp, kind string, target_id string, new_status string, offered_method string, "
    "is_birth boolean, verdict string, id string, order_id string, user_id string, restaurant_id string, "
    "total_amount decimal(10,2), status_before string, payment_method_before string, paid_at_before timestamp, "
    "status string, payment_method string, paid_at timestamp"
)


@dataclass(frozen=True)
class CommandTarget:
    """An entity type that commands look up by its ``named_by`` column and whose ``state`` columns they update."""

    entity: str
    table: str
    kinds: tuple[str, ...]
    judge: Callable[[DataFrame, DataFrame], DataFrame]
    malformed: Callable[[], list[Rule]] = list
    named_by: str = "id"
    state: tuple[str, ...] = ("status",)
    topic: str = ORDER_TOPIC
    messages: Callable[[DataFrame], DataFrame] = lifecycle.status_messages

    def new_id(self, order_id_column: str) -> Column:
        """Return the id of the row that is created when an order is placed."""
        return (
            col(order_id_column)
            if self is ORDERS
            else derived_id(self.entity, order_id_column)
        )


def _make_transition_evaluator(
    evaluator: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def evaluate_and_normalize(commands: DataFrame, rows: DataFrame) -> DataFrame:
        matched_ids = {
            name: when(isnotnull("status_before"), col(name))
            for name in ("id", "order_id")
        }
        return evaluator(commands, rows).withColumns(
            {"target_id": col("id"), "status": col("status_after"), **matched_ids}
        )

    return evaluate_and_normalize


def _evaluate_bill_commands(commands: DataFrame, bills: DataFrame) -> DataFrame:
    matched_order_id = when(isnotnull("id"), col("order_id"))
    return billing.evaluate_bill_commands(commands, bills).withColumns(
        {"target_id": col("order_id"), "order_id": matched_order_id}
    )


ORDERS = CommandTarget(
    "order",
    "food_orders",
    ("order_status",),
    _make_transition_evaluator(lifecycle.judge_order_commands),
)
TICKETS = CommandTarget(
    "ticket",
    "kitchen_tickets",
    ("ticket_status",),
    _make_transition_evaluator(lifecycle.judge_ticket_commands),
    lambda: [lifecycle.invalid_ticket_status_rule()],
)
BILLS = CommandTarget(
    "bill",
    "bills",
    billing.BILL_COMMAND_KINDS,
    _evaluate_bill_commands,
    lambda: [billing.invalid_payment_method_rule()],
    named_by="order_id",
    state=("status", "payment_method", "paid_at"),
    topic=BILL_TOPIC,
    messages=billing.settlement_messages,
)
TARGETS = (ORDERS, TICKETS, BILLS)


def get_target_commands(
    target: CommandTarget, log: DataFrame, placements: DataFrame | None = None
) -> DataFrame:
    """Return the commands in a log for one target type.

    Each accepted placement adds a creation marker (``is_birth``). Commands before it do not find the row.
    """
    commands = log.filter(col("kind").isin(*target.kinds)).selectExpr(
        *COMMAND_COLUMNS, "false AS is_birth"
    )
    if placements is None:
        return commands
    target_id = (
        target.new_id("order_id") if target.named_by == "id" else col("order_id")
    )
    return union_by_name(
        [
            commands,
            placements.select(
                "seq", "ts", target_id.alias("target_id"), lit(True).alias("is_birth")
            ),
        ]
    )


def evaluate_commands_incrementally(
    target: CommandTarget,
    new_commands: DataFrame,
    verdicts_to_replay: DataFrame,
    rows: DataFrame,
) -> DataFrame:
    """Evaluate new commands and replay the already evaluated ones that follow them, given the current target rows."""
    replayed_commands = verdicts_to_replay.withColumn(
        "payment_method", col("offered_method")
    ).select(*COMMAND_COLUMNS, "is_birth")
    all_commands = union_by_name(
        [new_commands.select(*replayed_commands.columns), replayed_commands]
    )
    generated_rows = rows.filter(
        col("id") == target.new_id("id" if target is ORDERS else "order_id")
    )
    creation_keys = generated_rows.selectExpr(
        f"{target.named_by} AS target_id", "created_at AS ts", "id"
    )
    creation_markers = all_commands.filter("is_birth").join(
        creation_keys, ["target_id", "ts"], "left"
    )
    first_creations = (
        creation_markers.filter(isnotnull("id"))
        .groupBy("target_id")
        .agg(F.min(struct(*REQUEST_SORT_COLUMNS)).alias("born"))
    )

    commands_with_creation = join_skewed(
        all_commands.filter("NOT is_birth"), first_creations, "target_id", "left"
    )
    is_before_creation = struct(*REQUEST_SORT_COLUMNS) < col("born")
    early_commands = deduplicate_requests(
        commands_with_creation.filter(is_before_creation).drop("born")
    ).withColumnRenamed("payment_method", "offered_method")
    rejected = early_commands.withColumn(
        "verdict", first_matching_label(*target.malformed(), ("NOT_FOUND", lit(True)))
    )
    evaluated = target.judge(
        commands_with_creation.filter(is_not_true(is_before_creation)),
        _roll_back_rows(target, rows, verdicts_to_replay),
    )
    return union_by_name(
        [evaluated.withColumn("is_birth", lit(False)), rejected, creation_markers]
    )


def apply_verdicts(
    target: CommandTarget, rows: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Update each row to the state after its last accepted command.

    A row with no OK verdict in a revision needs no update, because none of the superseded verdicts was OK either.
    """
    return lifecycle.apply_last_accepted(rows, verdicts, target.state)


def insert_placed_rows(
    target: CommandTarget,
    rows: DataFrame,
    candidate_rows: DataFrame,
    superseded_placements: DataFrame,
) -> DataFrame:
    """Idempotently insert ``candidate_rows`` for the orders that have no row yet.

    A placement is superseded when an earlier one with the same order id arrives late. Its row is removed, and
    any state changes made by commands carry over to the replacement row.
    """
    order_id_column = "id" if target is ORDERS else "order_id"
    state_columns = [*target.state, "updated_at"]
    superseded_keys = superseded_placements.select(
        target.new_id("order_id").alias("id"), col("ts").alias("created_at")
    )
    removed_rows, retained_rows = (
        rows.join(superseded_keys, ["id", "created_at"], how)
        for how in ("semi", "anti")
    )
    has_status_changed = col("legacy.status") != col("status")
    inserted_rows = (
        candidate_rows.join(
            disable_broadcast(retained_rows.select(order_id_column).distinct()),
            order_id_column,
            "anti",
        )
        .join(
            removed_rows.select("id", struct(*state_columns).alias("legacy")),
            "id",
            "left",
        )
        .withColumns(
            {
                name: when(has_status_changed, col(f"legacy.{name}")).otherwise(
                    col(name)
                )
                for name in state_columns
            }
        )
    )
    return retained_rows.unionByName(inserted_rows.select(*rows.columns))


def outcomes(target: CommandTarget, rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each row that was created or received a command, with its state and accepted and refused counts."""
    command_counts = (
        verdicts.filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            some("is_birth").alias("is_new"),
            count_if(is_accepted()).alias("accepted"),
            count_if(~is_accepted()).alias("refused"),
        )
    )
    row_key = (
        col("id")
        if target is ORDERS
        else when(col("is_new"), col("order_id")).otherwise(col("id"))
    )
    return rows.join(command_counts, "id").withColumns(
        {"entity": lit(target.entity), "row_key": row_key}
    )


def flag_late_arrivals(
    log: DataFrame, columns: Sequence[str] = COMMAND_COLUMNS
) -> DataFrame:
    """Select ``columns``, deduplicate requests and set ``is_late`` if any earlier arrival has a later timestamp."""
    requests = materialize(
        deduplicate_requests(log.select(*columns)).withColumn("log", lit(0))
    )
    with_max_ts = with_running_measures(
        requests, "log", ["seq"], latest=RunningMax(col("ts"))
    )
    return with_max_ts.selectExpr(*columns, "ts < latest AS is_late")


def _roll_back_rows(
    target: CommandTarget, rows: DataFrame, verdicts_to_replay: DataFrame
) -> DataFrame:
    """Restore each row to its state before the first command to replay that matched it."""
    state_before = struct(*[col(f"{name}_before").alias(name) for name in target.state])
    matched_verdicts = verdicts_to_replay.filter(isnotnull("status_before"))
    earliest_states = matched_verdicts.groupBy("id").agg(
        min_by(state_before, struct(*REQUEST_SORT_COLUMNS)).alias("before")
    )
    restored_state = coalesce("before", struct(*target.state))
    return (
        rows.join(earliest_states, "id", "left")
        .withColumns({name: restored_state[name] for name in target.state})
        .drop("before")
    )
