"""Status state machines for orders and kitchen tickets.

Each command is validated against the last accepted status, so a history must be folded from its start.
Retry loops make some histories very long, but only a few commands can ever change the status.
These candidates are identified within each slice of the history, and only they are collected and folded.
Every command's verdict is then derived from the few transitions that the fold accepted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from platewise.domain import TICKET_STATUSES
from platewise.functions.ids import derived_id
from platewise.functions.rules import (
    Rule,
    is_not_true,
    first_matching_label,
    is_true,
    is_accepted,
)
from platewise.operators.event_types import ORDER_STATUS_UPDATED
from platewise.operators.events import encode
from platewise.operators.keyed import (
    REQUEST_SORT_COLUMNS,
    join_skewed,
    oldest_per_key,
    select_requests_by_kind,
)
from platewise.operators.sequences import SLICE_COLUMN, with_slices
from platewise.session import materialize

FOLLOWUP_SEQ_OFFSET = 2**62


@dataclass(frozen=True)
class Lifecycle:
    """A linear state machine that advances through ``steps`` one at a time, with a terminal ``exit`` status.

    ``exit`` is reachable from every step except the last, or from any status if ``exit_always_open`` is set.
    """

    steps: tuple[str, ...]
    exit: str
    exit_always_open: bool = False

    def allows(self, status: Column, new_status: Column) -> Column:
        """Return whether the transition is allowed, as a boolean column that is never null."""
        next_status = first_matching_label(
            *[
                (to_status, status == from_status)
                for from_status, to_status in pairwise(self.steps)
            ],
            otherwise=None,
        )
        can_exit = lit(True) if self.exit_always_open else status.isin(*self.steps[:-1])
        return is_true(
            (new_status == next_status) | ((new_status == self.exit) & can_exit)
        )


ORDER_LIFECYCLE = Lifecycle(
    ("PLACED", "ACCEPTED", "IN_PROGRESS", "READY", "COMPLETED"), "CANCELLED"
)
TICKET_LIFECYCLE = Lifecycle(
    ("NEW", "ACCEPTED", "IN_PROGRESS", "READY"),
    "DELIVERED_TO_SERVICE",
    exit_always_open=True,
)


def convert_followups_to_commands(
    followups: DataFrame, tickets: DataFrame | None = None
) -> DataFrame:
    """Convert follow-ups, which reference only an order id, to command log rows.

    ``FOLLOWUP_SEQ_OFFSET`` is added to their ``seq`` so that they sort after commands with the same timestamp.
    If ``tickets`` is given, each ticket command targets its order's oldest ticket.
    """
    commands = followups.withColumns(
        {"seq": col("seq") + FOLLOWUP_SEQ_OFFSET, "target_id": col("order_id")}
    )
    if tickets is not None:
        oldest_tickets = oldest_per_key(tickets, "order_id").select("order_id", "id")
        ticket_id = when(
            col("kind") == "ticket_status",
            coalesce("id", derived_id("ticket", "order_id")),
        )
        joined = join_skewed(commands, oldest_tickets, "order_id", "left")
        commands = joined.withColumn("target_id", ticket_id.otherwise(col("order_id")))
    return commands.drop("order_id", "id")


def judge_order_commands(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate each order status command, adding ``verdict``, ``status_before`` and ``status_after``."""
    entities = orders.select("id", "status", "restaurant_id")
    return _judge(ORDER_LIFECYCLE, entities, commands, "order_status").withColumn(
        "order_id", col("id")
    )


def judge_ticket_commands(commands: DataFrame, tickets: DataFrame) -> DataFrame:
    """Like ``judge_order_commands``, for tickets. An unknown status is rejected before the ticket lookup."""
    entities = tickets.select("id", "status", "restaurant_id", "order_id", "user_id")
    return _judge(
        TICKET_LIFECYCLE,
        entities,
        commands,
        "ticket_status",
        invalid_ticket_status_rule(),
    )


def invalid_ticket_status_rule() -> Rule:
    return "INVALID_STATUS", is_not_true(col("new_status").isin(*TICKET_STATUSES))


def apply_last_accepted(
    table: DataFrame, verdicts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Update each row's ``columns`` from the last accepted command for its id, setting ``updated_at`` to its ``ts``."""
    latest_state = max_by(
        struct(*columns, col("ts").alias("updated_at")), struct(*REQUEST_SORT_COLUMNS)
    )
    last_accepted = (
        verdicts.filter(is_accepted()).groupBy("id").agg(latest_state.alias("last"))
    )
    updates = {
        name: when(col("last").isNull(), col(name)).otherwise(col(f"last.{name}"))
        for name in (*columns, "updated_at")
    }
    return (
        table.join(last_accepted, "id", "left")
        .withColumns(updates)
        .select(*table.columns)
    )


def status_messages(verdicts: DataFrame) -> DataFrame:
    """One ``order.status_updated`` message per accepted order or ticket command, keyed by order id."""
    events = (
        verdicts.filter(is_accepted())
        .withColumnRenamed("status_before", "old_status")
        .withColumns({"event_time": col("ts"), "updated_at": col("ts")})
    )
    return encode(events, ORDER_STATUS_UPDATED, "id", "seq")


def compute_accepted_transitions(
    lifecycle: Lifecycle,
    entities: DataFrame,
    commands: DataFrame,
    sort_columns: Sequence[str],
) -> DataFrame:
    """Return the entities (``id``, ``status``) that received commands (``id``, ``new_status``), adding ``moves``.

    ``moves`` lists the accepted transitions, each with its command's sort key ``at`` and the resulting ``status``.
    """
    return _fold_transitions(
        lifecycle, entities, with_slices(commands, "id", sort_columns), sort_columns
    ).drop("slices")


def _judge(
    lifecycle: Lifecycle,
    entities: DataFrame,
    log: DataFrame,
    kind: str,
    *precheck_rules: Rule,
) -> DataFrame:
    commands = materialize(
        select_requests_by_kind(
            log, [kind], "kind", col("target_id").alias("id"), "new_status"
        )
    )
    sliced = with_slices(commands, "id", REQUEST_SORT_COLUMNS)
    # Replicate the transitions to each slice so that the join spreads a long history across many tasks.
    transitions = _fold_transitions(
        lifecycle, entities, sliced, REQUEST_SORT_COLUMNS
    ).withColumn(SLICE_COLUMN, explode("slices"))
    prior_transitions = F.filter(
        "moves", lambda transition: transition.at < struct(*REQUEST_SORT_COLUMNS)
    )
    status_before = col("status_before")
    new_status = col("new_status")
    verdict = first_matching_label(
        *precheck_rules,
        ("NOT_FOUND", status_before.isNull()),
        ("INVALID_TRANSITION", ~lifecycle.allows(status_before, new_status)),
    )
    return (
        sliced.join(transitions, ["id", SLICE_COLUMN], "left")
        .withColumn("status_before", _status_after(prior_transitions))
        .withColumn("verdict", verdict)
        .withColumn(
            "status_after", when(is_accepted(), new_status).otherwise(status_before)
        )
        .drop("status", "moves", "slices", SLICE_COLUMN)
    )


def _fold_transitions(
    lifecycle: Lifecycle,
    entities: DataFrame,
    sliced: DataFrame,
    sort_columns: Sequence[str],
) -> DataFrame:
    transition = struct(
        struct(*sort_columns).alias("at"), col("new_status").alias("status")
    )
    histories = (
        _flag_candidate_commands(lifecycle, sliced, sort_columns)
        .groupBy("id")
        .agg(
            sort_array(collect_list(when(col("contends"), transition))).alias(
                "contenders"
            ),
            collect_set(SLICE_COLUMN).alias("slices"),
        )
    )

    def append_if_allowed(acc: Column, candidate: Column) -> Column:
        is_allowed = lifecycle.allows(_status_after(acc), candidate.status)
        return when(is_allowed, concat(acc, array(candidate))).otherwise(acc)

    accepted_transitions = aggregate(
        "contenders", F.slice("contenders", 1, 0), append_if_allowed
    )
    return (
        histories.join(entities, "id")
        .withColumn("moves", accepted_transitions)
        .drop("contenders")
    )


def _status_after(transitions: Column) -> Column:
    return coalesce(try_element_at(transitions, lit(-1)).status, "status")


def _flag_candidate_commands(
    lifecycle: Lifecycle, sliced: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    """Flag the commands that could change the status, regardless of their slice's starting status.

    A repeated request for a step has no effect unless a candidate for an earlier step came in between,
    and only the first exit request matters. This leaves at most 2 ** (steps - 1) candidates per slice.
    """
    preceding_window = (
        Window.partitionBy("id", SLICE_COLUMN)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_candidate = col("contends")
    flagged = sliced.withColumn("contends", lit(False))
    for step in lifecycle.steps[1:]:
        requests_step = col("new_status").eqNullSafe(step)
        is_repeat = last(
            when(requests_step | is_candidate, requests_step), ignorenulls=True
        ).over(preceding_window)
        flagged = flagged.withColumn(
            "contends", is_candidate | (requests_step & is_not_true(is_repeat))
        )
    requests_exit = col("new_status").eqNullSafe(lifecycle.exit)
    return flagged.withColumn(
        "contends",
        is_candidate
        | (requests_exit & is_not_true(F.max(requests_exit).over(preceding_window))),
    )
