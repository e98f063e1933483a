"""Maintain the current status of orders, tickets and bills from a single command stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from platewise.domain import BILL_TOPIC, ORDER_TOPIC
from platewise.functions.rules import first_matching_label, is_accepted
from platewise.operators import commands, kitchen
from platewise.operators.commands import (
    BILLS,
    COMMAND_COLUMNS,
    ORDERS,
    TARGETS,
    TICKETS,
    CommandTarget,
)
from platewise.operators.keyed import (
    REQUEST_SORT_COLUMNS,
    BatchKeyFilter,
    join_skewed,
    oldest_per_key,
    union_by_name,
)
from platewise.session import run_concurrently, materialize
from platewise.sources.changes import CHANGE_COLUMN, with_change_sign
from platewise.sources.export import Export
from platewise.sources.tables import ArrivalSortedLayout
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import Consumer
from platewise.streaming.memory import StateStoreMirror
from platewise.streaming.ranges import build_range_filter

READY_NOTICE = "ready_notice"

_TARGET_KEY_COLUMNS = ["entity", "target_id"]


class LifecycleConsumer(Consumer):
    """Evaluates commands in event-time order, using the exported tables as the initial state.

    The export is read once to seed Spark's state store, which then supplies each batch with its targets' state.
    A late command can invalidate the verdicts of subsequent commands. Those are re-evaluated, and the tables and
    published messages are corrected. Each target's state records the ``seq`` range in which its verdicts are stored.
    """

    name = "lifecycles"
    subscription = "kind IN ('order_status', 'ticket_status', 'pay', 'cancel_bill')"
    catch_up_passes = 2

    def __init__(self, warehouse: Warehouse, export: Export) -> None:
        super().__init__(warehouse)
        self.export = export
        self.commands = self.table(
            "commands",
            "seq bigint, ts timestamp, kind string, target_id string, new_status string, payment_method string",
            ["seq"],
            ArrivalSortedLayout(),
        )
        self.verdicts = self.table(
            "verdicts",
            f"{commands.VERDICT_SCHEMA}, entity string",
            ["seq"],
            ArrivalSortedLayout(),
        )
        recipient_ddl = "email string, restaurant_name string"
        self.states = self.table(
            "states",
            "entity string, target_id string, id string, order_id string, user_id string, restaurant_id string, "
            f"total_amount decimal(10,2), {recipient_ddl}, created_at timestamp, status string, payment_method string, "
            "paid_at timestamp, updated_at timestamp, accepted bigint, refused bigint, last_command_at timestamp, "
            "first_seq bigint, last_seq bigint",
            _TARGET_KEY_COLUMNS,
        )
        event_ddl = "order_id string, restaurant_id string, event_time timestamp"
        self.entries = self.table(
            "outbox",
            f"seq bigint, message_type string, {event_ddl}, old_status string, new_status string, "
            f"bill_id string, total_amount decimal(10,2), payment_method string, {recipient_ddl}, payload string, "
            "message_id string, topic string, msg_key string",
            ["seq", "message_type"],
            ArrivalSortedLayout(),
        )
        self.notices = self.table(
            "ready_notices", f"seq bigint, {event_ddl}, {recipient_ddl}", ["seq"]
        )
        self._memory = StateStoreMirror(self.states)

    def prepare(self, log_df: DataFrame) -> DataFrame:
        self._seed()
        return union_by_name(
            [log_df.select(*COMMAND_COLUMNS), self._memory.track(_with_entity(log_df))]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seed()
        with self.filed(batch_df) as staged_df:
            if not self._memory.has_news(staged_df):
                return
            new_commands_df = _with_entity(
                self.commands.keep_first(batch_id, staged_df.filter(self.subscription))
            )
            states_df = materialize(
                self._memory.recall(staged_df, new_commands_df, batch_id)
            )
        changes_df = self.verdicts.record(
            batch_id, lambda: self._judge(new_commands_df, states_df)
        )
        run_concurrently(
            self.spark,
            lambda: self.states.apply(
                batch_id,
                union_by_name(
                    [
                        with_change_sign(states_df, -1),
                        with_change_sign(
                            _apply_state_changes(states_df, changes_df), 1
                        ),
                    ]
                ),
            ),
            lambda: self._announce(batch_id, changes_df, states_df),
        )

    def statuses(self) -> DataFrame:
        """Return the status and accepted/refused counts of each known order, ticket and bill that received commands."""
        with_commands_df = self.states.read().filter(isnotnull("last_command_at"))
        return with_commands_df.select(
            "entity", "id", "status", "accepted", "refused", "updated_at"
        )

    def outbox(self) -> DataFrame:
        """Return the status events, payment events and ready notices derived from the current verdicts."""
        return self.entries.read().drop("message_id", "topic", "msg_key")

    def _seed(self) -> None:
        if self.states.is_new():
            read_table = self.export.read
            emails_df = read_table("user_accounts").selectExpr("id AS user_id", "email")
            restaurant_names_df = read_table("restaurants").selectExpr(
                "id AS restaurant_id", "name AS restaurant_name"
            )
            tables_by_target = {
                ORDERS: read_table(ORDERS.table),
                TICKETS: read_table(TICKETS.table)
                .join(emails_df, "user_id", "left")
                .join(restaurant_names_df, "restaurant_id", "left"),
                BILLS: oldest_per_key(read_table(BILLS.table), "order_id"),
            }
            initial_states_df = union_by_name(
                table_df.selectExpr(
                    "*",
                    f"'{target.entity}' AS entity",
                    f"{target.named_by} AS target_id",
                )
                for target, table_df in tables_by_target.items()
            )
            null_columns = [
                f"NULL AS {name}"
                for name in ("last_command_at", "first_seq", "last_seq")
            ]
            self.states.seed(
                initial_states_df.selectExpr(
                    "*", "0 AS accepted", "0 AS refused", *null_columns
                )
            )

    def _judge(self, new_commands_df: DataFrame, states_df: DataFrame) -> DataFrame:
        """Evaluate the new commands and return the resulting verdict insertions and retractions."""
        stale_verdicts_df = self._reopened(new_commands_df, states_df)

        def evaluate_target(target: CommandTarget) -> DataFrame:
            target_dfs = [
                df.filter(col("entity") == target.entity)
                for df in (stale_verdicts_df, states_df)
            ]
            verdicts_df = commands.evaluate_commands_incrementally(
                target,
                commands.get_target_commands(target, new_commands_df),
                *target_dfs,
            )
            return with_change_sign(verdicts_df, 1).withColumn(
                "entity", lit(target.entity)
            )

        verdict_dfs = run_concurrently(
            self.spark, *[partial(evaluate_target, target) for target in TARGETS]
        )
        return union_by_name([*verdict_dfs, with_change_sign(stale_verdicts_df, -1)])

    def _reopened(self, new_commands_df: DataFrame, states_df: DataFrame) -> DataFrame:
        """Return the stored verdicts to re-evaluate: those at or after their target's earliest new command."""
        if self.verdicts.is_new():
            return self.verdicts.read()
        first_ts_df = new_commands_df.groupBy(*_TARGET_KEY_COLUMNS).agg(
            F.min("ts").alias("first_ts")
        )
        late_targets_df = states_df.join(first_ts_df, _TARGET_KEY_COLUMNS).filter(
            "first_ts <= last_command_at"
        )
        seq_ranges_df = materialize(
            late_targets_df.selectExpr(
                *_TARGET_KEY_COLUMNS, "first_ts", "first_seq AS low", "last_seq AS high"
            )
        )
        stored_df = self.verdicts.read(
            BatchKeyFilter(
                seq_ranges_df, "target_id", within=build_range_filter(seq_ranges_df)
            )
        )
        return materialize(
            join_skewed(stored_df, seq_ranges_df, _TARGET_KEY_COLUMNS)
            .filter("ts >= first_ts")
            .select(*stored_df.columns)
        )

    def _announce(
        self, batch_id: int, changes_df: DataFrame, states_df: DataFrame
    ) -> None:
        """Propagate verdict changes to the outbox and the topics. No email is sent."""
        changes_by_target = {
            target: changes_df.filter(col("entity") == target.entity)
            for target in TARGETS
        }
        users_df = states_df.selectExpr("user_id AS id", "email").dropna().distinct()
        restaurants_df = (
            states_df.selectExpr("restaurant_id AS id", "restaurant_name AS name")
            .dropna()
            .distinct()
        )
        notices_df = kitchen.ready_notices(
            changes_by_target[TICKETS],
            users_df,
            restaurants_df,
            "restaurant_id",
            CHANGE_COLUMN,
        ).selectExpr("*", "ready_at AS event_time", f"'{READY_NOTICE}' AS event_type")
        entries_df = union_by_name(
            [
                *[target.messages(df) for target, df in changes_by_target.items()],
                notices_df,
            ]
        )
        outbox_changes_df = self.entries.apply(
            batch_id, entries_df.withColumnRenamed("event_type", "message_type")
        )
        messages_df = outbox_changes_df.withColumn("received_at", col("event_time"))
        run_concurrently(
            self.spark,
            lambda: self.notices.apply(
                batch_id, outbox_changes_df.filter(col("message_type") == READY_NOTICE)
            ),
            lambda: self.warehouse.republish(
                ORDER_TOPIC, messages_df.filter(col("topic") == ORDER_TOPIC)
            ),
            lambda: self.warehouse.republish(
                BILL_TOPIC, messages_df.filter(col("topic") == BILL_TOPIC)
            ),
        )


def _with_entity(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn(
        "entity",
        first_matching_label(
            *[(t.entity, col("kind").isin(*t.kinds)) for t in TARGETS]
        ),
    )


def _apply_state_changes(states_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply verdict changes to the states. Each target's changes must run from some point through its last command."""
    outcome = struct(*BILLS.state, col("ts").alias("updated_at"))
    deltas_df = changes_df.groupBy(*_TARGET_KEY_COLUMNS).agg(
        max_by(
            outcome,
            when(
                is_accepted() & (col(CHANGE_COLUMN) > 0), struct(*REQUEST_SORT_COLUMNS)
            ),
        ).alias("outcome"),
        F.sum(is_accepted().cast("int") * col(CHANGE_COLUMN)).alias("more_accepted"),
        F.sum((~is_accepted()).cast("int") * col(CHANGE_COLUMN)).alias("more_refused"),
        F.max("ts").alias("last_ts"),
        F.min("seq").alias("low"),
        F.max("seq").alias("high"),
    )
    new_state = coalesce("outcome", struct(*BILLS.state, "updated_at"))
    return states_df.join(deltas_df, _TARGET_KEY_COLUMNS).withColumns(
        {
            **{name: new_state[name] for name in (*BILLS.state, "updated_at")},
            "accepted": col("accepted") + col("more_accepted"),
            "refused": col("refused") + col("more_refused"),
            "last_command_at": greatest("last_command_at", "last_ts"),
            "first_seq": least("first_seq", "low"),
            "last_seq": greatest("last_seq", "high"),
        }
    )
