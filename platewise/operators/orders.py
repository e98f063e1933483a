"""Validating, pricing and storing order requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    every,
    exists,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from platewise.functions.ids import derived_id
from platewise.functions.money import to_money
from platewise.functions.rules import Rule, first_matching_label, is_accepted
from platewise.operators.event_types import ORDER_PLACED
from platewise.operators.events import encode
from platewise.operators.keyed import (
    REQUEST_SORT_COLUMNS,
    join_skewed,
    select_requests_by_kind,
    union_by_name,
    disable_broadcast,
)
from platewise.operators.lifecycle import ORDER_LIFECYCLE, compute_accepted_transitions
from platewise.operators.sequences import join_as_of
from platewise.schemas import SERVICE_TABLES
from platewise.session import materialize

ORDER_COLUMNS = SERVICE_TABLES["food_orders"].columns
ITEM_FIELDS = (
    "food_id",
    "food_name",
    "food_description",
    "quantity",
    "unit_price",
    "subtotal",
)
ITEMS_TYPE = (
    "array<struct<line_no:int,food_id:string,food_name:string,food_description:string,quantity:bigint,"
    "unit_price:decimal(10,2),subtotal:decimal(10,2)>>"
)
VERDICT_SCHEMA = (
    "seq bigint, ts timestamp, order_id string, user_id string, restaurant_id string, "
    "line_items array<struct<food_id:string,quantity:bigint>>, delivery_address string, "
    f"special_instructions string, verdict string, items {ITEMS_TYPE}, line_count int, total_amount decimal(10,2)"
)


def order_requests(commands: DataFrame) -> DataFrame:
    """Return the deduplicated order placement requests."""
    return select_requests_by_kind(
        commands,
        ["place"],
        col("target_id").alias("order_id"),
        "user_id",
        "restaurant_id",
        "line_items",
        "delivery_address",
        "special_instructions",
    )


def validate_requests(
    requests: DataFrame, max_quantity: int | None = None
) -> DataFrame:
    """Add a ``verdict`` from the checks that need no catalog lookup: BAD_REQUEST, EMPTY_ITEMS, BAD_QUANTITY."""
    return requests.withColumn(
        "verdict",
        first_matching_label(*_structure_rules(), _quantity_rule(max_quantity)),
    )


def price_lines(requests: DataFrame, foods: DataFrame) -> DataFrame:
    """Return one row per line item, enriched with the food's name, description, price and availability.

    These columns are null for an unknown food. ``subtotal`` is also null on overflow.
    """
    return _select_priced_columns(
        _explode_line_items(requests).join(
            foods.withColumnRenamed("id", "food_id"), "food_id", "left"
        )
    )


def price_lines_as_of(requests: DataFrame, food_history: DataFrame) -> DataFrame:
    """Like ``price_lines``, but use the version of each food that was in effect at the request's timestamp.

    An exported version (null ``seq``) is the baseline and also applies to all earlier timestamps.
    """
    listings = food_history.selectExpr(
        "id AS food_id",
        "seq",
        "valid_from AS ts",
        "struct(name, description, price, is_available) AS version",
    )
    baselines = listings.filter(isnull("seq")).selectExpr(
        "food_id", "version AS original"
    )
    versions = listings.filter(isnotnull("seq"))
    lines = _explode_line_items(requests).join(baselines, "food_id", "left")
    versioned_lines = join_as_of(
        lines, versions, "food_id", at=col("ts"), since=col("ts")
    )
    return _select_priced_columns(
        versioned_lines.withColumn("listing", coalesce("version", "original")).select(
            "*", "listing.*"
        )
    )


def check_requests(
    requests: DataFrame, priced_lines: DataFrame, max_quantity: int | None = None
) -> DataFrame:
    """Validate each request's content and add its ``items``, ``total_amount`` and ``verdict``.

    One invalid line rejects the whole order. The user, the restaurant and whether the foods
    belong to that restaurant are not validated.
    """
    line_aggregates = priced_lines.groupBy("seq").agg(
        sort_array(collect_list(struct("line_no", *ITEM_FIELDS))).alias("items"),
        when(every(col("subtotal").isNotNull()), to_money(F.sum("subtotal"))).alias(
            "total_amount"
        ),
        every(col("unit_price").isNotNull()).alias("all_known"),
        every("is_available").alias("all_available"),
    )
    content_verdict = first_matching_label(
        *_structure_rules(),
        ("FOOD_NOT_FOUND", ~col("all_known")),
        ("DUPLICATE_FOOD", size(array_distinct("items.food_id")) < size("items")),
        ("FOOD_UNAVAILABLE", ~col("all_available")),
        _quantity_rule(max_quantity),
        ("AMOUNT_OVERFLOW", col("total_amount").isNull()),
    )
    return requests.join(line_aggregates, "seq", "left").select(
        *requests.columns, "items", "total_amount", content_verdict.alias("verdict")
    )


def resolve_order_id_conflicts(
    checked_requests: DataFrame, orders: DataFrame
) -> DataFrame:
    """Finalize the verdicts, populating ``items``, ``line_count`` and ``total_amount`` only for OK requests.

    A valid request is a DUPLICATE_ORDER if its id exists in ``orders`` or belongs to an earlier accepted request.
    """
    checked_requests = materialize(checked_requests)
    accepted_seqs = (
        checked_requests.filter(is_accepted())
        .groupBy("order_id")
        .agg(min_by("seq", struct(*REQUEST_SORT_COLUMNS)).alias("seq"))
        .join(
            disable_broadcast(orders.select(col("id").alias("order_id"), "id")),
            "order_id",
            "left",
        )
        .filter(col("id").isNull())
        .select("seq", lit(True).alias("granted"))
    )
    is_granted = col("granted")
    is_duplicate = is_accepted() & is_granted.isNull()
    return checked_requests.join(accepted_seqs, "seq", "left").select(
        *checked_requests.drop("verdict", "items", "total_amount").columns,
        first_matching_label(
            ("DUPLICATE_ORDER", is_duplicate), otherwise=col("verdict")
        ).alias("verdict"),
        when(is_granted, col("items")).alias("items"),
        when(is_granted, size("items")).alias("line_count"),
        when(is_granted, col("total_amount")).alias("total_amount"),
    )


def find_food_errors(priced_lines: DataFrame) -> DataFrame:
    """Return one row per request with unknown, duplicate or unavailable foods, listing those of the first error."""
    sorted_ids = col("sorted_ids")
    invalid_foods_by_reason = {
        "FOOD_NOT_FOUND": F.filter(
            "lines", lambda line: line.is_available.isNull()
        ).food_id,
        "DUPLICATE_FOOD": array_distinct(
            F.filter(
                sorted_ids, lambda food_id, index: food_id == get(sorted_ids, index + 1)
            )
        ),
        "FOOD_UNAVAILABLE": sort_array(
            F.filter("lines", lambda line: ~line.is_available).food_name
        ),
    }
    errors = array(
        *[
            struct(lit(reason).alias("reason"), foods.alias("foods"))
            for reason, foods in invalid_foods_by_reason.items()
        ]
    )
    line = struct("line_no", "food_id", "food_name", "is_available")
    return (
        priced_lines.filter(isnotnull("food_id"))
        .groupBy("seq", "order_id")
        .agg(
            sort_array(collect_list(line)).alias("lines"),
            sort_array(collect_list("food_id")).alias("sorted_ids"),
        )
        .select(
            "*",
            inline(
                F.slice(F.filter(errors, lambda error: size(error.foods) > 0), 1, 1)
            ),
        )
        .select(
            "seq",
            "order_id",
            "reason",
            size("foods").alias("food_count"),
            array_join("foods", ", ").alias("detail"),
        )
    )


def filter_placed_after_changes(
    placements: DataFrame, food_changes: DataFrame
) -> DataFrame:
    """Keep placements with a food that changed at or before order time. ``food_changes`` has ``id`` and ``ts``."""
    first_changes = food_changes.groupBy(col("id").alias("food_id")).agg(
        F.min("ts").alias("changed_at")
    )
    affected_lines = join_skewed(
        _explode_line_items(placements), first_changes, "food_id"
    ).filter("changed_at <= ts")
    return placements.join(affected_lines.select("order_id"), "order_id", "left_semi")


def price_adjustments(placements: DataFrame, expected_lines: DataFrame) -> DataFrame:
    """Return the lines of accepted placements that disagree with ``expected_lines``, each with a ``reason``.

    The reason is FOOD_NOT_FOUND or FOOD_UNAVAILABLE if the food should not have been sold, otherwise OVERCHARGED
    or UNDERCHARGED. For the last two, ``difference`` is the outstanding amount before tax: negative for a refund,
    and null if the expected amount overflows.
    """
    charged = placements.select(
        "order_id", "user_id", "restaurant_id", "ts", inline("items")
    )
    expected = expected_lines.selectExpr(
        "order_id",
        "line_no",
        "is_available",
        "unit_price AS due_price",
        "subtotal AS due",
    )
    reason = first_matching_label(
        ("FOOD_NOT_FOUND", isnull("due_price")),
        ("FOOD_UNAVAILABLE", ~col("is_available")),
        ("OVERCHARGED", col("unit_price") > col("due_price")),
        ("UNDERCHARGED", col("unit_price") < col("due_price")),
        otherwise=None,
    )
    compared = charged.join(expected, ["order_id", "line_no"]).withColumns(
        {
            "reason": reason,
            "difference": when(
                col("is_available"), to_money(col("due") - col("subtotal"))
            ),
        }
    )
    return compared.filter(isnotnull("reason")).selectExpr(
        *(
            "order_id",
            "line_no",
            "user_id",
            "restaurant_id",
            "ts AS placed_at",
            "food_id",
            "quantity",
        ),
        *("unit_price AS charged_price", "due_price", "reason", "difference"),
    )


def build_accepted_orders(verdicts: DataFrame) -> DataFrame:
    """Build the new order rows, with ``items`` nested so that an order and its items are written atomically."""
    return (
        verdicts.filter(is_accepted())
        .withColumnsRenamed({"order_id": "id", "ts": "created_at"})
        .withColumns({"status": lit("PLACED"), "updated_at": col("created_at")})
        .select(*ORDER_COLUMNS, "items", "seq")
    )


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode each order's nested ``items`` into rows of the order items table."""
    return (
        orders.select(col("id").alias("order_id"), "created_at", inline("items"))
        .withColumn("id", derived_id("order item", "order_id", "line_no"))
        .select(*SERVICE_TABLES["order_items"].columns)
    )


def with_nested_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Nest each order's rows from the order items table into an ``items`` array, sorted by line number."""
    matched_items = join_skewed(
        order_items, orders.select(col("id").alias("order_id")), "order_id", "left_semi"
    )
    sorted_items = sort_array(collect_list(struct("line_no", "id", *ITEM_FIELDS)))
    nested = matched_items.groupBy("order_id").agg(sorted_items).toDF("id", "items")
    return orders.join(nested, "id", "left").withColumn(
        "items", coalesce("items", array())
    )


def build_placement_messages(orders: DataFrame) -> DataFrame:
    """One ``order.placed`` message per order with nested items."""
    events = orders.withColumns(
        {
            "order_id": col("id"),
            "placed_at": col("created_at"),
            "event_time": col("created_at"),
        }
    )
    return encode(events, ORDER_PLACED, "order_id")


def merge_events(
    orders: DataFrame, placements: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert logged events into an orders table, recording each row's ``merge_action``.

    Placements of new orders are INSERTED with their ``items`` nested. Status events later than an
    order's ``updated_at`` are then applied through the order lifecycle; an existing order is UPDATED
    if any transition is accepted and KEPT otherwise. The merge is idempotent.
    """
    numbered_items = transform(
        "items",
        lambda item, index: struct(
            (index + 1).alias("line_no"),
            *[item[name].alias(name) for name in ITEM_FIELDS],
        ).withField("quantity", item.quantity.cast("bigint")),
    )
    inserted = (
        placements.withColumnsRenamed({"order_id": "id", "placed_at": "created_at"})
        .join(orders.select("id", lit(True).alias("is_known")), "id", "left")
        .filter(col("is_known").isNull())
        .withColumns({"status": lit("PLACED"), "updated_at": col("created_at")})
        .select(
            *ORDER_COLUMNS, numbered_items.alias("items"), lit(True).alias("is_new")
        )
    )
    all_orders = materialize(union_by_name([orders.drop("merge_action"), inserted]))
    commands = updates.select(
        col("order_id").alias("id"), "event_time", "event_id", "new_status"
    )
    later_commands = materialize(
        commands.join(all_orders.select("id", "updated_at"), "id").filter(
            "event_time > updated_at"
        )
    )
    last_transitions = compute_accepted_transitions(
        ORDER_LIFECYCLE, all_orders, later_commands, ["event_time", "event_id"]
    ).select("id", try_element_at("moves", lit(-1)).alias("move"))
    action = first_matching_label(
        ("INSERTED", col("is_new")),
        ("UPDATED", col("move").isNotNull()),
        otherwise="KEPT",
    )
    merged_columns = {
        "status": coalesce("move.status", "status"),
        "updated_at": coalesce("move.at.event_time", "updated_at"),
        "merge_action": action,
    }
    return (
        all_orders.join(last_transitions, "id", "left")
        .withColumns(merged_columns)
        .drop("is_new", "move")
    )


def _explode_line_items(requests: DataFrame) -> DataFrame:
    return requests.select("seq", "ts", "order_id", posexplode("line_items")).select(
        "seq",
        "ts",
        "order_id",
        (col("pos") + 1).alias("line_no"),
        "col.food_id",
        "col.quantity",
    )


def _select_priced_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "seq",
        "line_no",
        "order_id",
        "food_id",
        "quantity",
        col("name").alias("food_name"),
        col("description").alias("food_description"),
        col("price").alias("unit_price"),
        "is_available",
        to_money(col("price") * col("quantity")).alias("subtotal"),
    )


def _structure_rules() -> list[Rule]:
    is_incomplete = (
        col("user_id").isNull()
        | col("restaurant_id").isNull()
        | col("line_items").isNull()
        | exists(
            "line_items", lambda line: line.food_id.isNull() | line.quantity.isNull()
        )
    )
    return [("BAD_REQUEST", is_incomplete), ("EMPTY_ITEMS", size("line_items") == 0)]


def _quantity_rule(max_quantity: int | None) -> Rule:
    is_out_of_range = array_min("line_items.quantity") < 1
    if max_quantity is not None:
        is_out_of_range |= array_max("line_items.quantity") > max_quantity
    return "BAD_QUANTITY", is_out_of_range
