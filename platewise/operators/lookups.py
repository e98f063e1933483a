"""Batch resolution of lookup requests. Every request produces a result, even if nothing matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode_outer,
    forall,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from platewise.functions.ids import is_uuid
from platewise.functions.rules import OK, first_matching_label, is_true
from platewise.operators.keyed import (
    join_skewed,
    oldest_per_key,
    select_requests_by_kind,
    union_by_name,
)
from platewise.operators.kitchen import with_ticket_items
from platewise.operators.listings import list_order_items
from platewise.session import materialize

USER_PATH = "/internal/users/"


def extract_get_requests(
    access_log: DataFrame, prefix: str, id_column: str, *columns: str
) -> DataFrame:
    """Return gateway GET requests for a single resource under ``prefix``, with its id in ``id_column``."""
    requests = _extract_path_id(
        access_log.filter(col("http_method") == "GET"), prefix, id_column
    )
    return select_requests_by_kind(requests, ["call"], id_column, *columns).drop("ts")


def extract_user_requests(access_log: DataFrame) -> DataFrame:
    """Return internal service requests for a single user, with the requested ``id``."""
    return select_requests_by_kind(
        _extract_path_id(access_log, USER_PATH, "id"), ["internal"], "id"
    )


def extract_email_requests(access_log: DataFrame) -> DataFrame:
    """Return login attempts with a non-null ``email``, whether or not it is valid."""
    return select_requests_by_kind(
        access_log.filter(isnotnull("email")), ["verify"], "email"
    )


def extract_food_requests(access_log: DataFrame) -> DataFrame:
    """Explode food list requests into one row per distinct ``id``. An invalid list yields one row with a null id."""
    requests = select_requests_by_kind(
        access_log.filter("url_path = '/internal/foods'"), ["internal"], "query_string"
    )
    query = col("query_string")
    raw_ids = split(
        when(query.startswith("ids="), substr(query, lit(len("ids=") + 1))), ","
    )
    return (
        requests.withColumn("ids", transform(raw_ids, lambda raw_id: trim(raw_id)))
        .withColumn("is_valid", is_true(forall("ids", is_uuid)))
        .select(
            "seq",
            "is_valid",
            explode_outer(when(col("is_valid"), array_distinct("ids"))).alias("id"),
        )
    )


def look_up(
    requests: DataFrame, table: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Left join ``columns`` from ``table`` and add a ``found`` flag. ``key`` must be unique in ``table``."""
    lookup_table = table.select(key, struct(*columns).alias("_answer"))
    return join_skewed(requests, lookup_table, key, "left").select(
        *requests.columns, col("_answer").isNotNull().alias("found"), "_answer.*"
    )


def find_users(requests: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Look up users by ``id`` or exact ``email``. If several accounts share an email, use the oldest."""
    keyed_requests = requests.selectExpr(
        "seq", f"'{key}' AS lookup_by", f"{key} AS wanted"
    )
    keyed_users = oldest_per_key(users, key).withColumn("wanted", col(key))
    return look_up(
        keyed_requests,
        keyed_users,
        "wanted",
        col("id").alias("user_id"),
        "email",
        "user_role",
    ).drop("wanted")


def find_foods(requests: DataFrame, foods: DataFrame) -> DataFrame:
    """Label each id from ``extract_food_requests`` as FOUND or NOT_FOUND, and each invalid list as BAD_REQUEST."""
    outcome = first_matching_label(
        ("BAD_REQUEST", ~col("is_valid")),
        ("FOUND", col("found")),
        otherwise="NOT_FOUND",
    )
    return look_up(requests, foods, "id", "name", "price", "is_available").select(
        "seq",
        coalesce("id", lit("")).alias("food_id"),
        outcome.alias("outcome"),
        "name",
        "price",
        "is_available",
    )


def find_tickets(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per item of each requested ``ticket_id``, or one row with position 0 if there are no items."""
    keyed_tickets = tickets.withColumnRenamed("id", "ticket_id")
    results = with_ticket_items(
        look_up(
            requests, keyed_tickets, "ticket_id", "order_id", "status", "items_json"
        )
    )
    outcome = first_matching_label(
        ("NOT_FOUND", ~col("found")), ("BAD_ITEMS", isnull("items"))
    )
    return (
        results.withColumn("outcome", outcome)
        .select("*", posexplode_outer("items").alias("index", "item"))
        .withColumn("position", coalesce(col("index") + 1, lit(0)))
        .select(
            "seq", "position", "ticket_id", "outcome", "order_id", "status", "item.*"
        )
    )


def find_order_tickets(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the oldest ticket and the ticket count for each requested ``order_id``."""
    ticket_columns = [
        "restaurant_id",
        "status",
        "items_json",
        "special_instructions",
        "updated_at",
    ]
    oldest = min_by(
        struct(col("id").alias("ticket_id"), *ticket_columns),
        struct("created_at", "id"),
    )
    per_order = tickets.groupBy("order_id").agg(
        count("*").alias("ticket_count"), oldest.alias("oldest")
    )
    return (
        look_up(requests, per_order, "order_id", "ticket_count", "oldest.*")
        .drop("found")
        .fillna(0, "ticket_count")
    )


def find_order_details(
    requests: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per item of each requested ``order_id`` if the requesting ``user_id`` placed the order.

    Rejected requests and orders without items yield a single row with position 0.
    """
    keyed_orders = orders.withColumnsRenamed(
        {"id": "order_id", "user_id": "customer_id"}
    )
    outcome = first_matching_label(
        ("UNAUTHORIZED", isnull("user_id")),
        ("NOT_FOUND", ~col("found")),
        ("FORBIDDEN", col("user_id") != col("customer_id")),
    )
    results = look_up(
        requests, keyed_orders, "order_id", "customer_id", "status", "total_amount"
    )
    labeled = materialize(results.withColumn("outcome", outcome))
    authorized = labeled.filter(col("outcome") == OK)
    rejected = labeled.filter(col("outcome") != OK).drop("status", "total_amount")

    item_columns = ["food_name", "quantity", "subtotal"]
    order_ids = authorized.select("order_id").distinct()
    lines = items.select("order_id", "created_at", "line_no", "id", *item_columns)
    requested_lines = materialize(
        join_skewed(lines, order_ids, "order_id", "left_semi")
    )
    empty_orders = order_ids.join(
        requested_lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    # Use an inner join: it is the only join type for which AQE can split skewed partitions on either side.
    details = join_skewed(
        authorized,
        union_by_name([list_order_items(requested_lines), empty_orders]),
        "order_id",
    )
    position = coalesce("position", lit(0)).cast("int").alias("position")
    return union_by_name([details, rejected]).select(
        "seq", position, "order_id", "outcome", "status", "total_amount", *item_columns
    )


def _extract_path_id(access_log: DataFrame, prefix: str, id_column: str) -> DataFrame:
    """Keep rows whose path is exactly ``prefix`` followed by a UUID, and add that UUID as ``id_column``."""
    suffix = substr("url_path", lit(len(prefix) + 1))
    return access_log.filter(
        col("url_path").startswith(prefix) & is_uuid(suffix)
    ).withColumn(id_column, suffix)
