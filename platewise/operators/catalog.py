"""Validate and apply owners' changes to restaurants, menu categories and foods.

Changes take effect in order and see earlier accepted changes, but are not replayed row by row.
Owners and parent restaurants are immutable and deletes are soft, so validating a change only
requires two facts about a referenced row: when it was created and who its parent is.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
)

from platewise.domain import MAX_NAME_LENGTH, MAX_PHONE_LENGTH
from platewise.functions.rules import (
    OK,
    Rule,
    is_not_true,
    first_matching_label,
    is_accepted,
)
from platewise.operators import event_types
from platewise.operators.events import encode_multiple_types
from platewise.operators.keyed import (
    REQUEST_SORT_COLUMNS,
    first_per_key,
    join_skewed,
    deduplicate_requests,
)
from platewise.operators.sequences import (
    PreviousNonNull,
    RunningSum,
    with_running_measures,
)
from platewise.session import materialize


@dataclass(frozen=True)
class CatalogEntity:
    """A catalog entity type with its parent key column, updatable fields and the flag cleared on soft delete."""

    name: str
    table: str
    parent: str
    fields: tuple[str, ...]
    flag: str = "is_active"


RESTAURANT = CatalogEntity(
    "restaurant", "restaurants", "owner_id", ("name", "description", "address", "phone")
)
CATEGORY = CatalogEntity(
    "category",
    "food_categories",
    "restaurant_id",
    ("name", "description", "display_order"),
)
FOOD = CatalogEntity(
    "food",
    "foods",
    "restaurant_id",
    ("category_id", "name", "description", "price"),
    flag="is_available",
)
ENTITIES = (RESTAURANT, CATEGORY, FOOD)

VERSION_COLUMNS = ("version_no", "run_no", "seq", "valid_from", "valid_to")

# Event type published for each (entity, operation) pair. Restaurant deletes publish no event.
CHANGE_EVENT_TYPES = {
    ("restaurant", "create"): event_types.RESTAURANT_CREATED,
    ("restaurant", "update"): event_types.RESTAURANT_UPDATED,
    ("category", "create"): event_types.CATEGORY_CREATED,
    ("category", "update"): event_types.CATEGORY_UPDATED,
    ("category", "delete"): event_types.CATEGORY_DELETED,
    ("food", "create"): event_types.FOOD_CREATED,
    ("food", "update"): event_types.FOOD_UPDATED,
    ("food", "delete"): event_types.FOOD_DELETED,
}


def validate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add a ``verdict`` based on the checks that need no catalog lookup."""
    return deduplicate_requests(changes).select("*", _verdict_column(_request_error()))


def evaluate_changes(
    changes: DataFrame,
    restaurants: DataFrame,
    categories: DataFrame | None = None,
    foods: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate changes and add a ``verdict``, dropping changes to entities whose table is not provided.

    The checks run in this order: request completeness, name, the caller's ownership of the
    restaurant, a food's category, the target's existence, the target's restaurant, phone and price.
    """
    checked = check_ownership(
        deduplicate_requests(changes).withColumn("fault", _request_error()), restaurants
    )
    if categories is None:
        checked = checked.filter(~_targets_entity(CATEGORY) & ~_targets_entity(FOOD))
    elif foods is None:
        checked = check_categories(checked.filter(~_targets_entity(FOOD)), categories)
    else:
        checked = _check_entity_level(
            FOOD, foods, check_categories(checked, categories)
        )
    return checked.select(*changes.columns, _verdict_column(col("fault")))


def check_ownership(changes: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Validate restaurant changes and check that all other changes come from the restaurant's owner."""
    is_not_owner = is_not_true(col("holder") == col("owner_id"))
    return _check_entity_level(
        RESTAURANT, restaurants, changes, "restaurant_id", ("FORBIDDEN", is_not_owner)
    )


def check_categories(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """Validate category changes and check that each food references a category of its own restaurant."""
    has_invalid_category = (
        _targets_entity(FOOD)
        & _is_create_or_update()
        & is_not_true(col("holder") == col("restaurant_id"))
    )
    return _check_entity_level(
        CATEGORY,
        categories,
        changes,
        "category_id",
        ("BAD_CATEGORY", has_invalid_category),
    )


def get_accepted_changes(verdicts: DataFrame, entity: CatalogEntity) -> DataFrame:
    """Return the accepted changes for one entity type, with ``target_id`` renamed to ``id``."""
    return (
        verdicts.filter(is_accepted() & _targets_entity(entity))
        .withColumnRenamed("target_id", "id")
        .fillna({"display_order": 0})
    )


def get_referenced_ids(changes: DataFrame, entity: CatalogEntity) -> DataFrame:
    """Return the ``id`` of this entity type that each change targets or references as a parent, or null if none."""
    foreign_key = {RESTAURANT: col("restaurant_id"), CATEGORY: col("category_id")}.get(
        entity
    )
    return changes.select(
        when(_targets_entity(entity), col("target_id"))
        .otherwise(foreign_key)
        .alias("id")
    )


def build_initial_versions(table: DataFrame) -> DataFrame:
    """Seed a version history from exported rows: version 1, run 0, null ``seq``, valid from ``updated_at``."""
    validity_exprs = ["updated_at AS valid_from", "cast(NULL AS timestamp) AS valid_to"]
    return table.selectExpr(
        "*",
        "1 AS version_no",
        "0 AS run_no",
        "cast(NULL AS bigint) AS seq",
        *validity_exprs,
    )


def extend_history(
    entity: CatalogEntity, versions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Add one SCD Type 2 version per accepted change. Each version is valid until the next one starts.

    ``verdicts`` must have a ``run_no`` column. An update overwrites all fields, so an omitted field
    becomes null, or 0 for the display order. A delete only clears the flag; it is permanent and
    does not cascade to child rows.
    """
    fields = struct(*entity.fields)
    existing_versions = versions.select(
        "id",
        "run_no",
        "seq",
        "valid_from",
        fields,
        struct(entity.parent, "created_at"),
        entity.flag,
    )
    creation_fields = when(
        col("op") == "create", struct(entity.parent, col("ts").alias("created_at"))
    )
    new_versions = get_accepted_changes(verdicts, entity).select(
        "id",
        "run_no",
        "seq",
        "ts",
        when(_is_create_or_update(), fields),
        creation_fields,
        _is_create_or_update(),
    )
    numbered_versions = with_running_measures(
        materialize(
            existing_versions.union(new_versions).toDF(
                "id", "run_no", "seq", "valid_from", "written", "origin", "is_kept"
            )
        ),
        "id",
        [isnotnull("seq").alias("is_change"), "valid_from", "seq"],
        number=RunningSum(lit(1)),
        written_before=PreviousNonNull(col("written")),
        origin_before=PreviousNonNull(col("origin")),
        deleted_before=PreviousNonNull(when(~col("is_kept"), True)),
    )
    end_times = numbered_versions.selectExpr(
        "id", "number - 1 AS number", "valid_from AS valid_to"
    )
    return numbered_versions.join(end_times, ["id", "number"], "left").selectExpr(
        "id",
        *[f"nvl(written, written_before).{name} AS {name}" for name in entity.fields],
        *[
            f"nvl(origin, origin_before).{name} AS {name}"
            for name in (entity.parent, "created_at")
        ],
        f"is_kept AND deleted_before IS NULL AS {entity.flag}",
        "valid_from AS updated_at",
        "int(number) AS version_no",
        *VERSION_COLUMNS[1:],
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each row valid at ``as_of``. Exported versions count as valid from the row's creation."""
    effective_from = when(isnull("seq"), least("created_at", "valid_from")).otherwise(
        col("valid_from")
    )
    return versions.filter(
        (effective_from <= as_of) & is_not_true(col("valid_to") <= as_of)
    )


def get_affected_restaurant_ids(verdicts: DataFrame) -> DataFrame:
    """Return the distinct ``restaurant_id`` values affected by accepted changes."""
    return (
        verdicts.filter(is_accepted())
        .select(_change_restaurant_id().alias("restaurant_id"))
        .distinct()
    )


def menu_messages(verdicts: DataFrame) -> DataFrame:
    """Build one message, keyed by restaurant, for each accepted change that maps to an ``event_type``."""
    event_type = first_matching_label(
        *[
            (change_event.name, (col("entity") == entity) & (col("op") == op))
            for (entity, op), change_event in CHANGE_EVENT_TYPES.items()
        ],
        otherwise=None,
    )
    events = verdicts.filter(is_accepted()).withColumns(
        {
            "event_type": event_type,
            "event_time": col("ts"),
            "restaurant_id": _change_restaurant_id(),
            "category_id": when(_targets_entity(CATEGORY), col("target_id")).otherwise(
                col("category_id")
            ),
            "food_id": col("target_id"),
        }
    )
    return encode_multiple_types(
        events.filter(isnotnull("event_type")),
        event_types.MENU_EVENTS,
        "target_id",
        "seq",
    )


def _is_create_or_update() -> Column:
    return col("op") != "delete"


def _targets_entity(entity: CatalogEntity) -> Column:
    return col("entity") == entity.name


def _change_restaurant_id() -> Column:
    return when(_targets_entity(RESTAURANT), col("target_id")).otherwise(
        col("restaurant_id")
    )


def _request_error() -> Column:
    is_missing_field = isnull("name") | (
        _targets_entity(FOOD) & (isnull("price") | isnull("category_id"))
    )
    is_malformed = (
        ~col("entity").isin([entity.name for entity in ENTITIES])
        | ~col("op").isin("create", "update", "delete")
        | isnull("owner_id")
        | (_is_create_or_update() & is_missing_field)
    )
    has_invalid_name = _is_create_or_update() & ~length("name").between(
        1, MAX_NAME_LENGTH
    )
    return first_matching_label(
        ("BAD_REQUEST", is_malformed),
        ("INVALID_NAME", has_invalid_name),
        otherwise=None,
    )


def _value_error() -> Column:
    error_code = first_matching_label(
        (
            "INVALID_PHONE",
            _targets_entity(RESTAURANT) & (length("phone") > MAX_PHONE_LENGTH),
        ),
        ("INVALID_PRICE", _targets_entity(FOOD) & (col("price") < 0)),
        otherwise=None,
    )
    return when(_is_create_or_update(), error_code)


def _verdict_column(error_code: Column) -> Column:
    return coalesce(error_code, _value_error(), lit(OK)).alias("verdict")


def _check_entity_level(
    entity: CatalogEntity,
    table: DataFrame,
    changes: DataFrame,
    foreign_key: str = "target_id",
    *child_rules: Rule,
) -> DataFrame:
    """Validate changes against one level of the catalog, setting ``fault`` where it is still null.

    Changes to this entity type join on ``target_id``; all others join on the ``foreign_key`` column.
    Rules can read the matched row's parent as ``holder``, which is null if the row does not exist
    at the time of the change.
    """
    is_target_entity = _targets_entity(entity)
    is_create = col("op") == "create"
    exists = isnotnull("holder")
    error_code = first_matching_label(
        ("DUPLICATE_ID", is_target_entity & is_create & exists),
        (
            "FORBIDDEN" if entity is RESTAURANT else "NOT_FOUND",
            is_target_entity & ~is_create & ~exists,
        ),
        ("FORBIDDEN", is_target_entity & (col("holder") != col(entity.parent))),
        *[(label, ~is_target_entity & condition) for label, condition in child_rules],
        otherwise=None,
    )
    join_key = when(is_target_entity, col("target_id")).otherwise(col(foreign_key))
    keyed_changes = materialize(changes.withColumn("id", join_key))
    return (
        join_skewed(
            keyed_changes,
            _build_existence_lookup(
                entity, table, keyed_changes.filter(is_target_entity & is_create)
            ),
            "id",
            "left",
        )
        .withColumn(
            "holder", when(col("since") < struct(*REQUEST_SORT_COLUMNS), col("parent"))
        )
        .withColumn("fault", coalesce("fault", error_code))
        .drop("id", "parent", "since", "holder")
    )


def _build_existence_lookup(
    entity: CatalogEntity, table: DataFrame, creates: DataFrame
) -> DataFrame:
    """Map each ``id`` to its ``parent`` and ``since``: the minimum sort key if stored, else its first valid create's."""
    # Null fields sort first, so this key precedes every change.
    min_sort_key = struct(
        lit(None).cast("timestamp").alias("ts"), lit(None).cast("bigint").alias("seq")
    )
    valid_creates = creates.filter(isnull("fault") & isnull(_value_error()))
    candidates = table.select("id", entity.parent, min_sort_key).union(
        valid_creates.select("id", entity.parent, struct(*REQUEST_SORT_COLUMNS))
    )
    return first_per_key(candidates.toDF("id", "parent", "since"), "id", ["since"])
