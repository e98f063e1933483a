"""Tests for catalog changes, checked against a sequential replay, and for the menus built from them."""

from __future__ import annotations

from pathlib import Path

import pytest

from platewise.domain import MENU_TOPIC
from platewise.operators import catalog, events
from platewise.operators.event_types import MENU_EVENTS
from platewise.plans.catalog import changes
from platewise.plans.catalog.history import (
    catalog_as_of,
    catalog_history,
    late_catalog_corrections,
)
from platewise.plans.catalog.menus import build_menus, get_menu_table, refresh_menus
from platewise.plans.operations.orders import place_orders_as_of_catalog
from platewise.session import materialize
from platewise.sources.buckets import BucketedTable
from platewise.sources.warehouse import Warehouse
from tests import rows
from tests.comparison import assert_matches_statement
from tests.messy_platform import generate_messy_tables
from tests.rows import Row, at, make_df, with_seq_numbers, uid, values

CatalogState = dict[str, dict[str, Row]]


def expected_verdict(change: Row, state: CatalogState) -> str:
    entity = change["entity"]
    op = change["op"]
    is_upsert = change["op"] != "delete"
    required_fields = (
        ["name", *(["price", "category_id"] if entity == "food" else [])]
        if is_upsert
        else []
    )
    if entity not in state or op not in ("create", "update", "delete"):
        return "BAD_REQUEST"
    if any(change[field] is None for field in ["owner_id", *required_fields]):
        return "BAD_REQUEST"
    restaurant = state["restaurant"].get(
        change["target_id" if entity == "restaurant" else "restaurant_id"], {}
    )
    category = state["category"].get(change["category_id"], {})
    target = state[entity].get(change["target_id"])
    is_owner = (entity, op) == ("restaurant", "create") or restaurant.get(
        "owner_id"
    ) == change["owner_id"]
    checks = [
        ("INVALID_NAME", is_upsert and not 1 <= len(change["name"]) <= 255),
        ("FORBIDDEN", not is_owner),
        (
            "BAD_CATEGORY",
            is_upsert
            and entity == "food"
            and category.get("restaurant_id") != restaurant.get("id"),
        ),
        ("DUPLICATE_ID", op == "create" and target),
        ("NOT_FOUND", op != "create" and not target),
        (
            "FORBIDDEN",
            target
            and entity != "restaurant"
            and target["restaurant_id"] != restaurant.get("id"),
        ),
        (
            "INVALID_PHONE",
            is_upsert and entity == "restaurant" and len(change["phone"] or "") > 20,
        ),
        ("INVALID_PRICE", is_upsert and entity == "food" and change["price"] < 0),
    ]
    return next((verdict for verdict, failed in checks if failed), "OK")


def apply_catalog_change(change: Row, state: CatalogState) -> None:
    entity = next(
        entity for entity in catalog.ENTITIES if entity.name == change["entity"]
    )
    new_row = {
        "id": change["target_id"],
        entity.parent: change[entity.parent],
        entity.flag: True,
    }
    row = state[entity.name].setdefault(
        change["target_id"], new_row | {"created_at": change["ts"]}
    )
    fields = change | {"display_order": change["display_order"] or 0}
    if change["op"] == "delete":
        row[entity.flag] = False
    else:
        row |= {name: fields[name] for name in entity.fields}
    row["updated_at"] = change["ts"]


@pytest.mark.parametrize("seed", [3, 4])
def test_verdicts_and_tables_match_sequential_replay(spark, seed):
    tables = generate_messy_tables(seed)
    state = {
        entity.name: {row["id"]: dict(row) for row in tables[entity.table]}
        for entity in catalog.ENTITIES
    }
    expected = {}
    for change in sorted(
        tables["catalog_changes"], key=lambda change: (change["ts"], change["seq"])
    ):
        if change["seq"] not in expected:
            expected[change["seq"]] = expected_verdict(change, state)
            if expected[change["seq"]] == "OK":
                apply_catalog_change(change, state)

    initial_dfs = [
        make_df(spark, entity.table, tables[entity.table])
        for entity in catalog.ENTITIES
    ]
    verdicts_df = materialize(
        catalog.evaluate_changes(
            make_df(spark, "catalog_changes", tables["catalog_changes"]), *initial_dfs
        )
    )
    assert values(verdicts_df, "seq", "verdict") == sorted(expected.items())
    first_run_df = verdicts_df.selectExpr("*", "1 AS run_no")
    for entity, df in zip(catalog.ENTITIES, initial_dfs):
        expected_rows = [
            tuple(map(row.get, df.columns))
            for _, row in sorted(state[entity.name].items())
        ]
        versions_df = catalog.extend_history(
            entity, catalog.build_initial_versions(df), first_run_df
        )
        assert (
            values(versions_df.filter("valid_to IS NULL"), *df.columns, by="id")
            == expected_rows
        )


def test_menu_events_are_valid_and_published_once(spark, messy_dir, out_dir):
    changes.apply_food_changes(spark, messy_dir, out_dir)
    events_df = changes.menu_events(spark, messy_dir, out_dir)
    published_df = events.classify_messages(
        Warehouse(spark, out_dir).topic(MENU_TOPIC).read(), MENU_EVENTS
    )
    assert values(published_df, "seq", "event_type") == values(
        events_df, "seq", "event_type"
    )
    assert set(values(published_df, "outcome")) == {"OK"}
    assert set(values(published_df, "event_type")) == {
        event_type.name for event_type in MENU_EVENTS
    }


def test_menu_documents_nest_full_rows_and_keep_empty_lists(spark, export, out_dir):
    data_dir = export(
        restaurants=[
            rows.restaurant("diner"),
            rows.restaurant("shell", is_active=False),
        ],
        food_categories=[
            rows.category("mains", display_order=2),
            rows.category("sold out", display_order=1),
            rows.category("hidden", is_active=False),
        ],
        foods=[
            rows.food("apple", description="red"),
            rows.food("Zander"),
            rows.food("gone", under="sold out", is_available=False),
            rows.food("secret", under="hidden"),
        ],
    )
    build_menus(spark, data_dir, out_dir)
    diner_menu, shell_menu = values(
        get_menu_table(Warehouse(spark, out_dir)).read(),
        "categories",
        by="restaurant.name",
    )
    assert shell_menu == []
    assert [category["name"] for category in diner_menu] == ["sold out", "mains"]
    assert diner_menu[0]["foods"] == []
    assert [(food["name"], food["description"]) for food in diner_menu[1]["foods"]] == [
        ("Zander", None),
        ("apple", "red"),
    ]


def test_large_menu_is_stored_as_single_document(spark, export, out_dir):
    names = [f"dish {number:05}" for number in range(10_001)]
    tables = {
        "restaurants": [rows.restaurant("diner")],
        "food_categories": [rows.category("mains")],
    }
    build_menus(spark, export(**tables, foods=map(rows.food, reversed(names))), out_dir)
    ((mains,),) = values(get_menu_table(Warehouse(spark, out_dir)).read(), "categories")
    assert [food["name"] for food in mains["foods"]] == names


def test_refresh_preserves_unchanged_menus_and_is_idempotent(spark, export, out_dir):
    build_menus(
        spark, export(restaurants=[rows.restaurant("a"), rows.restaurant("b")]), out_dir
    )
    rename = {
        "entity": "restaurant",
        "op": "update",
        "target_id": uid("a"),
        "owner_id": uid("owner"),
    }
    data_dir = export(
        restaurants=[
            rows.restaurant("a"),
            rows.restaurant("b", name="would show if b were rebuilt"),
        ],
        catalog_changes=with_seq_numbers(rename | {"name": "a2"}),
    )
    for _ in range(2):
        refreshed_df = refresh_menus(spark, data_dir, out_dir)
        assert values(refreshed_df, "restaurant_name", "rebuilt") == [
            ("a2", True),
            ("b", False),
        ]
    assert [
        path.parent.name for path in Path(out_dir, "menus").glob("commit=[!0]/bucket=*")
    ] == ["commit=1"]


def test_deleted_miscategorized_food_is_removed_from_other_restaurant_menu(
    spark, export
):
    delete = {
        "entity": "food",
        "op": "delete",
        "target_id": uid("soup"),
        "owner_id": uid("owner"),
    }
    data_dir = export(
        restaurants=[rows.restaurant("diner"), rows.restaurant("host")],
        food_categories=[rows.category("mains", of="host")],
        foods=[rows.food("soup", under="mains", of="diner")],
        catalog_changes=with_seq_numbers(delete | {"restaurant_id": uid("diner")}),
    )
    refreshed_rows = values(
        refresh_menus(spark, data_dir), "restaurant_name", "food_name", "rebuilt"
    )
    assert refreshed_rows == [("diner", None, True), ("host", None, False)]


def test_history_builds_incrementally_and_supports_as_of_queries(
    spark, export, out_dir
):
    ids = {
        "owner_id": uid("owner"),
        "restaurant_id": uid("diner"),
        "category_id": uid("mains"),
    }
    steps = [("restaurant", "create", "diner"), ("category", "create", "mains")]
    steps += [("food", op, "tea") for op in ("create", "update", "delete")]
    log = with_seq_numbers(
        *[
            {"entity": entity, "op": op, "target_id": uid(name), "name": name}
            for entity, op, name in steps
        ]
    )
    log = [change | ids | {"price": change["seq"]} for change in log]
    changes.apply_food_changes(spark, export(catalog_changes=log[:3]), out_dir)
    versions_df = catalog_history(
        spark, export(catalog_changes=log[3:]), out_dir, cuts=[at(5)]
    )
    assert values(
        versions_df, "name", "version_no", "run_no", "valid_to", "price", "is_active"
    ) == [
        ("diner", 1, 1, None, None, True),
        ("mains", 1, 1, None, None, True),
        ("tea", 1, 1, at(4), 3, True),
        ("tea", 2, 2, at(5), 4, True),
        ("tea", 3, 3, None, 4, False),
    ]
    no_changes_dir = export(
        order_commands=with_seq_numbers(rows.place("a", ("tea", 2), ts=at(3.5)))
    )
    assert values(
        catalog_as_of(spark, no_changes_dir, out_dir, at(4)).dropna(subset="price"),
        "price",
    ) == [4]
    assert values(
        place_orders_as_of_catalog(spark, no_changes_dir, out_dir), "total_amount"
    ) == [6]
    published_df = Warehouse(spark, out_dir).topic(MENU_TOPIC).records()
    assert values(published_df, "revision", by="seq") == [0, 0, 0, 1, 2]


def make_owner_change(
    entity: str,
    op: str,
    name: str,
    /,
    under: str = "mains",
    by: str = "owner",
    **fields,
) -> Row:
    parent_ids = {
        "owner_id": uid(by),
        "restaurant_id": uid("diner"),
        "category_id": uid(under),
    }
    return {
        "entity": entity,
        "op": op,
        "target_id": uid(name),
        "name": name,
        "price": 1,
        **parent_ids,
    } | fields


def test_refresh_finds_moved_and_unchanged_foods_without_full_scan(
    spark, export, out_dir, monkeypatch
):
    tables = {
        "restaurants": [rows.restaurant("diner")],
        "food_categories": [
            rows.category(name, display_order=position)
            for position, name in enumerate("abc")
        ],
        "foods": [rows.food(name, under="a") for name in ("pie", "soup", "tea")],
    }
    steps = [("update", "tea", "b"), ("update", "tea", "c"), ("delete", "pie", "c")]
    log = with_seq_numbers(
        *[
            make_owner_change("food", op, name, under=category)
            for op, name, category in steps
        ]
    )
    refresh_menus(spark, export(**tables, catalog_changes=log[:1]), out_dir)
    original_find = BucketedTable.find

    def find_by_key_only(table: BucketedTable, keys_df):
        assert keys_df.columns == [table.key] and table.commits()
        return original_find(table, keys_df)

    monkeypatch.setattr(BucketedTable, "find", find_by_key_only)
    refreshed_df = refresh_menus(
        spark, export(**tables, catalog_changes=log[1:]), out_dir
    )
    assert values(refreshed_df, "category_name", "food_name") == [
        ("a", "soup"),
        ("b", None),
        ("c", "tea"),
    ]


def test_out_of_order_menu_refreshes_match_single_run(spark, export, out_dir):
    tables = generate_messy_tables(seed=3)
    for is_create in (False, True):
        batch = [
            row
            for row in tables["catalog_changes"]
            if (row["op"] == "create" and row["seq"] % 2) == is_create
        ]
        refresh_menus(spark, export(**tables | {"catalog_changes": batch}), out_dir)
    data_dir = export(**tables)
    assert_matches_statement(
        refresh_menus(spark, data_dir, out_dir), "refresh_menus", data_dir
    )


def test_late_create_reassigns_restaurant_to_earliest_owner(spark, export, out_dir):
    log = with_seq_numbers(
        make_owner_change("restaurant", "create", "diner", by="second"),
        make_owner_change("category", "create", "sides", by="second"),
        make_owner_change("category", "create", "mains", by="first"),
        make_owner_change("restaurant", "delete", "diner", by="first"),
        make_owner_change("restaurant", "create", "elsewhere"),
        make_owner_change("restaurant", "create", "diner", by="first", ts=at(0)),
    )
    data_dir = export(catalog_changes=log)
    for _ in range(2):
        corrections_df = late_catalog_corrections(spark, data_dir, out_dir)
        assert values(
            corrections_df,
            "seq",
            "verdict_before",
            "verdict",
            "action",
            "version_no",
            "valid_to",
        ) == [
            (1, "OK", "DUPLICATE_ID", "WITHDRAW", None, None),
            (2, "OK", "FORBIDDEN", "WITHDRAW", None, None),
            (3, "FORBIDDEN", "OK", "ADD", 1, None),
            (4, "FORBIDDEN", "OK", None, 2, None),
            (6, None, "OK", "ADD", 1, at(4)),
        ]
    assert_matches_statement(corrections_df, "late_catalog_corrections", data_dir)
