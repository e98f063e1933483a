"""Tests that the price adjustment ledger reflects late-arriving catalog changes and orders."""

from __future__ import annotations

from platewise.plans.operations.adjustments import order_price_adjustments
from platewise.plans.state import Platform
from tests import rows
from tests.rows import at, with_seq_numbers, uid, values
from tests.test_catalog import make_owner_change


def test_late_data_adds_and_retracts_adjustments_without_repricing_orders(
    spark, export, out_dir
):
    tables = {
        "restaurants": [rows.restaurant("diner")],
        "food_categories": [rows.category("mains")],
        "foods": [
            rows.food("tea", "3.00"),
            rows.food("pie", "5.00"),
            rows.food("water", "0.00"),
            rows.food("bun"),
        ],
    }
    requests = with_seq_numbers(
        rows.place("early", ("tea", 1), ts=at(10)),
        rows.place("tied", ("tea", 2), ("pie", 1), ts=at(20)),
        rows.place("mended", ("tea", 4), ts=at(30)),
        rows.place("displaced", ("water", 2**62), ts=at(40)),
        rows.place("displaced", ("bun", 1), ts=at(39)),
    )
    changes = with_seq_numbers(
        make_owner_change("food", "update", "tea", price=2, ts=at(20)),
        make_owner_change("food", "delete", "pie", ts=at(15)),
        make_owner_change("food", "update", "water", price=1, ts=at(15)),
        make_owner_change("food", "update", "tea", price=3, ts=at(25)),
        make_owner_change("food", "update", "tea", price=7, ts=at(5)),
    )

    def run_adjustments(**logs: list) -> list:
        ledger_df = order_price_adjustments(spark, export(**tables, **logs), out_dir)
        return values(
            ledger_df, "order_id", "reason", "difference", by=["placed_at", "line_no"]
        )

    tied_adjustments = [
        (uid("tied"), "OVERCHARGED", -2),
        (uid("tied"), "FOOD_UNAVAILABLE", None),
    ]
    transient_adjustments = [
        (uid("mended"), "OVERCHARGED", -4),
        (uid("displaced"), "UNDERCHARGED", None),
    ]
    assert (
        run_adjustments(order_commands=requests[:4], catalog_changes=changes[:3])
        == tied_adjustments + transient_adjustments
    )
    final_adjustments = run_adjustments(
        order_commands=requests[4:], catalog_changes=changes[3:]
    )
    assert (
        final_adjustments
        == run_adjustments()
        == [(uid("early"), "UNDERCHARGED", 4), *tied_adjustments]
    )
    orders_df = Platform(spark, export(**tables), out_dir).current("food_orders")
    assert values(orders_df, "total_amount", by="created_at") == [3, 11, 12, 1]
