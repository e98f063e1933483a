"""Bill creation, payment and cancellation, and the related event messages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from platewise.domain import DEFAULT_PAYMENT_METHOD, PAYMENT_METHODS, TAX_RATE
from platewise.functions.ids import derived_id
from platewise.functions.money import MONEY_TYPE, to_money
from platewise.functions.rules import (
    Rule,
    is_not_true,
    first_matching_label,
    is_true,
    is_accepted,
)
from platewise.operators.event_types import BILL_GENERATED, BILL_PAID
from platewise.operators.events import encode
from platewise.operators.keyed import (
    REQUEST_SORT_COLUMNS,
    join_skewed,
    oldest_per_key,
    select_requests_by_kind,
)
from platewise.operators.sequences import PreviousNonNull, plan_running_measures
from platewise.session import materialize

BILL_AMOUNT_COLUMNS = ("subtotal", "tax_amount", "discount_amount", "total_amount")
BILL_COMMAND_KINDS = ("pay", "cancel_bill")
AMOUNT_OVERFLOW = "AMOUNT_OVERFLOW"


def create_bills(placements: DataFrame, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Create a PENDING bill for each placed order, keeping the placement's ``seq``. Tax is rounded half up.

    If the total overflows the money type, the row is not a valid bill: its status is AMOUNT_OVERFLOW and
    its id, tax, discount and total are null. Other input columns are passed through unchanged.
    """
    subtotal = col("total_amount")
    tax = to_money(subtotal * lit(tax_rate))
    total = to_money(subtotal + tax)
    is_in_range = total.isNotNull()
    return placements.withColumns(
        {
            "id": when(is_in_range, derived_id("bill", "order_id")),
            "subtotal": subtotal,
            "tax_amount": when(is_in_range, tax),
            "discount_amount": when(is_in_range, lit(0).cast(MONEY_TYPE)),
            "total_amount": total,
            "status": when(is_in_range, "PENDING").otherwise(AMOUNT_OVERFLOW),
            "payment_method": lit(None).cast("string"),
            "generated_at": col("event_time"),
            "paid_at": lit(None).cast("timestamp"),
            "created_at": col("event_time"),
            "updated_at": col("event_time"),
        }
    )


def summarize_bills(bills: DataFrame) -> DataFrame:
    """Select each bill's identifiers, amounts, status and generation time."""
    bill_id = col("id").alias("bill_id")
    return bills.select(
        "order_id",
        bill_id,
        "user_id",
        "restaurant_id",
        *BILL_AMOUNT_COLUMNS,
        "status",
        "generated_at",
    )


def evaluate_bill_commands(commands: DataFrame, bills: DataFrame) -> DataFrame:
    """Return each payment or cancellation with its ``verdict`` and the bill's state before and after it.

    A cancelled bill can still be paid, and cancelling keeps an earlier payment's method and time.
    A valid payment leaves the bill PAID whether it is accepted or not, so the status before a
    command depends only on the last valid command and the full history need not be replayed.
    """
    requests = select_requests_by_kind(
        commands,
        BILL_COMMAND_KINDS,
        "kind",
        col("target_id").alias("order_id"),
        col("payment_method").alias("offered_method"),
    )
    existing_bills = oldest_per_key(bills, "order_id").select(
        "order_id",
        "id",
        "user_id",
        "restaurant_id",
        "total_amount",
        "status",
        "payment_method",
        "paid_at",
    )
    requests_with_bills = materialize(
        join_skewed(requests, existing_bills, "order_id", "left")
    )

    is_payment = col("kind") == "pay"
    has_valid_method = is_true(col("offered_method").isin(*PAYMENT_METHODS))
    has_bill = col("id").isNotNull()
    new_status = when(
        has_bill, when(~is_payment, "CANCELLED").when(has_valid_method, "PAID")
    )
    status_before = coalesce("left_status", "status")
    verdict = first_matching_label(
        invalid_payment_method_rule(),
        ("NOT_FOUND", ~has_bill),
        ("ALREADY_PAID", is_payment & (status_before == "PAID")),
    )
    add_running_measures = plan_running_measures(
        requests_with_bills, "order_id", REQUEST_SORT_COLUMNS
    )
    evaluated = add_running_measures(
        requests_with_bills, left_status=PreviousNonNull(new_status)
    ).withColumns(
        {
            "verdict": verdict,
            "status_before": status_before,
            "status": coalesce(new_status, status_before),
        }
    )

    requested_payment = struct(
        col("offered_method").alias("payment_method"), col("ts").alias("paid_at")
    )
    accepted_payment = when(is_accepted() & is_payment, requested_payment)
    prior_payment = coalesce("earlier_payment", struct("payment_method", "paid_at"))
    payment = coalesce(accepted_payment, prior_payment)
    return (
        add_running_measures(
            evaluated, earlier_payment=PreviousNonNull(accepted_payment)
        )
        .withColumns(
            {
                "payment_method_before": prior_payment.payment_method,
                "paid_at_before": prior_payment.paid_at,
            }
        )
        .withColumns(
            {"payment_method": payment.payment_method, "paid_at": payment.paid_at}
        )
        .drop("left_status", "earlier_payment")
    )


def invalid_payment_method_rule() -> Rule:
    return "INVALID_METHOD", (col("kind") == "pay") & is_not_true(
        col("offered_method").isin(*PAYMENT_METHODS)
    )


def get_paid_bills(bills: DataFrame) -> DataFrame:
    """Return the PAID bills, defaulting a null ``payment_method`` to cash and a null ``paid_at`` to ``updated_at``."""
    return bills.filter(col("status") == "PAID").withColumns(
        {
            "payment_method": coalesce("payment_method", lit(DEFAULT_PAYMENT_METHOD)),
            "paid_at": coalesce("paid_at", "updated_at"),
        }
    )


def generation_messages(bills: DataFrame) -> DataFrame:
    """One ``bill.generated`` message per bill, with the stored amounts."""
    events = bills.withColumns(
        {"bill_id": col("id"), "event_time": col("generated_at")}
    )
    return encode(events, BILL_GENERATED, "bill_id")


def build_payment_messages(bills: DataFrame) -> DataFrame:
    """Build one ``bill.paid`` message per PAID row of the bills table."""
    return encode(
        _with_payment_event_columns(get_paid_bills(bills)), BILL_PAID, "bill_id"
    )


def settlement_messages(verdicts: DataFrame) -> DataFrame:
    """Build one ``bill.paid`` message per accepted payment. Cancellations do not emit a message."""
    accepted_payments = verdicts.filter(is_accepted() & (col("kind") == "pay"))
    return encode(
        _with_payment_event_columns(accepted_payments), BILL_PAID, "bill_id", "seq"
    )


def _with_payment_event_columns(bills: DataFrame) -> DataFrame:
    return bills.withColumns({"bill_id": col("id"), "event_time": col("paid_at")})
