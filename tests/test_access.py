"""Tests for authentication, sessions and the gateway. All emails, codes and tokens are fake."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq

from platewise.domain import USER_TOPIC
from platewise.operators import accounts, events
from platewise.operators.event_types import LOGIN_SUCCESS
from platewise.plans.access import accounts as jobs
from platewise.plans.access import gateway
from platewise.sources.warehouse import Warehouse
from tests import rows
from tests.rows import Row, at, with_seq_numbers, uid, user, values


def make_access_request(kind: str, when: float, **fields) -> Row:
    defaults = {
        "email": "ann@example.com",
        "code": "111111",
        "user_role": "user",
        "session_id": "token",
    }
    return {"kind": kind, "ts": at(when), **defaults, **fields}


def login(when: float, **fields) -> list[Row]:
    return [
        make_access_request("issue", when, **fields),
        make_access_request("verify", when, **fields),
    ]


def call(
    when: float, header: str | None = "Bearer token", path: str | None = "/api/orders"
) -> Row:
    return {"kind": "call", "ts": at(when), "auth_header": header, "url_path": path}


def test_email_validation_requires_full_match_without_trimming(spark, export):
    valid = ["a@b", "a.b+c{d}@e-f.g", f"{'a' * 64}@{'b' * 63}"]
    invalid = [
        " a@b",
        "a@b\n",
        "a@b.",
        "a@b-",
        "a@@b",
        "é@b",
        f"{'a' * 65}@b",
        f"a@{'b.' * 5000}c",
        None,
    ]
    log = with_seq_numbers(
        *[make_access_request("issue", 0, email=email) for email in valid + invalid]
    )
    verdicts = values(
        jobs.validate_auth_log(spark, export(access_log=log)), "verdict", by="seq"
    )
    assert verdicts == ["OK"] * len(valid) + ["INVALID_EMAIL"] * len(invalid)


def test_code_is_consumed_by_any_well_formed_attempt_and_expires(spark, export):
    log = with_seq_numbers(
        *[
            make_access_request("issue", 0),
            make_access_request("verify", 1, code="222222"),
            make_access_request("verify", 2),
        ],
        *[
            make_access_request("issue", 1000),
            make_access_request("verify", 1001, code="short"),
            make_access_request("verify", 1299.999999),
        ],
        *[make_access_request("issue", 2000), make_access_request("verify", 2300)],
        *[
            make_access_request("issue", 3000),
            make_access_request("issue", 3001, code="333333"),
            make_access_request("verify", 3002),
        ],
    )
    assert values(
        jobs.verify_codes(spark, export(access_log=log)),
        "outcome",
        "issue_seq",
        by="seq",
    ) == [
        ("INVALID_CODE", 1),
        ("NOT_FOUND_OR_EXPIRED", None),
        ("MALFORMED", None),
        ("OK", 4),
        ("NOT_FOUND_OR_EXPIRED", None),
        ("INVALID_CODE", 10),
    ]


def test_new_user_keeps_stable_id_and_first_role_in_table_and_events(
    spark, export, out_dir
):
    log = with_seq_numbers(
        *login(1, user_role="rest"), *login(2), *login(3, email="idle@example.com")
    )
    data_dir = export(access_log=log, user_accounts=[user("idle", is_active=False)])
    for job in (jobs.upsert_users, jobs.login_events) * 2:
        job(spark, data_dir, out_dir)

    warehouse = Warehouse(spark, out_dir)
    users_df = warehouse.bucketed("user_accounts", "email").read()
    assert values(users_df, "email", "user_role", "is_active", "last_verified_at") == [
        ("ann@example.com", "rest", True, at(2)),
        ("idle@example.com", "user", False, at(3)),
    ]
    logins_df = events.decode(warehouse.topic(USER_TOPIC).read(), LOGIN_SUCCESS)
    assert (
        values(logins_df, "user_id", "role")
        == [(values(users_df, "id", by="email")[0], "rest")] * 2
    )


def test_calls_are_allowed_only_while_session_is_active(spark, export):
    cases = [
        (call(-1), "NO_SESSION"),
        (call(0), "ALLOWED"),
        (call(7199.999999, "Bearer Bearer token"), "ALLOWED"),
        (call(7200), "NO_SESSION"),
        (call(9, "Bearer brief"), "ALLOWED"),
        (call(10, "Bearer brief"), "NO_SESSION"),
        (call(1, "bearer token"), "BAD_HEADER"),
        (call(1, None, None), "MISSING_HEADER"),
        (call(1, None, "/api/orders/health"), "PUBLIC"),
    ]
    logouts = [
        make_access_request("logout", when, session_id="brief") for when in (-5, 10, 20)
    ]
    log = with_seq_numbers(
        *[row for row, _ in cases], *login(0), *login(1, session_id="brief"), *logouts
    )
    verdicts_df = gateway.authorize_requests(spark, export(access_log=log))
    assert values(verdicts_df, "verdict", by="seq") == [verdict for _, verdict in cases]


def test_gap_equal_to_threshold_ends_burst(spark, export):
    log = with_seq_numbers(
        *[
            make_access_request("verify", when)
            for when in (0, 299, 598, 598, 897, 1197, 1198)
        ]
    )
    bursts_df = jobs.code_guess_bursts(spark, export(access_log=log))
    assert values(bursts_df, "started_at", "ended_at", "failures") == [
        (at(0), at(897), 5)
    ]


def test_inactivity_sweep_has_exclusive_cutoff_and_is_idempotent(
    spark, export, out_dir
):
    users = [
        user("idle", last_verified_at=at(-7200.000001)),
        user("just", last_verified_at=at(-7200)),
    ]
    for _ in range(2):
        jobs.inactivity_sweep(spark, export(user_accounts=users), out_dir, as_of=at(0))
    warehouse = Warehouse(spark, out_dir)
    users_df = warehouse.bucketed("user_accounts", "email").read()
    assert values(users_df, "is_active", "updated_at", by="email") == [
        (False, at(0)),
        (True, at(-1000)),
    ]
    assert users_df.filter(accounts.is_idle(at(0), 2)).isEmpty()
    (payload,) = values(warehouse.topic(USER_TOPIC).read(), "payload")
    assert json.loads(payload)["data"] == {
        "user_id": uid("idle"),
        "email": "idle@example.com",
        "deactivated_at": "2025-02-01T00:00:00.000000Z",
    }


def test_accounts_can_be_deactivated_from_any_table_of_ids(
    spark, export, out_dir, tmp_path
):
    data_dir = export(user_accounts=[user("a"), user("b"), user("c", is_active=False)])
    deactivations = [("b", 9), ("b", 3), ("c", 4), ("unknown", 5)]
    requests = pa.Table.from_pylist(
        [{"id": uid(name), "ts": at(when)} for name, when in deactivations]
    )
    pq.write_table(requests, tmp_path / "requests.parquet")
    first_run_df, _ = (
        jobs.deactivate_users(
            spark, data_dir, out_dir, str(tmp_path / "requests.parquet")
        )
        for _ in "12"
    )
    assert values(first_run_df, "outcome", "requests", "is_active", by="email") == [
        ("NOT_FOUND", 1, None),
        ("KEPT", 0, True),
        ("DEACTIVATED", 2, False),
        ("ALREADY_INACTIVE", 1, False),
    ]
    users_df = Warehouse(spark, out_dir).bucketed("user_accounts", "email").read()
    assert values(users_df, "is_active", "updated_at", by="email") == [
        (True, at(-1000)),
        (False, at(9)),
        (False, at(4)),
    ]


def test_upsert_updates_only_oldest_account_for_duplicate_email(spark, export):
    duplicate_users = [
        user("ann"),
        user("older", email="ann@example.com", created_at=at(-2000)),
    ]
    users_df = jobs.upsert_users(
        spark,
        export(user_accounts=duplicate_users, access_log=with_seq_numbers(*login(5))),
    )
    assert values(users_df, "last_verified_at", "is_new", by="created_at") == [
        (at(5), False),
        (at(-1000), False),
    ]


def test_cross_account_audit_classifies_calls_by_resource_ownership(spark, export):
    cases = [
        (f"/api/orders/{uid('own')}/status", None, "order", "OWN"),
        (f"/api/orders/{uid('other')}", uid("guest"), "order", "IMPERSONATION"),
        (f"/api/billing/orders/{uid('other')}/finalize", uid("ann"), "bill", "FOREIGN"),
        (f"/api/billing/users/{uid('nobody')}", None, "user", "UNKNOWN_TARGET"),
        (
            f"/api/analytics/restaurants/{uid('diner')}/top-foods",
            None,
            "restaurant",
            "OWN",
        ),
    ]
    calls = [
        call(1, "Bearer token", path) | {"user_id": claimed_user_id}
        for path, claimed_user_id, *_ in cases
    ]
    excluded_calls = [
        call(1, "Bearer token", f"/api/orders/{uid('own')}/"),
        call(1, "Bearer unknown", cases[0][0]),
    ]
    data_dir = export(
        access_log=with_seq_numbers(*calls, *excluded_calls, *login(0)),
        user_accounts=[user("ann")],
        food_orders=[rows.order("own", user_id=uid("ann")), rows.order("other")],
        bills=[rows.bill("other")],
        restaurants=[rows.restaurant("diner", "ann")],
    )
    audit_df = gateway.cross_account_access_audit(spark, data_dir)
    assert values(audit_df, "resource", "verdict", by="seq") == [
        case[2:] for case in cases
    ]


def test_active_user_counts_use_rolling_7_and_30_day_windows(spark, export):
    def make_login_event(name: str, day: int, role: str = "user") -> rows.Row:
        data = {"user_id": uid(name), "email": f"{name}@example.com", "role": role}
        envelope = {
            "event_id": uid([name, day, role]),
            "event_type": LOGIN_SUCCESS.name,
        }
        return envelope | {"timestamp": at(day * 86_400).isoformat(), "data": data}

    logins = [
        make_login_event("ann", 0),
        make_login_event("ann", 0, "rest"),
        *[make_login_event("bo", day) for day in (6, 7, 29, 30)],
    ]
    counts_df = jobs.active_users(spark, export(event_log=rows.make_event_log(*logins)))
    assert values(
        counts_df,
        "user_role",
        "daily_users",
        "weekly_users",
        "monthly_users",
        by=["user_role", "day"],
    ) == [
        ("rest", 1, 1, 1),
        ("user", 1, 1, 1),
        ("user", 1, 2, 2),
        ("user", 1, 1, 2),
        ("user", 1, 1, 2),
        ("user", 1, 1, 1),
    ]
