"""Tests for incremental updates to the access log's streaming views. All emails, codes and tokens are fake."""

from __future__ import annotations

from platewise.sources.changes import ChangelogTable
from platewise.sources.warehouse import Warehouse
from platewise.streaming.access import LoginCounters, SessionTracker
from platewise.streaming.jobs import stream_session_activity
from tests.rows import append_rows, at, make_df, with_seq_numbers, values
from tests.test_access import call, login, make_access_request


def test_login_counters_read_only_nearby_requests_until_latest_success_is_retracted(
    spark, out_dir, watch
):
    consumer = LoginCounters(Warehouse(spark, out_dir))
    log = with_seq_numbers(
        *login(0),
        make_access_request("issue", 5999),
        make_access_request("verify", 6298),
        make_access_request("verify", 6000, code="222222"),
    )

    def process_batch(batch_id: int, batch: list) -> list:
        consumer.process(make_df(spark, "access_log", batch), batch_id)
        return values(
            consumer.counters.read(),
            "issued",
            "succeeded",
            "wrong",
            "without_code",
            "last_success_at",
        )

    assert process_batch(0, log[:3]) == [(2, 1, 0, 0, at(0))]
    requests_read = watch(consumer.code_requests)
    assert (
        process_batch(1, log[3:4])
        == process_batch(1, log[3:4])
        == [(2, 2, 0, 0, at(6298))]
    )
    assert requests_read == {3, 4}
    assert process_batch(2, log[3:]) == [(2, 1, 1, 1, at(0))]


def test_session_calls_are_counted_incrementally_until_late_logout_changes_end_time(
    spark, out_dir, watch
):
    consumer = SessionTracker(
        Warehouse(spark, out_dir), make_df(spark, "user_accounts", [])
    )
    log = with_seq_numbers(
        *login(0), call(10), call(20), call(7200), make_access_request("logout", 20)
    )

    def process_batch(batch_id: int, batch: list) -> list:
        consumer.process(make_df(spark, "access_log", batch), batch_id)
        return values(
            consumer.sessions.read(),
            "valid_to",
            "live_calls",
            "last_live_call_at",
            "calls_after_end",
        )

    assert process_batch(0, log[:3]) == [(at(7200), 1, at(10), 0)]
    calls_read = watch(consumer.calls)
    assert (
        process_batch(1, log[3:5])
        == process_batch(1, log[3:5])
        == [(at(7200), 2, at(20), 1)]
    )
    assert calls_read == set()
    assert process_batch(2, log[4:]) == [(at(20), 1, at(10), 2)]


def test_late_code_requests_create_and_retract_session_without_referencing_its_token(
    spark, export, out_dir, monkeypatch
):
    issue = make_access_request("issue", 99, session_id=None)
    attempt = make_access_request("verify", 100)
    failed_attempt = make_access_request(
        "verify", 99.5, code="222222", session_id="another"
    )
    log = with_seq_numbers(
        attempt,
        call(110),
        make_access_request("logout", 120),
        issue,
        call(130),
        failed_attempt,
    )
    data_dir = export()
    original_changes = ChangelogTable.changes

    def guarded_changes(table: ChangelogTable, batches):
        assert not batches or table.key != [
            "session_id"
        ], "Tokens must come from the state store."
        return original_changes(table, batches)

    def process_batch(batch: list) -> list:
        append_rows(data_dir, "access_log", batch)
        return values(
            stream_session_activity(spark, data_dir, out_dir),
            "valid_to",
            "live_calls",
            "calls_after_end",
        )

    monkeypatch.setattr(ChangelogTable, "changes", guarded_changes)
    assert process_batch(log[:3]) == []
    assert process_batch(log[3:4]) == [(at(120), 1, 0)]
    assert process_batch(log[4:5]) == [(at(120), 1, 1)]
    assert process_batch(log[5:]) == []
