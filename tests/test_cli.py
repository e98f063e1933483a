"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from platewise import cli
from platewise.jobs import get_folder_jobs
from tests.rows import at, make_event_log, placed, values


def parse(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_help_lists_all_jobs():
    help_words = cli.build_parser().format_help().split()
    assert set(get_folder_jobs()) <= set(help_words)


def test_options_are_parsed_as_parameter_types():
    assert parse("inactivity_sweep in --as-of 2025-02-01T00:00 --hours 0.5")[
        "as_of"
    ] == at(0)
    assert parse("revenue_by_restaurant in --end-date 2025-03-01")["end_date"] == date(
        2025, 3, 1
    )
    assert parse("place_orders in --max-quantity 100")["max_quantity"] == 100


def test_streaming_job_applies_options_and_writes_result(spark, export, tmp_path):
    data_dir = export(event_log=make_event_log(placed("a", ("soup", 1, "10.00"))))
    options = f"--tax-rate 0.2 --files-per-batch 1 --out-dir {tmp_path}/out --result {tmp_path}/result"
    cli.run_job(spark, **parse(f"stream_bills {data_dir} {options}"))
    assert values(spark.read.parquet(f"{tmp_path}/result"), "total_amount") == [
        Decimal("12.00")
    ]


def test_prints_rows_when_result_dir_is_omitted(spark, export, capsys):
    data_dir = export(event_log=make_event_log(placed("a", ("soup", 1, "10.00"))))
    cli.run_job(spark, **parse(f"top_foods {data_dir}"))
    assert "soup" in capsys.readouterr().out
