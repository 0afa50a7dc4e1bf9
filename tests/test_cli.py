"""End-to-end CLI tests covering delivery loads, reports and exit codes."""

import pyarrow.parquet as pq
import pytest

from loanbook import cli
from loanbook.catalog import JOBS
from loanbook.schemas import PAYMENTS
from tests.support.rows import (
    create_arrow_table,
    customer,
    make_inbox_line,
    make_installment,
    loan,
    make_payment,
    write_input_files,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def folder(tmp_path) -> str:
    return write_input_files(
        tmp_path / "deliveries",
        raw_customers=[customer()],
        raw_loans=[loan(), loan("L2", origination_date="2024-12-01")],
        raw_installments=[make_installment(installment_status="LATE")],
        raw_payments=[make_payment(payment_amount=10)],
        payment_inbox=[
            make_inbox_line(2, loan_id="L9"),
            make_inbox_line(3, payment_id=None),
        ],
    )


def test_batch_and_streaming_loads_end_to_end(run, folder, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    feed_dir = tmp_path / "feed"
    assert (
        run(
            "refresh",
            warehouse_dir,
            folder,
            "--opening",
            "--gate",
            "--run-time",
            "2025-10-01",
        )
        == 0
    )
    assert (
        run("refresh", warehouse_dir, folder, "--strict", "--run-time", "2025-11-01")
        == 1
    )
    assert (
        run(
            "refresh",
            warehouse_dir,
            folder,
            "--incremental",
            "--run-time",
            "2025-11-01",
        )
        == 0
    )
    assert run("validate", warehouse_dir) == 1

    feed_dir.mkdir()
    pq.write_table(
        create_arrow_table(PAYMENTS.raw, [make_payment("P3")]),
        feed_dir / "load.parquet",
    )
    assert run("stream", warehouse_dir, "staged_payments", feed_dir) == 0
    assert run("recover", warehouse_dir, "--run-time", "2025-11-02") == 0
    assert run("compact", warehouse_dir) == 0
    expirable_paths = capsys.readouterr().out
    assert (
        "staging/payments/commit=00000001" in expirable_paths
        and "daily_collections/commit=00000001" in expirable_paths
    )
    assert "/raw/" not in expirable_paths

    assert (
        run(
            "sql",
            warehouse_dir,
            "SELECT payment_id FROM stage_payments",
            "--output",
            tmp_path / "ids",
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "ids")["payment_id"].to_pylist()) == [
        "P1",
        "P2",
        "P3",
    ]


def test_validate_fails_on_empty_warehouse(run, tmp_path):
    assert run("validate", tmp_path) == 1


def test_report_is_printed_in_sorted_order(run, folder, capsys):
    assert run("run", "cohort_status", folder, "--as-of", "2025-03-01") == 0
    stdout = capsys.readouterr().out
    assert stdout.index("2024-12") < stdout.index("2025-01") and "14.0" in stdout


def test_provisions_use_scale_from_csv(run, folder, tmp_path):
    scale_path = tmp_path / "scale.csv"
    output_dir = tmp_path / "provisions"
    scale_path.write_text(
        "name,from_days,principal_rate,interest_rate\nbad,10,0.5,1\nok,0,0,0\n"
    )
    options = ("--as-of", "2025-03-01", "--scale", scale_path, "--output", output_dir)
    assert run("run", "regulatory_provisions", folder, *options) == 0
    rows = pq.read_table(output_dir).to_pylist()
    assert {
        row["loan_id"]: (row["own_category"], row["provision"]) for row in rows
    } == {
        "L1": ("bad", 600),
        "L2": ("ok", 600),
    }


def test_gated_refresh_exits_with_1_unless_within_tolerance(run, tmp_path):
    loans = [loan(), loan("L2", term_months=361)]
    records = {
        "raw_customers": [customer()],
        "raw_installments": [make_installment()],
        "raw_payments": [make_payment()],
    }
    invalid_input_dir = write_input_files(
        tmp_path / "flawed", raw_loans=loans, **records
    )
    command = (
        "refresh",
        tmp_path / "warehouse",
        invalid_input_dir,
        "--opening",
        "--gate",
        "--run-time",
        "2025-10-01",
    )
    assert (run(*command), run(*command, "--tolerance", "0.5")) == (1, 0)


def test_unsupported_job_option_is_rejected(run, folder):
    assert run("run", "loan_suite", folder, "--as-of", "2025-03-01") == 2


def test_lists_all_jobs_with_descriptions(run, capsys):
    assert run("jobs") == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)
