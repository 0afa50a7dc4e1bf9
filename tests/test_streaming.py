"""Streams produce the same tables regardless of arrival order, interruptions, restarts and replays."""

import os
import shutil
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanbook.catalog import JOBS
from loanbook.plans.payment_loads import KEYLESS_PAYMENTS
from loanbook.schemas import PAYMENTS
from loanbook.session import map_concurrently
from loanbook.sources.buckets import BUCKETS_SETTING
from loanbook.staging.layer import open_raw, open_materialized, stage_book
from loanbook.streaming.alerts import PendingTimeoutStream, ReversalAlertStream
from loanbook.streaming.balances import LoanBalanceStream
from loanbook.streaming.feed import Feed, create_replay_source
from loanbook.streaming.jobs import STREAMS
from loanbook.streaming.lookups import BROADCAST_THRESHOLD_KEY
from loanbook.streaming.payments import StagedPaymentStream
from tests.support.rows import (
    create_arrow_table,
    collect_by_key,
    create_df,
    make_installment,
    loan,
    make_payment,
    raw_book,
    utc,
)
from tests.support.sql import assert_same_rows, run_reference_query
from tests.support.stops import stop_at

# Maps each stream to its reference query and the last table it writes in a micro-batch.
RESULTS = {
    "staged_payments": ("incremental_payments", "staging/payments"),
    "daily_collections": ("stream_daily_collections", "analytics/"),
    "loan_balances": ("stream_loan_balances", "analytics/"),
    "load_quality": ("stream_load_quality", "analytics/"),
    "reversal_alerts": ("stream_reversal_alerts", "analytics/"),
    "pending_timeouts": ("stream_pending_timeouts", "analytics/"),
}


@pytest.fixture(scope="module")
def books(spark, folders):
    return open_raw(spark, folders["awkward"]), open_materialized(
        spark, folders["awkward"]
    )


@pytest.fixture
def batch(spark):
    return lambda *payments: create_df(spark, PAYMENTS.raw, payments)


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes a payments file to the source directory and returns the file source."""
    (source_dir := tmp_path / "feed").mkdir()
    file_counter = count()

    def write_payments_file(*payments: dict) -> Feed:
        pq.write_table(
            create_arrow_table(PAYMENTS.raw, payments),
            source_dir / f"{next(file_counter)}.parquet",
        )
        return Feed(str(source_dir))

    return write_payments_file


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_loads_replay_and_interruption(
    warehouse, folders, books, tmp_path, configure, name
):
    configure({BROADCAST_THRESHOLD_KEY: 0})
    query_name, last_written_table = RESULTS[name]
    payments = pq.read_table(f"{folders['awkward']}/raw_payments.parquet").sort_by(
        [("loaded_at", "descending")]
    )
    source_dir = tmp_path / "feed"
    midpoint = len(payments) // 2
    source_dir.mkdir()

    def restart_stream() -> pa.Table:
        return (
            STREAMS[name](warehouse, *books).catch_up(Feed(str(source_dir))).toArrow()
        )

    pq.write_table(payments[:midpoint], source_dir / "newer.parquet")
    restart_stream()
    # Deleting the batch's commit log entry from the checkpoint makes Spark replay that batch.
    for commit_file in Path(warehouse.stream_path(name, "progress"), "commits").glob(
        "*0*"
    ):
        commit_file.unlink()
    restart_stream()
    pq.write_table(payments[midpoint:], source_dir / "older.parquet")
    with stop_at(last_written_table):
        restart_stream()
    assert_same_rows(
        restart_stream(), run_reference_query(folders["awkward"], query_name)
    )


def test_single_file_is_fully_replayed_in_multiple_batches(spark, warehouse, folders):
    path = f"{folders['awkward']}/raw_payments.parquet"
    source = create_replay_source(warehouse, path)
    replayed_df = spark.read.parquet(source.path)
    assert 2 * source.batch_bytes < sum(
        part_file.stat().st_size for part_file in Path(source.path).glob("*.parquet")
    )
    assert_same_rows(replayed_df.toArrow(), pq.read_table(path))


def test_every_stream_job_resumes_as_source_grows_from_one_file_to_four(
    spark, folders, tmp_path
):
    payments = pq.read_table(f"{folders['awkward']}/raw_payments.parquet")
    input_dir = shutil.copytree(
        folders["awkward"],
        tmp_path / "the book",
        ignore=shutil.ignore_patterns("raw_payments.*"),
    )
    reference_dir = shutil.copytree(input_dir, tmp_path / "so far")
    (source_dir := input_dir / "raw_payments.parquet").mkdir()
    rows_per_file = len(payments) // 4 + 1

    def assert_matches_reference(job_name: str) -> None:
        result_df = JOBS[job_name](
            spark.newSession(), str(input_dir), str(tmp_path / job_name)
        )
        assert_same_rows(
            result_df.toArrow(), run_reference_query(str(reference_dir), job_name)
        )

    for file_indices in ([0], [1], [2, 3]):
        for index in file_indices:
            pq.write_table(
                payments.slice(index * rows_per_file, rows_per_file),
                source_dir / f"{index}.parquet",
            )
            # Backdate each file's modification time to about a month before the previous file's.
            os.utime(source_dir / f"{index}.parquet", (0, 1.7e9 - index * 3e6))
        pq.write_table(
            pq.read_table(source_dir), reference_dir / "raw_payments.parquet"
        )
        map_concurrently(
            spark,
            assert_matches_reference,
            [job_name for job_name, _ in RESULTS.values()],
        )


def test_tiebreaker_applies_across_batches(spark, warehouse, batch):
    stream = StagedPaymentStream(warehouse, raw_book(spark).installments)
    stream.apply(
        batch(
            make_payment("P1", payment_amount=20),
            make_payment("P2", payment_amount=20),
            make_payment(None),
        ),
        0,
    )
    stream.apply(
        batch(
            make_payment("P1", payment_amount=10),
            make_payment("P2", payment_amount=30),
            make_payment("P3"),
        ),
        1,
    )
    assert collect_by_key(stream.result(), "payment_amount") == {
        "P1": 10,
        "P2": 20,
        "P3": 110,
    }
    assert warehouse.quarantine(KEYLESS_PAYMENTS).read().count() == 1


@pytest.mark.parametrize("buckets", [0, 2])
def test_balances_reflect_reassigned_payment_and_updated_installments(
    spark, warehouse, batch, configure, buckets
):
    configure({BUCKETS_SETTING: buckets, BROADCAST_THRESHOLD_KEY: 0})

    def create_stream(principal_due: int) -> LoanBalanceStream:
        installments = [
            make_installment(principal_due=principal_due),
            make_installment("I2", loan_id="L2"),
        ]
        raw = raw_book(spark, loans=[loan(), loan("L2")], installments=installments)
        return LoanBalanceStream(
            warehouse, raw.installments, stage_book(raw).installments
        )

    stream = create_stream(principal_due=100)
    stream.apply(batch(make_payment()), 0)
    stream.apply(batch(make_payment(installment_id="I2", loaded_at="2025-03-01")), 1)
    assert collect_by_key(stream.result(), "paid", "outstanding") == {
        "L1": (0, 110),
        "L2": (110, 0),
    }
    assert collect_by_key(create_stream(principal_due=200).result(), "outstanding") == {
        "L1": 210,
        "L2": 0,
    }


@pytest.mark.parametrize("buckets", [0, 2])
def test_late_arriving_confirmations_trigger_then_update_reversal_alert(
    warehouse, drop, configure, buckets
):
    configure({BUCKETS_SETTING: buckets})
    stream = ReversalAlertStream(warehouse)
    steps = [
        (
            [
                make_payment(payment_status="REVERSED", loaded_at=day)
                for day in ("2025-03-02", "2025-03-09")
            ],
            {},
        ),
        ([make_payment(loaded_at="2025-03-02")], {"P1": (utc("2025-03-09"), 168)}),
        (
            [make_payment(loaded_at="2025-03-01 00:00:01")],
            {"P1": (utc("2025-03-02"), 23)},
        ),
    ]
    for payments, expected_alerts in steps:
        assert (
            collect_by_key(
                stream.catch_up(drop(*payments)), "reversed_at", "hours_to_reversal"
            )
            == expected_alerts
        )


def test_pending_payment_times_out_without_updates_until_late_record_clears_alert(
    warehouse, drop
):
    steps = [
        (make_payment(payment_status="PENDING", loaded_at="2025-03-01"), {}),
        (make_payment("other", loaded_at="2025-03-04"), {}),
        (
            make_payment(
                "other", loaded_at="2025-03-04 00:00:00.000001", payment_status=None
            ),
            {"P1": "PENDING"},
        ),
        (
            make_payment(payment_status="REVERSED", loaded_at="2025-03-05"),
            {"P1": "REVERSED"},
        ),
        (make_payment(loaded_at="2025-03-04"), {}),
    ]
    for payment, expected_alerts in steps:
        assert (
            collect_by_key(
                PendingTimeoutStream(warehouse).catch_up(drop(payment)), "outcome"
            )
            == expected_alerts
        )
