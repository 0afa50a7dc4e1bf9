"""Tests for the write and shuffle volume of steps shared by large jobs. All IDs are synthetic."""

from collections.abc import Callable
from hashlib import shake_128
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from loanbook.book import Book
from loanbook.catalog import JOBS
from loanbook.operators.changes import get_change_candidates
from loanbook.operators.sieves import LARGE_TABLE_BYTES, LARGE_TABLE_SETTING
from loanbook.periods import BOOK_DATE
from loanbook.reports.portfolio import delinquency_movements
from loanbook.reports.published import MARTS, VIEWS
from loanbook.schemas import ENTITIES, INSTALLMENTS
from loanbook.sources import scratch
from loanbook.staging.layer import open_materialized
from tests.support.awkward import generate_edge_case_tables
from tests.support.costs import costs
from tests.support.rows import (
    customer,
    create_df,
    make_installment,
    loan,
    make_payment,
    write_input_files,
)
from tests.support.sql import assert_same_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write edge-case rows plus settled loans with installment and payment IDs long enough to show in shuffle metrics."""
    tables = generate_edge_case_tables(seed=1)
    for loan_id in (f"sound{i}" for i in range(200)):
        installment_id, payment_id = (
            shake_128(f"{loan_id}{size}".encode()).hexdigest(size)
            for size in (4_000, 16_000)
        )
        tables["raw_loans"].append(loan(loan_id))
        tables["raw_installments"].append(
            make_installment(installment_id, loan_id=loan_id, installment_status="PAID")
        )
        tables["raw_payments"].append(
            make_payment(payment_id, loan_id=loan_id, installment_id=installment_id)
        )
    return write_input_files(tmp_path_factory.mktemp("long_ids"), **tables)


@pytest.fixture(scope="module")
def book(spark, folder) -> Book:
    materialized = open_materialized(spark, folder)
    return Book({entity: materialized[entity] for entity in ENTITIES}.get)


@pytest.fixture
def share_shuffled(spark, configure) -> Callable[[Callable[[], DataFrame]], float]:
    """Measure a step's ratio of shuffle bytes, large-table path to default path. Both must return the same rows."""

    def measure_shuffle_ratio(step: Callable[[], DataFrame]) -> float:
        results, shuffle_bytes = [], []
        for threshold in (0, LARGE_TABLE_BYTES * 100):
            configure(
                {
                    LARGE_TABLE_SETTING: threshold,
                    "spark.sql.autoBroadcastJoinThreshold": -1,
                }
            )
            with costs(spark) as metrics:
                results.append(step().toArrow())
            shuffle_bytes.append(metrics["bytes_shuffled"])
        assert len(results[0])
        assert_same_rows(*results)
        return shuffle_bytes[0] / shuffle_bytes[1]

    return measure_shuffle_ratio


def get_scratch_files(df: DataFrame) -> list[pq.ParquetFile]:
    files = (pq.ParquetFile(Path(urlparse(file).path)) for file in df.inputFiles())
    return [file for file in files if file.metadata.num_rows]


def get_compression_codecs(files: list[pq.ParquetFile]) -> set[str]:
    return {file.metadata.row_group(0).column(0).compression for file in files}


def test_late_payment_examples_use_zstd(spark, folders, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "scratch_root", lambda _: tmp_path.as_uri())
    JOBS["late_payment_scores"](spark, folders["sample"])
    files = map(pq.ParquetFile, tmp_path.glob("loanbook-rows-*/*.parquet"))
    assert get_compression_codecs(
        [
            file
            for file in files
            if file.metadata.num_rows and "missed" not in file.schema.names
        ]
    ) == {"ZSTD"}


@pytest.mark.parametrize("view", VIEWS)
def test_views_do_not_shuffle_payments_of_settled_installments(
    book, share_shuffled, view
):
    assert share_shuffled(lambda: VIEWS[view](book, BOOK_DATE)) < 0.4


def test_change_detection_distinguishes_null_positions(spark):
    before_df, after_df = (
        create_df(spark, "a string, b string", [row])
        for row in [("x", None), (None, "x")]
    )
    assert get_change_candidates(before_df, after_df, ["a", "b"]).collect() == [
        (None, "x")
    ]


def test_recovery_does_not_shuffle_unchanged_payments(spark, folder, share_shuffled):
    assert (
        share_shuffled(lambda: JOBS["recover_skipped_payments"](spark, folder)) < 0.25
    )


@pytest.mark.parametrize("job", ["payment_waterfall", "loan_statement"])
def test_ledger_scratch_files_use_zstd_and_omit_entry_type(spark, folders, job):
    files = get_scratch_files(JOBS[job](spark, folders["sample"]))
    assert (
        get_compression_codecs(files) == {"ZSTD"}
        and "entry_type" not in files[0].schema.names
    )


def test_delinquency_movements_compute_balances_only_for_changed_loans(
    spark, tmp_path, share_shuffled
):
    installment_ids = {
        f"L{i}": shake_128(str(i).encode()).hexdigest(4_000) for i in range(200)
    }
    folder = write_input_files(
        tmp_path,
        raw_customers=[customer()],
        raw_loans=list(map(loan, installment_ids)),
        raw_installments=[
            make_installment(key, loan_id=loan_id, installment_status="LATE")
            for loan_id, key in installment_ids.items()
        ],
        raw_payments=[
            make_payment(loan_id, loan_id="L0", installment_id=key)
            for loan_id, key in installment_ids.items()
        ],
    )
    materialized = open_materialized(spark, folder)
    before = Book({entity: materialized[entity] for entity in ENTITIES}.get)
    after = before.with_table(
        INSTALLMENTS, before.installments.filter("loan_id != 'L7'")
    )
    assert (
        share_shuffled(
            lambda: delinquency_movements(before, BOOK_DATE, after, BOOK_DATE)
        )
        < 0.2
    )


def test_daily_disbursements_shuffle_loans_once(spark, tmp_path, configure):
    keys = [str(i) for i in range(500)]
    loans = [loan(key, customer_id=key) for key in keys]
    materialized = open_materialized(
        spark,
        write_input_files(
            tmp_path, raw_customers=list(map(customer, keys)), raw_loans=loans
        ),
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    mart_df = MARTS["daily_disbursements"](materialized)
    with costs(spark) as metrics:
        assert [row.loan_count for row in mart_df.collect()] == [len(keys)]
    assert metrics["rows_shuffled"] < 2.5 * len(keys)
