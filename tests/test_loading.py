"""Warehouse load tests: input validation, watermarks, aborted loads and incremental marts."""

import shutil
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanbook.catalog import JOBS
from loanbook.periods import BOOK_DATE, FIRST_RUN, NEXT_BOOK_DATE, NEXT_RUN
from loanbook.plans.landing import land_delivery
from loanbook.plans.payment_loads import KeylessPayments, recover_skipped
from loanbook.plans.refresh import RunOptions, load_delivery, refresh
from loanbook.reports.published import REPORT_SORT_ORDER, publish
from loanbook.schemas import CUSTOMERS, ENTITIES, LOANS, PAYMENTS, SchemaMismatch
from loanbook.sources.buckets import BUCKETS_SETTING
from loanbook.sources.deliveries import Delivery, read_with_schema_check
from loanbook.sources.warehouse import RunConflict, Warehouse
from tests.support.rows import (
    create_arrow_table,
    collect_by_key,
    customer,
    make_inbox_line,
    make_installment,
    loan,
    make_payment,
    write_input_files,
)
from tests.support.sql import assert_same_rows, run_reference_query

DELIVERIES = {
    "raw_customers": [customer(), customer("C2")],
    "raw_loans": [loan(), loan("L2", customer_id="C2", origination_date="2025-01-01")],
    "raw_installments": [make_installment(installment_status="LATE")],
    "raw_payments": [
        make_payment(
            "ahead of its bill",
            installment_id="I2",
            payment_date="2025-02-01",
            loaded_at="2025-02-01",
        ),
        make_payment("to be reversed", payment_date="2025-02-02", payment_amount=60),
        make_payment("untouched", payment_date="2025-02-03", payment_amount=10),
        make_payment(None),
    ],
    "customer_updates": [
        customer(city="Southtown", created_at="2020-01-01"),
        customer("C2"),
    ],
    "installment_updates": [make_installment("I2")],
    "payment_inbox": [
        make_inbox_line(
            1,
            payment_id="to be reversed",
            payment_date="2025-02-04",
            payment_status="REVERSED",
        ),
        make_inbox_line(2, payment_amount="unreadable"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_input_files(tmp_path_factory.mktemp("deliveries"), **DELIVERIES)


@pytest.fixture(scope="module")
def opening_root(spark, folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("opening")
    load_delivery(Warehouse(spark, root), Delivery.opening(folder), FIRST_RUN)
    return root


@pytest.fixture
def opened(opening_root, warehouse) -> Warehouse:
    """Return an isolated warehouse preloaded with the initial delivery."""
    shutil.copytree(opening_root, warehouse.root)
    return warehouse


@pytest.mark.parametrize(
    "spoil",
    [
        lambda loans: [loans.drop_columns("term_months")],
        lambda loans: [loans.append_column("branch", pa.array(["north"]))],
        lambda loans: [loans.set_column(0, "loan_id", pa.array([1]))],
        lambda loans: [loans, loans.set_column(0, "loan_id", pa.array([1]))],
        lambda loans: [loans, loans.drop_columns("principal_amount")],
        lambda loans: [loans.append_column("branch", pa.array(["north"])), loans],
    ],
    ids=[
        "missing",
        "extra",
        "mistyped",
        "mixed",
        "missing from one of two",
        "extra in one of two",
    ],
)
def test_schema_mismatch_rejects_entire_delivery(warehouse, folder, tmp_path, spoil):
    (tmp_path / "loans").mkdir()
    for index, table in enumerate(spoil(create_arrow_table(LOANS.raw, [loan()]))):
        pq.write_table(table, tmp_path / "loans" / f"{index}.parquet")
    with pytest.raises(SchemaMismatch):
        land_delivery(
            warehouse,
            Delivery(Delivery.opening(folder).paths | {LOANS: str(tmp_path / "loans")}),
            FIRST_RUN,
        )
    assert not any(warehouse.raw(entity).exists() for entity in ENTITIES)


def test_schema_check_requires_all_columns_in_each_file_regardless_of_values(
    spark, tmp_path
):
    outlier = make_payment(
        "\U0010ffff",
        payment_amount=-999999999,
        payment_date="9876-05-04",
        payment_channel=None,
    )
    payments = create_arrow_table(PAYMENTS.raw, [make_payment(), outlier])
    pq.write_table(payments, tmp_path / "whole.parquet")
    pq.write_table(
        payments.select(payments.column_names[::-1]), tmp_path / "other.parquet"
    )
    assert read_with_schema_check(spark, str(tmp_path), PAYMENTS.raw).count() == 4
    for column in ("payment_id", "payment_date", "payment_amount", "loaded_at"):
        pq.write_table(payments.drop_columns(column), tmp_path / "other.parquet")
        with pytest.raises(SchemaMismatch, match=f": {column} missing from some"):
            read_with_schema_check(spark, str(tmp_path), PAYMENTS.raw)


@pytest.mark.parametrize(
    "run_ts",
    [FIRST_RUN, FIRST_RUN - timedelta(microseconds=1)],
    ids=["reused", "earlier"],
)
def test_rejects_reused_or_earlier_run_timestamp(opened, folder, run_ts):
    with pytest.raises(RunConflict):
        load_delivery(opened, Delivery.follow_up(folder), run_ts)


def test_published_views_reflect_merged_tables(spark, opened, folder):
    refresh(opened, Delivery.follow_up(folder), NEXT_RUN, NEXT_BOOK_DATE)
    top_loans = spark.sql(
        "SELECT loan_id, city, days_overdue, outstanding FROM top_delinquent_loans"
    )
    assert top_loans.collect() == [("L1", "Southtown", 258, 210)]
    assert collect_by_key(spark.table("daily_collections"), "total_collected") == {
        date(2025, 2, 3): 10
    }
    assert collect_by_key(spark.table("stage_loans"), "loaded_at") == {
        "L1": FIRST_RUN,
        "L2": FIRST_RUN,
    }


def test_restaging_keeps_latest_record_over_stale_update(opened, folder):
    load_delivery(
        opened, Delivery.follow_up(folder), NEXT_RUN, RunOptions(restage=True)
    )
    assert collect_by_key(opened.staged(CUSTOMERS).read(), "city", "loaded_at")[
        "C1"
    ] == ("Northtown", NEXT_RUN)


def test_payment_before_watermark_is_skipped_until_recovered(opened, folder):
    load_delivery(opened, Delivery.follow_up(folder), NEXT_RUN)
    raw = opened.raw_book()
    first, second = (
        recover_skipped(opened, raw.payments, raw.installments, NEXT_RUN)
        for _ in range(2)
    )
    assert (collect_by_key(first, "action"), collect_by_key(second, "action")) == (
        {"ahead of its bill": "insert"},
        {},
    )
    assert opened.staged(PAYMENTS).read().count() == 3


def test_strict_load_with_null_payment_id_writes_nothing_and_allows_later_loads(
    opened, tmp_path
):
    def run_strict_load(run_ts, *lines: dict) -> None:
        delivery = Delivery.follow_up(
            write_input_files(tmp_path / str(run_ts.day), payment_inbox=list(lines))
        )
        load_delivery(opened, delivery, run_ts, RunOptions(strict=True))

    with pytest.raises(KeylessPayments):
        run_strict_load(
            NEXT_RUN, make_inbox_line(1), make_inbox_line(2, payment_id=None)
        )
    assert opened.staged(PAYMENTS).version() == opened.raw(PAYMENTS).version() == 1
    run_strict_load(NEXT_RUN + timedelta(1), make_inbox_line(3))
    assert collect_by_key(opened.staged(PAYMENTS).read(), "loan_id").keys() == {
        "to be reversed",
        "untouched",
        "P3",
    }


def test_new_delivery_requires_new_run_timestamp(spark, warehouse, tmp_path):
    second_dir = write_input_files(
        tmp_path / "second", raw_loans=[loan()], loan_updates=[loan("L2")]
    )
    third_dir = write_input_files(
        tmp_path / "third", installment_updates=[make_installment("I2", loan_id="L2")]
    )
    JOBS["merge_installments"](spark, second_dir, warehouse.root)
    for job in ("merge_installments", "stage_installments", "merge_customers"):
        with pytest.raises(RunConflict):
            JOBS[job](spark, third_dir, warehouse.root)
    merged = JOBS["merge_installments"](
        spark, third_dir, warehouse.root, NEXT_RUN + timedelta(1)
    )
    assert collect_by_key(merged, "loan_id") == {"I2": "L2"}


def test_rejects_entity_already_loaded_by_later_run(opened, folder):
    land_delivery(opened, Delivery.follow_up(folder), NEXT_RUN, [CUSTOMERS])
    land_delivery(
        opened, Delivery.follow_up(folder), NEXT_RUN + timedelta(1), [PAYMENTS]
    )
    with pytest.raises(RunConflict, match="later run"):
        land_delivery(opened, Delivery.follow_up(folder), NEXT_RUN, [PAYMENTS])


def test_rejects_rerun_when_input_files_have_changed(spark, warehouse, tmp_path):
    JOBS["merge_customers"](spark, write_input_files(tmp_path / "drop"), warehouse.root)
    with pytest.raises(RunConflict, match="have changed"):
        JOBS["merge_customers"](
            spark,
            write_input_files(tmp_path / "drop", customer_updates=[customer()]),
            warehouse.root,
        )


def test_views_reflect_standalone_merge_and_recovery_jobs(spark, opened, folder):
    def run_job_and_query_view(job: str) -> tuple:
        JOBS[job](spark, folder, opened.root)
        return spark.sql("SELECT city, outstanding FROM top_delinquent_loans").first()

    publish(opened, BOOK_DATE)
    assert run_job_and_query_view("merge_customers") == ("Southtown", 40)
    assert run_job_and_query_view("merge_installments") == ("Southtown", 150)
    assert run_job_and_query_view("merge_payments") == ("Southtown", 210)
    assert run_job_and_query_view("recover_skipped_payments") == ("Southtown", 100)


@pytest.mark.parametrize("job", [*REPORT_SORT_ORDER, "ordered_reports"])
def test_reports_are_sorted(spark, folders, job):
    report = JOBS[job](spark, folders["awkward"]).toArrow()
    sort_keys = [
        (name, "ascending")
        for name in REPORT_SORT_ORDER.get(job, ("report_name", "line_number"))
    ]
    assert len(report) > 1 and report == report.sort_by(
        sort_keys, null_placement="at_start"
    )


def test_strict_backfill_writes_only_committed_batches(spark, warehouse, tmp_path):
    payments = [
        make_payment("P1"),
        *(
            make_payment(key, loaded_at="2025-04-01", payment_amount=1)
            for key in ("P1", "P2", None)
        ),
    ]
    folder = write_input_files(
        tmp_path / "delivery",
        raw_installments=[make_installment()],
        raw_payments=payments,
    )
    result = JOBS["payment_key_guard"](spark, folder, warehouse.root)
    assert collect_by_key(result, "committed") == {
        date(2025, 1, 1): True,
        date(2025, 4, 1): False,
    }
    assert collect_by_key(warehouse.staged(PAYMENTS).read(), "payment_amount") == {
        "P1": 110
    }


@pytest.mark.parametrize("job", ["cohort_status", "quality_report", "dropped_rows"])
def test_jobs_on_warehouse_match_reference_query_on_source_files(
    spark, opened, folder, job
):
    assert_same_rows(
        JOBS[job](spark, opened.root).toArrow(), run_reference_query(folder, job)
    )


def test_bucketing_does_not_change_results(spark, folders, configure):
    configure({BUCKETS_SETTING: 3})
    job = "incremental_collections_refresh"
    folder = folders["awkward"]
    assert_same_rows(
        JOBS[job](spark, folder).toArrow(), run_reference_query(folder, job)
    )
