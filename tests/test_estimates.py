"""Check approximate, sampled and numerically solved job results against brute-force references."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from loanbook.audit.payments import audit_sample
from loanbook.catalog import JOBS
from loanbook.reports.accounting import realized_loan_yield
from loanbook.schemas import ENTITIES, TEXT
from loanbook.staging.layer import open_staged
from tests.support.graphs import find_connected_components, is_within_one_edit
from tests.support.rows import (
    collect_by_key,
    make_installment,
    loan,
    make_payment,
    collect_records,
    staged_book,
)
from tests.support.sql import run_reference_query


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


def group_records(records: list[dict], key) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


def load_dated_payments(folder: str) -> list[dict]:
    """Load applied payments with a non-null payment date, joined to their loans."""
    loans_by_id = {
        row["loan_id"]: row
        for row in run_reference_query(folder, "stage_loans").to_pylist()
    }
    applied_payments = run_reference_query(folder, "applied_payments").to_pylist()
    return [
        loans_by_id[row["loan_id"]] | row
        for row in applied_payments
        if row["payment_date"]
    ]


def month_of(payment: dict) -> str:
    return f"{payment['payment_date']:%Y-%m}"


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_payers_are_close_to_exact_counts(spark, folder):
    payments_by_month = group_records(load_dated_payments(folder), month_of)

    def count_payers(month: str, window_months: int):
        def to_month_index(year_month: str) -> int:
            return int(year_month[:4]) * 12 + int(year_month[5:])

        window_rows = [
            row
            for other, rows in payments_by_month.items()
            if 0 <= to_month_index(month) - to_month_index(other) < window_months
            for row in rows
        ]
        return approx_count(len({row["customer_id"] for row in window_rows} - {None}))

    estimates_df = JOBS["approx_active_payers"](spark, folder)
    assert collect_by_key(
        estimates_df, "payment_count", "payers", "payers_3m", "payers_to_date"
    ) == {
        month: (
            len(rows),
            count_payers(month, 1),
            count_payers(month, 3),
            count_payers(month, 9999),
        )
        for month, rows in payments_by_month.items()
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    payments_by_product = group_records(
        load_dated_payments(folder), lambda row: row["product_type"]
    )
    estimates = group_records(
        collect_records(JOBS["approx_payment_quantiles"](spark, folder)),
        lambda row: row["product_type"],
    )
    assert estimates.keys() == payments_by_product.keys()
    for product, payments in payments_by_product.items():
        assert sorted(row["percentile"] for row in estimates[product]) == [
            10,
            50,
            90,
            99,
        ]
        for estimate_column, source_column in (
            ("amount", "payment_amount"),
            ("delay_days", "delay"),
        ):
            values = sorted(row[source_column] for row in payments)
            tolerance = len(payments) / 1000 + 1
            for row in estimates[product]:
                min_rank = bisect_left(values, row[estimate_column]) + 1
                max_rank = bisect_right(values, row[estimate_column])
                assert min_rank <= max_rank and row["payment_count"] == len(values)
                assert (
                    min_rank - tolerance
                    <= len(values) * row["percentile"] / 100
                    <= max_rank + tolerance
                )


def test_column_profile_is_exact_except_for_distinct_count(spark, folder):
    expected = {}
    for entity in ENTITIES:
        table = pq.read_table(f"{folder}/raw_{entity.name}.parquet")
        for field in entity.raw:
            values, string_stats = table[field.name].drop_null().to_pylist(), (
                None,
                None,
                None,
            )
            if field.dataType == TEXT:
                blank_count = sum(not value.strip() for value in values)
                padded_count = sum(value.strip() not in ("", value) for value in values)
                string_stats = (
                    blank_count,
                    padded_count,
                    max(map(len, values), default=0),
                )
            counts = (
                len(table),
                len(table) - len(values),
                *string_stats,
                approx_count(len(set(values))),
            )
            expected[f"raw_{entity.name}", field.name] = counts
    assert {
        row[:2]: row[2:]
        for row in JOBS["approx_column_profile"](spark, folder).collect()
    } == expected


def test_yield_discounts_cash_flows_to_principal(spark, folder):
    cash_flows_by_loan = group_records(
        [
            r
            for r in load_dated_payments(folder)
            if r["payment_date"] > r["origination_date"]
        ],
        lambda r: r["loan_id"],
    )
    closed_loans = [
        r
        for r in run_reference_query(folder, "stage_loans").to_pylist()
        if r["is_valid"] and r["loan_status"] == "CLOSED"
    ]
    yields = collect_by_key(
        JOBS["realized_loan_yield"](spark, folder),
        "payment_count",
        "cash_received",
        "yield_factor",
    )
    assert len(yields) == len(closed_loans)

    def present_value(factor: float, cash_flows: list[dict]) -> float:
        year_fractions = [
            (flow["payment_date"] - flow["origination_date"]).days / 365
            for flow in cash_flows
        ]
        return sum(
            float(flow["payment_amount"]) / factor**years
            for flow, years in zip(cash_flows, year_fractions)
        )

    for closed_loan in closed_loans:
        cash_flows, principal = cash_flows_by_loan[closed_loan["loan_id"]], float(
            closed_loan["principal_amount"]
        )
        payment_count, cash_received, factor = yields[closed_loan["loan_id"]]
        assert (payment_count, cash_received) == (
            len(cash_flows),
            sum(flow["payment_amount"] for flow in cash_flows),
        )
        if (
            present_value(100, cash_flows)
            <= principal
            <= present_value(0.01, cash_flows)
        ):
            assert (
                present_value(factor * (1 + 1e-6), cash_flows)
                <= principal
                <= present_value(factor * (1 - 1e-6), cash_flows)
            )
        else:
            assert factor is None


def test_yield_factor_boundary_values(spark):
    expected_factors = {
        "0.99": None,
        "1": 0.01,
        "100": 1.0,
        "125": 1.25,
        "10000": 100.0,
        "10000.01": None,
    }
    book = staged_book(
        spark,
        loans=[
            loan(amount, principal_amount=100, loan_status="CLOSED")
            for amount in expected_factors
        ],
        installments=[
            make_installment(amount, loan_id=amount) for amount in expected_factors
        ],
        payments=[
            make_payment(
                amount,
                installment_id=amount,
                payment_amount=amount,
                payment_date="2026-01-15",
            )
            for amount in expected_factors
        ],
    )
    assert collect_by_key(realized_loan_yield(book), "yield_factor") == pytest.approx(
        expected_factors
    )


def test_duplicate_customer_groups_match_pairwise_comparison(spark, folder):
    customers = [
        (row["customer_id"], row["city"], name)
        for row in run_reference_query(folder, "stage_customers").to_pylist()
        if row["city"]
        and len(name := " ".join((row["full_name"] or "").lower().split())) >= 8
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(customers, 2)
        if a[1] == b[1] and is_within_one_edit(a[2], b[2])
    ]
    assert collect_by_key(
        JOBS["duplicate_customer_groups"](spark, folder), "group_id", "group_size"
    ) == find_connected_components(edges)


def test_audit_sample_is_representative_of_each_month(spark, folder):
    effective_payments = run_reference_query(folder, "effective_payments").to_pylist()
    strata = group_records(
        [row for row in effective_payments if row["payment_date"]], month_of
    )
    sample = group_records(
        collect_records(JOBS["audit_sample"](spark, folder)),
        lambda row: row["payment_month"],
    )
    assert sample.keys() == strata.keys()
    for month, population in strata.items():
        sampled_ids = {row["payment_id"] for row in sample[month]}
        sampled_rows = [row for row in population if row["payment_id"] in sampled_ids]
        assert len(sampled_rows) == len(sample[month]) == min(len(population), 100)
        assert sum(row["weight"] for row in sample[month]) == pytest.approx(
            len(population)
        )
        for column in ("payment_amount", "payment_date"):
            all_values, sampled_values = (
                sorted(row[column] for row in rows)
                for rows in (population, sampled_rows)
            )
            cdf_diffs = (
                bisect_right(all_values, value) / len(all_values)
                - bisect_right(sampled_values, value) / len(sampled_values)
                for value in all_values
            )
            assert max(map(abs, cdf_diffs)) <= 0.3


def test_audit_sample_depends_on_seed_but_not_row_order(spark, folders):
    payments_df = open_staged(spark, folders["awkward"]).payments
    baseline, repartitioned, reseeded = (
        collect_by_key(audit_sample(df, per_month=3, seed=seed), "weight")
        for df, seed in (
            (payments_df, 0),
            (payments_df.repartition(7), 0),
            (payments_df, 1),
        )
    )
    assert baseline == repartitioned != reseeded
