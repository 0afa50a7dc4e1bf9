"""Job tests on small inputs, mostly boundary cases, with expected results calculated by hand from the business rules.

Unless a test overrides it, the loan book has one customer with a loan of 1,200 originated on 2025-01-15, whose first
installment (100 principal + 10 interest) was due and paid on 2025-02-15. The reporting date is 2025-09-30.
"""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from loanbook.catalog import JOBS
from loanbook.periods import BOOK_DATE
from tests.support.rows import (
    customer,
    make_installment,
    loan,
    make_payment,
    collect_records,
    write_input_files,
)

# Two loans originated in July, each with a single installment due on August 15. One is paid on September 10.
SUMMER_LOANS = {
    "loans": [
        loan(loan_id, origination_date="2025-07-15", term_months=1)
        for loan_id in ("L1", "L2")
    ],
    "installments": [
        make_installment(f"I{n}", loan_id=f"L{n}", due_date="2025-08-15")
        for n in (1, 2)
    ],
    "payments": [make_payment(payment_date="2025-09-10")],
}
# C1 owes 100 on a delinquent loan and 200 on a current one, C2 owes 300, and C3 (null city) owes nothing.
THREE_BORROWERS = {
    "customers": [customer(), customer("C2"), customer("C3", city=None)],
    "loans": [
        loan(),
        loan("L2"),
        loan("L3", customer_id="C2"),
        loan("L4", customer_id="C3"),
    ],
    "installments": [
        make_installment(
            principal_due=90, installment_status="LATE", due_date="2025-09-20"
        ),
        make_installment("I2", loan_id="L2", principal_due=190),
        make_installment("I3", loan_id="L3", principal_due=290),
    ],
    "payments": [],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, **overrides: list) -> DataFrame:
        defaults = {
            "customers": [customer()],
            "loans": [loan()],
            "installments": [make_installment()],
            "payments": [make_payment()],
        }
        input_tables = {
            f"raw_{table}" if table in defaults else table: rows
            for table, rows in (defaults | overrides).items()
        }
        return JOBS[job_name](spark, write_input_files(tmp_path, **input_tables))

    return run_job


def format_rows(df: DataFrame) -> list[str]:
    """Return the rows as sorted pipe-delimited strings, with "-" for null and at most four decimal places."""

    def format_value(value: object) -> str:
        if isinstance(value, Decimal | float):
            return f"{value:.4f}".rstrip("0").rstrip(".")
        return "-" if value is None else str(value).removesuffix(" 00:00:00+00:00")

    return sorted(
        "|".join(map(format_value, record.values())) for record in collect_records(df)
    )


def test_raw_totals_preserve_duplicates_whitespace_and_null_ids(run):
    customers = [customer(), customer(), customer(None, monthly_income=None)]
    result_df = run(
        "load_raw_layer",
        customers=customers,
        loans=[],
        customer_updates=[customer("C1 ", monthly_income=5)],
    )
    assert format_rows(result_df) == [
        "customers|4|1|2|2005",
        "installments|1|0|1|100",
        "loans|0|0|0|0",
        "payments|1|0|1|110",
    ]


def test_change_log_ignores_formatting_differences_unless_validity_changes(run):
    updates = [
        customer(city=" NORTHTOWN "),
        customer("C2", segment=" Premium"),
        customer("C3", monthly_income=None, city="Elsewhere"),
    ]
    existing = [customer(f"C{n}") for n in range(1, 5)]
    assert format_rows(
        run(
            "merge_change_log",
            customers=existing,
            customer_updates=updates,
            loan_updates=[loan("L2")],
        )
    ) == [
        "customers|C1|unchanged|",
        "customers|C2|changed|is_valid",
        "customers|C3|changed|city,monthly_income,is_valid",
        "loans|L2|inserted|",
    ]


def test_classifies_all_four_delinquency_movements(run):
    initial_statuses = {
        "enters": "DUE",
        "closes": "LATE",
        "is cured": "LATE",
        "is spoiled": "LATE",
        "stays": "LATE",
    }
    updated_statuses = {"enters": "LATE", "is cured": "PAID"}
    result_df = run(
        "delinquency_movements",
        loans=list(map(loan, initial_statuses)),
        installments=[
            make_installment(key, loan_id=key, installment_status=status)
            for key, status in initial_statuses.items()
        ],
        loan_updates=[
            loan("closes", loan_status="CLOSED"),
            loan("is spoiled", annual_rate=24),
        ],
        installment_updates=[
            make_installment(key, loan_id=key, installment_status=status)
            for key, status in updated_statuses.items()
        ],
    )
    assert format_rows(
        result_df.select("loan_id", "movement", "days_overdue_before", "days_overdue")
    ) == [
        "closes|closed|227|258",
        "enters|entered|-|258",
        "is cured|cured|227|0",
        "is spoiled|excluded|227|258",
    ]


def test_top_delinquent_returns_ten_per_city_with_latest_payment_as_of_reporting_date(
    run,
):
    loan_ids = [f"L{n:02}" for n in range(12)]
    result_df = run(
        "top_delinquent_by_city",
        customers=[customer(), customer("C2", city=None)],
        loans=[
            loan(loan_id, customer_id="C2" if loan_id == "L00" else "C1")
            for loan_id in loan_ids
        ],
        installments=[
            make_installment(loan_id, loan_id=loan_id, installment_status="LATE")
            for loan_id in loan_ids
        ],
        payments=[
            make_payment("P1", installment_id="L00", payment_amount=7),
            make_payment("P2", installment_id="L00", payment_amount=2),
            make_payment(
                "P3", installment_id="L00", payment_amount=1, payment_date="2025-10-01"
            ),
            make_payment("P4", installment_id="L01", payment_amount=1),
        ],
    )
    assert format_rows(
        result_df.filter("ranking = 1 OR ranking >= 10").drop(
            "customer_id", "customer_name"
        )
    ) == [
        "-|1|L00|227|100|2025-02-15|2",
        "Northtown|10|L11|227|110|-|-",
        "Northtown|1|L02|227|110|-|-",
    ]


def test_cube_distinguishes_null_city_from_subtotal(run):
    loans = [
        loan(principal_amount=1000, annual_rate="0.1", term_months=10),
        loan(
            "L2",
            customer_id="C2",
            principal_amount=3000,
            annual_rate="0.2",
            term_months=20,
        ),
    ]
    result_df = run(
        "disbursement_cube",
        customers=[customer(city=None), customer("C2")],
        loans=loans,
    )
    assert result_df.count() == 8 + 8 * 2
    assert format_rows(result_df.filter("grouped_by IN ('', 'city')")) == [
        "city|-|-|-|-|1|1|1000|0.1|10",
        "city|-|Northtown|-|-|1|1|3000|0.2|20",
        "|-|-|-|-|2|2|4000|0.175|17.5",
    ]


def test_channel_collections_count_all_payments_but_sum_only_effective_ones(run):
    statuses = ["CONFIRMED", "REVERSED", "PENDING", None]
    payments = [
        make_payment(f"P{n}", payment_amount=30, payment_status=status)
        for n, status in enumerate(statuses)
    ]
    payments.append(make_payment("P4", payment_amount=10, payment_channel="web"))
    payments.append(
        make_payment(
            "P5", payment_date=None, payment_channel=None, payment_status="PENDING"
        )
    )
    assert format_rows(run("collections_by_channel", payments=payments)) == [
        "-|-|1|0|1|0|0|-",
        "2025-02|WEB|4|1|1|30|0.25|0.75",
        "2025-02|web|1|0|0|10|0|0.25",
    ]


def test_segment_collections_join_via_installment_and_weight_delay_by_amount(run):
    result_df = run(
        "collections_by_segment",
        loans=[loan(), loan("L2", customer_id="unknown")],
        installments=[make_installment(), make_installment("I2", loan_id="L2")],
        payments=[
            make_payment(payment_amount=5),
            make_payment("P2", payment_amount=30, payment_date="2025-02-16"),
            make_payment("P3", payment_amount=10, payment_date="2025-02-20"),
            make_payment("P4", installment_id="I2"),
        ],
    )
    assert format_rows(result_df) == [
        "2025-02|-|Cash|1|1|110|0|-",
        "2025-02|Premium|Cash|3|1|45|40|2",
    ]


def test_collection_efficiency_includes_day_30_excludes_day_31_and_caps_at_amount_due(
    run,
):
    amounts_by_date = {"2025-02-15": 10, "2025-03-17": 20, "2025-03-18": 500, None: 1}
    payments = [
        make_payment(f"P{amount}", payment_date=day, payment_amount=amount)
        for day, amount in amounts_by_date.items()
    ]
    installments = [
        make_installment(),
        make_installment("I2"),
        make_installment("I3", due_date="2025-10-01"),
    ]
    assert format_rows(
        run("collection_efficiency", installments=installments, payments=payments)
    ) == ["2025-02|2|220|10|30|110|0.5"]


def test_cash_flow_fills_date_gaps_and_uses_7_and_30_day_rolling_windows(run):
    amounts_by_date = {"2025-02-15": 10, "2025-02-21": 30, "2025-03-17": 20}
    payments = [
        make_payment(f"P{amount}", payment_date=day, payment_amount=amount)
        for day, amount in amounts_by_date.items()
    ]
    rows = format_rows(run("daily_cash_flow", payments=payments))
    assert [rows[day_offset] for day_offset in (0, 37, 38, 60, 61)] == [
        "2025-01-15|1200|0|-1200|-1200|0|0|-",
        "2025-02-21|0|30|30|-1160|40|40|0.75",
        "2025-02-22|0|0|0|-1160|30|40|0.75",
        "2025-03-16|0|0|0|-1160|0|40|0.75",
        "2025-03-17|0|20|20|-1140|20|50|1",
    ]
    assert len(rows) == 62


def test_ageing_bucket_bounds_are_inclusive(run):
    days_overdue = (0, 1, 30, 31, 60, 61, 90, 91)
    installments = [
        make_installment(
            f"I{days}", loan_id=f"L{days}", due_date=BOOK_DATE - timedelta(days)
        )
        for days in days_overdue
    ]
    installments.append(
        make_installment(
            "not yet due", loan_id="L91", due_date="2025-10-15", principal_due=210
        )
    )
    assert format_rows(
        run(
            "ageing_buckets",
            loans=[loan(f"L{days}") for days in days_overdue],
            installments=installments,
            payments=[],
        )
    ) == [
        "Cash|1_30|2|2|220|220|0.2",
        "Cash|31_60|2|2|220|220|0.2",
        "Cash|61_90|2|2|220|220|0.2",
        "Cash|current|1|1|110|0|0.1",
        "Cash|over_90|1|2|330|110|0.3",
    ]


def test_schedule_reconciliation_tolerates_amount_difference_up_to_one(run):
    def make_scheduled(installment_id: str, number: int, **overrides) -> dict:
        defaults = {
            "installment_number": number,
            "due_date": f"2025-0{number + 3}-15",
            "interest_due": 13 - number,
        }
        return make_installment(installment_id, **defaults | overrides)

    installments = [
        make_scheduled("a", 1, principal_due=101),
        make_scheduled("b", 2, principal_due="101.01"),
        make_scheduled("c", 3, interest_due=None),
    ]
    installments += [
        make_scheduled("d", 4, due_date="2025-07-16", principal_due=5),
        make_scheduled("e", 5),
        make_scheduled("f", 5),
    ]
    assert format_rows(
        run(
            "schedule_reconciliation",
            loans=[loan(origination_date="2025-03-15")],
            installments=installments,
        )
    ) == [
        "L1|2|amount_differs|1|111|112.01",
        "L1|3|amount_differs|1|110|-",
        "L1|4|date_differs|1|109|14",
        "L1|5|repeated|2|108|216",
        "L1|6|missing|0|107|-",
    ]


def test_expected_collections_start_after_reporting_date_for_active_loans_only(run):
    terms = {
        "origination_date": "2025-08-30",
        "principal_amount": 1000,
        "term_months": 3,
    }
    result_df = run(
        "expected_collections",
        loans=[loan(**terms), loan("L2", loan_status="DEFAULT", **terms)],
        installments=[
            make_installment(due_date="2025-09-30", installment_status="LATE")
        ],
    )
    assert format_rows(result_df) == [
        "2025-10|Cash|DELINQUENT|1|333.33|6.67|333.34",
        "2025-11|Cash|DELINQUENT|1|333.34|3.33|0",
    ]


def test_payments_are_allocated_to_interest_first_and_never_across_installments(run):
    installments = [
        make_installment(),
        make_installment("I2"),
        make_installment("I3", installment_status="PAID"),
    ]
    payments = [
        make_payment(payment_amount=4),
        make_payment("P2", installment_id="I2", payment_amount=115),
    ]
    assert format_rows(
        run("principal_interest_split", installments=installments, payments=payments)
    ) == ["L1|14|100|5|6|100"]


def test_roll_rates_compare_consecutive_month_ends(run):
    assert format_rows(run("roll_rates", **SUMMER_LOANS)) == [
        "2025-08-31|current|1_30|2|2400|1",
        "2025-09-30|1_30|31_60|1|1200|0.5",
        "2025-09-30|1_30|repaid|1|1200|0.5",
    ]


def test_projection_applies_historical_transitions_to_new_loans_and_keeps_absorbing_states(
    run,
):
    loans = [*SUMMER_LOANS["loans"], loan("L3", origination_date="2025-09-01")]
    result_df = run("delinquency_projection", **SUMMER_LOANS | {"loans": loans})
    assert format_rows(
        result_df.filter("expected_loans > 0 AND months_ahead IN (0, 1, 24)")
    ) == [
        *("0|31_60|1", "0|current|1", "0|repaid|1"),
        *("1|1_30|1", "1|31_60|1", "1|repaid|1"),
        *("24|31_60|1.5", "24|repaid|1.5"),
    ]


def test_vintage_curves_count_loans_ever_over_30_days_overdue_even_after_cure(run):
    installments = [
        make_installment(due_date="2025-07-31"),
        make_installment("I2", loan_id="L2", due_date="2025-08-31"),
    ]
    assert format_rows(
        run("vintage_curves", **SUMMER_LOANS | {"installments": installments})
    ) == [
        "2025-07|0|2|0|0|0",
        "2025-07|1|2|1|1200|0.5",
        "2025-07|2|2|1|1200|0.5",
    ]


def test_recovery_includes_payments_from_origination_through_reporting_date(run):
    amounts_by_date = {
        "2025-07-14": 1,
        "2025-07-15": 24,
        "2025-09-30": 216,
        "2025-10-01": 2,
    }
    payments = [
        make_payment(f"P{amount}", payment_date=day, payment_amount=amount)
        for day, amount in amounts_by_date.items()
    ]
    assert format_rows(
        run("cohort_recovery_curves", **SUMMER_LOANS | {"payments": payments})
    ) == [
        "2025-07|0|2400|24|24|0.01",
        "2025-07|1|2400|0|24|0.01",
        "2025-07|2|2400|216|240|0.1",
    ]


def test_exposure_ranking_breaks_ties_by_customer_id(run):
    assert format_rows(run("customer_exposure", **THREE_BORROWERS)) == [
        "C1|2|1|2400|300|10|1|0.5",
        "C2|1|0|1200|300|0|2|1",
        "C3|1|0|1200|0|0|3|1",
    ]


def test_concentration_index_uses_customer_shares_not_loan_shares(run):
    assert format_rows(run("regional_concentration", **THREE_BORROWERS)) == [
        "-|1|1|0|0|0|-",
        "Northtown|2|3|600|100|1|0.5",
    ]


def test_unexpected_values_are_checked_after_staging(run):
    result_df = run(
        "unexpected_values",
        customers=[
            customer(segment=" SME "),
            customer("C9", segment="sme"),
            customer("C10", segment="sme"),
        ],
        loans=[
            loan(loan_status=" closed"),
            loan("L2", loan_status=" "),
            loan("L3", loan_status=None),
        ],
        payments=[make_payment(payment_status="pending")],
    )
    assert format_rows(result_df) == [
        "loan_status||1|L2",
        "payment_status|pending|1|P1",
        "segment|sme|2|C10",
    ]


def test_orphans_include_null_foreign_keys_and_are_reported_per_relationship(run):
    result_df = run(
        "orphan_rows",
        loans=[loan(), loan("L2", customer_id="c1", principal_amount=None)],
        installments=[
            make_installment(),
            make_installment("only raw", installment_number=13),
        ],
        payments=[
            make_payment(),
            make_payment("P2", loan_id=None, installment_id="only raw"),
        ],
    )
    assert format_rows(result_df) == [
        "loans_to_customers|L2|c1|-",
        "payments_to_installments|P2|only raw|110",
        "payments_to_loans|P2|-|110",
    ]


def test_misbooked_payments_require_mismatched_non_null_loan_ids_or_date_before_origination(
    run,
):
    payments = [
        make_payment("no loan", loan_id=None, payment_date="2020-01-01"),
        make_payment("first day", payment_date="2025-01-15"),
        make_payment("early", payment_date="2025-01-14", payment_status="REVERSED"),
        make_payment("other", loan_id="L9"),
    ]
    assert format_rows(run("misbooked_payments", payments=payments)) == [
        "early|L1|I1|L1|2025-01-14|110|False|1",
        "other|L9|I1|L1|2025-02-15|110|True|0",
    ]


def test_quarantine_lists_every_failed_validation_rule(run):
    result_df = run(
        "quarantined_rows",
        customers=[customer(segment=" SME", monthly_income=None)],
        loans=[
            loan(annual_rate="0.99"),
            loan("L2", annual_rate="0.990000001"),
            loan("L3", annual_rate="0.01"),
        ],
        installments=[
            make_installment(interest_due=0),
            make_installment("I2", principal_due=0),
        ],
    )
    assert format_rows(result_df) == [
        "customers|C1|monthly_income|missing",
        "customers|C1|segment|bad_value",
        "installments|I2|principal_due|bad_value",
        "loans|L2|annual_rate|bad_value",
    ]


def test_duplicate_key_conflicts_count_null_values_but_ignore_null_keys(run):
    result_df = run(
        "duplicate_key_conflicts",
        customers=[customer(), customer(), customer(city=None, segment="premium")],
        loans=[loan(product_type=None)] * 2 + [loan(None)] * 2,
    )
    assert format_rows(result_df) == ["customers|C1|3|2|city,segment", "loans|L1|2|1|"]


def test_layer_reconciliation_assigns_one_outcome_per_raw_payment(run):
    payments = [
        *[make_payment(payment_amount=1)] * 2,
        make_payment(payment_amount=2, loaded_at="2025-01-01"),
        make_payment(payment_amount=-4, loaded_at="2025-03-01"),
        make_payment(None, payment_amount=8),
        make_payment("P2", payment_amount=16, payment_status=None),
        make_payment("P3", payment_amount=32, installment_id="only raw"),
    ]
    installments = [
        make_installment(),
        make_installment("only raw", installment_number=13),
    ]
    result_df = run(
        "layer_reconciliation", installments=installments, payments=payments
    ).filter("entity = 'payments'")
    assert format_rows(result_df.drop("entity")) == [
        "dropped|2|4",
        "excluded|2|48",
        "superseded|2|3",
        "usable|1|1",
    ]


def test_load_audit_carries_watermark_forward_on_days_without_accepted_rows(run):
    payments = [
        make_payment(loaded_at="1970-01-01"),
        make_payment(None, loaded_at="2025-03-01"),
        *[make_payment(loaded_at="2025-03-02")] * 2,
        make_payment(payment_amount=0, loaded_at="2025-03-03"),
        *(
            make_payment(payment_id, loaded_at="2025-03-04")
            for payment_id in ("P1", "P2")
        ),
    ]
    assert format_rows(run("payment_load_audit", payments=payments)) == [
        "2025-03-01|1|0|0|0|0|1970-01-01",
        "2025-03-02|2|2|1|0|1|2025-03-02",
        "2025-03-03|1|0|0|0|1|2025-03-02",
        "2025-03-04|2|2|1|1|2|2025-03-04",
    ]


def test_status_audit_checks_statuses_against_exact_paid_amounts_and_due_dates(run):
    installments = [
        make_installment(installment_status="PAID"),
        make_installment("I2", due_date="2025-09-29"),
        make_installment("I3", due_date="2025-09-30", installment_status=" due"),
        make_installment("I4", due_date="2025-09-30", installment_status=None),
    ]
    assert format_rows(
        run(
            "installment_status_audit",
            installments=installments,
            payments=[make_payment(payment_amount="109.99")],
        )
    ) == [
        "I1|L1|2025-02-15|PAID|PARTIAL|110|109.99",
        "I2|L1|2025-09-29|DUE|LATE|110|0",
        "I4|L1|2025-09-30|-|DUE|110|0",
    ]


def test_loan_links_are_transitive_undirected_and_limited_to_staged_loans(run):
    loan_ids = ["L1", "L10", "L2", "L3"]
    edges = [("L2", "L10"), ("L2", "L10"), ("L3", "L2"), ("L9", "L1"), ("L1", "L1")]
    result_df = run(
        "linked_loan_groups",
        loans=list(map(loan, loan_ids)),
        installments=[
            make_installment(loan_id, loan_id=loan_id) for loan_id in loan_ids
        ],
        payments=[
            make_payment(f"P{n}", loan_id=src, installment_id=dst)
            for n, (src, dst) in enumerate(edges)
        ],
    )
    assert format_rows(result_df) == ["L10|L10|3|3", "L2|L10|3|3", "L3|L10|3|3"]


def test_prepayments_apply_at_next_installment_and_are_capped_at_balance(run):
    # Installments are due on February 28, March 31 and April 30, with interest of 3, 2 and 1.
    terms = {
        "origination_date": "2025-01-31",
        "principal_amount": 300,
        "term_months": 3,
    }
    prepayment_rows = [
        *[("L1", "2025-02-28", 25)] * 2,
        ("L1", "2025-03-01", 80),
        ("L1", "2025-01-30", 1),
        ("L1", "2025-05-01", 1),
        ("L2", "2025-04-30", 7),
        ("L3", "2025-01-31", 200),
        ("L4", "2025-02-01", 0),
    ]
    loans = [loan(f"L{n}", **terms) for n in range(1, 5)]
    prepayments = [(n, *row) for n, row in enumerate(prepayment_rows)]
    assert format_rows(
        run("early_payoffs", loans=loans, loan_prepayments=prepayments)
    ) == [
        "L1|3|100|30|2025-03-31|1|6|1.5",
        "L2|1|0|7|2025-04-30|0|6|0",
        "L3|1|200|0|2025-02-28|2|6|3",
    ]


def test_secured_provisions_use_latest_appraisal_and_latest_risk_grade_rule(run):
    appraisals = [
        (1, 1, "L1", "VEHICLE", "2025-01-15", 900),
        (2, 1, "L2", "VEHICLE", "2025-06-01", 5000),
        (3, 2, "L1", "DEPOSIT", "2025-06-01", 700),
        (4, 2, "L1", "DEPOSIT", "2025-06-01", 210),
        (5, 2, "L1", "DEPOSIT", "2025-10-01", 0),
    ]
    grade_rules = [
        (1, "A", 0, "0.02", "0.01"),
        (2, "D", 227, "0.9", "0.9"),
        (3, "E", 227, "0.5", "0.1"),
        (4, "F", 228, 1, 1),
    ]
    reference_tables = {"collateral_appraisals": appraisals, "risk_grades": grade_rules}
    assert format_rows(
        run(
            "secured_provisions",
            loans=[loan(), loan("L2")],
            payments=[],
            **reference_tables,
        )
    ) == [
        "L1|227|E|1210|1|210|210|521",
        "L2|0|A|1200|1|5000|1200|12",
    ]
