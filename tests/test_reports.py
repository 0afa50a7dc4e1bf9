"""Test reports on small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from loanbook.reports import (
    accounting,
    arrears,
    collections,
    disbursements,
    exposure,
    history,
    ledger,
    portfolio,
)
from loanbook.reports.provisions import regulatory_provisions
from loanbook.reports.schedule import amortization_schedule
from tests.support.rows import (
    collect_by_key,
    customer,
    make_installment,
    loan,
    make_payment,
    raw_book,
    staged_book,
)

AS_OF = date(2025, 4, 30)


def test_disbursements_count_valid_loans_of_valid_customers(spark):
    book = staged_book(
        spark,
        customers=[customer(), customer(), customer("C2", monthly_income=None)],
        loans=[
            loan("open", principal_amount=100),
            loan("closed", principal_amount=201, loan_status="CLOSED"),
            loan("invalid", annual_rate=24),
            loan("of undecided", customer_id="C2"),
            loan("of unknown", customer_id="C9"),
        ],
    )
    assert disbursements.daily_disbursements(book.loans, book.customers).collect() == [
        (date(2025, 1, 15), "Northtown", "Premium", "Cash", 2, 301, 150.5, 100, 201)
    ]


def test_collections_split_at_due_date_and_ignore_payment_loan_id(spark):
    book = staged_book(
        spark,
        installments=[
            make_installment(),
            make_installment("I2", due_date="2025-02-14"),
            make_installment("I3", loan_id="L9"),
        ],
        payments=[
            make_payment("on time", payment_amount=200, loan_id="L9"),
            make_payment("late", payment_amount=100, installment_id="I2"),
            make_payment("undated", payment_date=None),
            make_payment("pending", payment_status="PENDING"),
            make_payment("on a dropped installment", installment_id="I3"),
        ],
    )
    mart = collections.daily_collections(book.payments, book.installments)
    assert collect_by_key(mart, *mart.columns[1:]) == {
        date(2025, 2, 15): (2, 300, 200, 100, Decimal("33.33"), 1),
        None: (1, 110, 0, 0, 0, 0),
    }


@pytest.fixture(scope="module")
def labelled_book(spark):
    return staged_book(
        spark,
        customers=[customer(), customer("invalid", segment="Other")],
        loans=[
            loan("L1"),
            loan("unbilled", loan_status="DEFAULT"),
            loan("not yet due", customer_id="invalid"),
            loan("unknown bill"),
        ],
        installments=[
            make_installment("I1", installment_status="LATE"),
            make_installment("overpaid", installment_status="PARTIAL"),
            make_installment("paid by label", installment_status="PAID"),
            make_installment(
                "I4",
                loan_id="not yet due",
                installment_status="LATE",
                due_date="2025-05-05",
            ),
            make_installment("I5", loan_id="unknown bill", interest_due=None),
        ],
        payments=[
            make_payment(payment_amount=30),
            make_payment("P2", installment_id="overpaid", payment_amount=500),
        ],
    )


def test_loan_positions_use_status_columns(labelled_book):
    positions = portfolio.loan_positions(labelled_book, AS_OF)
    assert collect_by_key(
        positions,
        "portfolio_status",
        "installment_count",
        "days_overdue",
        "outstanding",
        "recovered",
    ) == {
        "L1": ("DELINQUENT", 3, 74, 80, 110),
        "unbilled": ("DELINQUENT", 0, 0, 0, 0),
        "not yet due": ("DELINQUENT", 1, -5, 110, 0),
        "unknown bill": ("CURRENT", 1, 0, None, 0),
    }


def test_cohorts_include_unbilled_loans_and_exclude_invalid_customers(labelled_book):
    assert sorted(portfolio.cohort_status(labelled_book, AS_OF).collect()) == [
        ("2025-01", "Premium", "CURRENT", 1, 1200, None, 0, 0, 0),
        ("2025-01", "Premium", "DELINQUENT", 2, 2400, 80, 37, 74, 100),
    ]
    assert portfolio.cohort_totals(
        labelled_book, AS_OF
    ).first().delinquency_pct == Decimal("66.67")


def test_top_delinquent_loans_include_invalid_customers_and_exclude_unbilled_loans(
    labelled_book,
):
    assert collect_by_key(
        portfolio.top_delinquent_loans(labelled_book, AS_OF),
        "loan_id",
        "outstanding_pct",
    ) == {
        1: ("L1", Decimal("6.67")),
        2: ("not yet due", Decimal("9.17")),
    }


def test_as_of_defaults_to_current_date(spark, labelled_book):
    days_since_due = spark.sql(
        "SELECT datediff(current_date(), DATE '2025-02-15')"
    ).first()[0]
    assert portfolio.top_delinquent_loans(
        labelled_book, n=1
    ).first().days_overdue - days_since_due in (0, 1)


def test_installment_settles_when_dated_payments_cover_amount_due(spark):
    book = staged_book(
        spark,
        installments=[
            make_installment(),
            make_installment("I2", installment_status="PAID"),
        ],
        payments=[
            make_payment("P1", payment_amount="109.99"),
            make_payment("P2", payment_amount="0.01", payment_date="2025-02-20"),
            make_payment("P3", payment_date="2025-03-20"),
            make_payment("undated", installment_id="I2", payment_date=None),
            make_payment("future", installment_id="I2", payment_date="2025-05-01"),
        ],
    )
    result = arrears.installment_arrears(book.installments, book.payments, AS_OF)
    assert collect_by_key(result, "settled_date", "unpaid", "days_late") == {
        "I1": (date(2025, 2, 20), 0, 5),
        "I2": (None, 110, 74),
    }


def test_arrears_at_origination_exclude_due_date_and_settlement_date(spark):
    origination_dates = {
        "due day": "2025-02-15",
        "in between": "2025-02-19",
        "settling day": "2025-02-20",
    }
    book = staged_book(
        spark,
        loans=[
            loan(),
            *(
                loan(loan_id, origination_date=day)
                for loan_id, day in origination_dates.items()
            ),
        ],
        payments=[make_payment(payment_date="2025-02-20")],
    )
    result = arrears.loans_granted_in_arrears(book, AS_OF)
    assert collect_by_key(
        result, "overdue_installments", "overdue_billed", "max_days_late"
    ) == {"in between": (1, 110, 4)}


def test_first_payment_defaults_exclude_unseasoned_loans(spark):
    due_dates = {"L1": "2025-02-15", "failed": "2025-03-30", "too young": "2025-03-31"}
    book = staged_book(
        spark,
        loans=[loan(loan_id) for loan_id in due_dates],
        installments=[
            make_installment(loan_id, loan_id=loan_id, due_date=day)
            for loan_id, day in due_dates.items()
        ],
        payments=[make_payment(installment_id="L1", payment_date="2025-03-17")],
    )
    assert arrears.first_payment_defaults(book, AS_OF).collect() == [
        ("2025-01", "Cash", 2, 1, 1200, 0.5)
    ]


def test_snapshots_end_at_first_repaid_month(spark):
    book = staged_book(
        spark,
        loans=[loan(term_months=1)],
        payments=[make_payment(payment_date="2025-04-30")],
    )
    snapshots = history.loan_month_snapshots(
        book, date(2024, 1, 31), date(2025, 9, 30)
    ).drop("loan_id")
    assert collect_by_key(snapshots, "state", "days_past_due") == {
        date(2025, 1, 31): ("current", 0),
        date(2025, 2, 28): ("1_30", 13),
        date(2025, 3, 31): ("31_60", 44),
        date(2025, 4, 30): ("repaid", 0),
    }


def test_amortization_keeps_month_end_dates_and_adds_remainder_to_last_installment(
    spark,
):
    loans = staged_book(
        spark,
        loans=[
            loan(origination_date="2024-01-31", principal_amount=200, term_months=3)
        ],
    ).loans
    schedule = amortization_schedule(loans).drop("loan_id")
    assert collect_by_key(
        schedule, "due_date", "principal_due", "interest_due", "closing_balance"
    ) == {
        1: (date(2024, 2, 29), Decimal("66.66"), Decimal("2.00"), Decimal("133.34")),
        2: (date(2024, 3, 31), Decimal("66.66"), Decimal("1.33"), Decimal("66.68")),
        3: (date(2024, 4, 30), Decimal("66.68"), Decimal("0.67"), 0),
    }


def test_unpaid_interest_compounds_and_overpayment_is_refunded(spark):
    book = staged_book(
        spark,
        loans=[loan(), loan("unpaid")],
        payments=[make_payment(payment_amount=1300)],
    )
    balances = accounting.accrued_loan_balance(book, date(2025, 3, 15))
    assert collect_by_key(
        balances, "periods", "interest_accrued", "refunded", "book_balance"
    ) == {
        "L1": (2, 12, 88, 0),
        "unpaid": (2, Decimal("24.12"), 0, Decimal("1224.12")),
    }


def test_accrual_keeps_cent_precision_at_max_principal_and_term(spark):
    cents = 10**18 - 1
    terms = {
        "principal_amount": Decimal(cents).scaleb(-2),
        "annual_rate": "0.989999999",
        "term_months": 360,
    }
    book = staged_book(
        spark, loans=[loan(origination_date="1990-01-01", **terms)], payments=[]
    )
    for _ in range(360):
        cents += (cents * 989_999_999 + 6 * 10**9) // (12 * 10**9)
    assert accounting.accrued_loan_balance(book, AS_OF).first().book_balance == Decimal(
        f"{cents}e-2"
    )


@pytest.fixture(scope="module")
def two_debts(spark):
    return staged_book(
        spark,
        installments=[
            make_installment("I1"),
            make_installment("I2", due_date="2025-03-15"),
        ],
        payments=[
            make_payment("first", installment_id="I2", payment_amount=150),
            make_payment("undated", payment_date=None, payment_amount=100),
        ],
    )


def test_statement_orders_charges_before_same_day_payments(two_debts):
    statement = ledger.loan_statement(
        two_debts.installments, two_debts.payments, AS_OF
    ).drop("loan_id")
    assert collect_by_key(statement, "entry_id", "running_balance") == {
        1: ("I1", 110),
        2: ("first", -40),
        3: ("I2", 70),
    }


def test_payment_waterfall_allocates_to_oldest_installment_first(two_debts):
    allocations = ledger.payment_waterfall(
        two_debts.installments, two_debts.payments
    ).drop("loan_id")
    assert set(map(tuple, allocations.collect())) == {
        ("first", "I1", 110),
        ("first", "I2", 40),
        ("undated", "I2", 70),
        ("undated", None, 30),
    }


def test_restatement_uses_midnight_utc_as_month_end_cutoff(spark):
    raw = raw_book(
        spark,
        payments=[
            make_payment("in time", loaded_at="2025-02-28 23:59:59"),
            make_payment("added", loaded_at="2025-03-01", payment_amount=5),
            make_payment("removed"),
            make_payment("removed", loaded_at="2025-03-01", payment_status="REVERSED"),
            make_payment("corrected"),
            make_payment("corrected", loaded_at="2025-06-01", payment_amount=100),
        ],
    )
    restated = collections.collections_restatement(raw.payments, raw.installments)
    assert restated.collect() == [("2025-02", 330, 215, -115, 1, 1, 1)]


@pytest.mark.parametrize("limit, is_over", [("0.40", False), ("0.3999", True)])
def test_debt_to_income_ratio_is_flagged_only_above_limit(spark, limit, is_over):
    book = staged_book(spark, customers=[customer(monthly_income=275)])
    assert (
        exposure.payment_capacity(book, date(2025, 1, 31), Decimal(limit))
        .first()
        .over_limit
        is is_over
    )


def test_provisions_use_worst_risk_category_per_borrower(spark):
    book = staged_book(
        spark,
        loans=[
            loan(),
            loan("sibling"),
            loan("other", customer_id="C2"),
            loan("lost", customer_id="C3", loan_status="DEFAULT"),
        ],
        payments=[make_payment(payment_amount=4)],
    )
    assert collect_by_key(
        regulatory_provisions(book, AS_OF), "own_category", "risk_category", "provision"
    ) == {
        "L1": ("C", "C", 246),
        "sibling": ("A", "C", 240),
        "other": ("A", "A", 12),
        "lost": ("E", "E", 1200),
    }
