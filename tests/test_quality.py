"""Test data quality checks and audits on hand-written records."""

import logging

from loanbook.audit.lineage import get_dropped_rows
from loanbook.audit.payments import (
    reconcile_cash,
    payment_history,
    suspected_double_payments,
)
from loanbook.quality.spellings import find_city_spelling_variants
from loanbook.schemas import INSTALLMENTS
from tests.support.rows import (
    collect_by_key,
    customer,
    make_installment,
    loan,
    make_payment,
    raw_book,
    staged_book,
    utc,
)


def test_city_variants_map_to_most_frequent_spelling(spark):
    cities = [
        "Río Alto",
        "RÍO ALTO",
        "Rio Alto",
        "Ri\u0301o Alto",
        "Rio Bajo",
        "",
        None,
    ]
    customers = staged_book(
        spark, customers=[customer(f"C{n}", city=city) for n, city in enumerate(cities)]
    ).customers
    assert collect_by_key(find_city_spelling_variants(customers), "usual_city") == {
        "Rio Alto": "Río Alto",
        "Ri\u0301o Alto": "Río Alto",
    }


def test_dropped_installment_reports_first_matching_reason(spark):
    installments = [
        make_installment(),
        make_installment(None, loan_id="L9"),
        make_installment("no loan", loan_id=None, installment_number=99),
        make_installment("no number", installment_number=None, due_date="2020-01-01"),
        make_installment("no date", due_date=None),
    ]
    assert collect_by_key(
        get_dropped_rows(raw_book(spark, installments=installments), INSTALLMENTS),
        "reason",
    ) == {
        None: "null_id",
        "no loan": "unknown_loan",
        "no number": "outside_term",
        "no date": "before_origination",
    }


def test_payment_history_deduplicates_only_consecutive_versions(spark):
    status_by_load_date = {
        "2025-03-01": "CONFIRMED",
        "2025-03-02": "CONFIRMED",
        "2025-03-03": None,
        "2025-03-04": "CONFIRMED",
    }
    raw = raw_book(
        spark,
        payments=[
            make_payment(loaded_at=day, payment_status=status)
            for day, status in status_by_load_date.items()
        ],
    )
    versions = payment_history(raw.payments, raw.installments).drop("payment_id")
    assert collect_by_key(versions, "valid_from", "valid_to") == {
        1: (utc("2025-03-01"), utc("2025-03-03")),
        2: (utc("2025-03-03"), utc("2025-03-04")),
        3: (utc("2025-03-04"), None),
    }


def test_flags_duplicates_within_three_days_of_previous_payment(spark):
    payment_dates = {
        "P1": "2025-02-01",
        "P2": "2025-02-01",
        "P3": "2025-02-04",
        "P4": "2025-02-08",
    }
    payments = [
        make_payment(payment_id, payment_date=day)
        for payment_id, day in payment_dates.items()
    ]
    other_amount = make_payment(
        "P5", payment_date="2025-02-08", payment_amount="110.01"
    )
    duplicates = suspected_double_payments(
        staged_book(spark, payments=[*payments, *payments, other_amount]).payments
    )
    assert collect_by_key(duplicates, "previous_payment_id", "days_apart") == {
        "P2": ("P1", 0),
        "P3": ("P2", 3),
    }


def test_cash_reconciliation_accounts_for_every_staged_payment(spark):
    statuses = {1: "REVERSED", 2: "PENDING", 4: None, 16: "CONFIRMED"}
    book = staged_book(
        spark,
        installments=[
            make_installment(),
            make_installment("dropped", installment_number=99),
        ],
        payments=[
            *(
                make_payment(f"P{amount}", payment_amount=amount, payment_status=status)
                for amount, status in statuses.items()
            ),
            make_payment("P8", payment_amount=8, installment_id="dropped"),
        ],
    )
    assert reconcile_cash(book.payments, book.installments).collect() == [
        ("2025-02", 5, 31, 1, 2, 4, 8, 16)
    ]
