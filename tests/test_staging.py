"""Tests for staging rules and inbox type casting, using hand-written rows."""

from datetime import date
from decimal import Decimal

from loanbook.schemas import ENTITIES, PAYMENT_INBOX
from loanbook.staging.inbox import accepted_lines, normalize_send_times, rejected_lines
from loanbook.staging.payments import (
    effective_payments,
    compute_watermark,
    stage_payments,
)
from tests.support.rows import (
    collect_by_key,
    customer,
    create_df,
    make_inbox_line,
    make_installment,
    loan,
    make_payment,
    raw_book,
    staged_book,
    utc,
)


def test_staged_tables_match_declared_schemas(spark):
    book = staged_book(spark)
    for entity in ENTITIES:
        assert book[entity].schema.simpleString() == entity.staged.simpleString()


def test_customer_validity_uses_untrimmed_segment_and_can_be_null(spark):
    customers = [
        customer("sound"),
        customer("padded", segment=" Premium "),
        customer("no income", monthly_income=None),
        customer("no income or date", monthly_income=None, created_at=None),
        customer("zero income", monthly_income=0),
        customer(None),
    ]
    assert collect_by_key(
        staged_book(spark, customers=customers).customers, "segment", "is_valid"
    ) == {
        "sound": ("Premium", True),
        "padded": ("Premium", False),
        "no income": ("Premium", None),
        "no income or date": ("Premium", False),
        "zero income": ("Premium", False),
    }


def test_customers_are_deduplicated_before_cleaning(spark):
    versions = [
        customer(full_name="Abe"),
        customer(full_name=" Zoe", city=" port-ROYAL\t"),
        customer(full_name=" Amy", created_at="2023-12-31"),
        customer(full_name=" Ann", created_at=None),
    ]
    staged_df = staged_book(spark, customers=versions).customers
    assert collect_by_key(staged_df, "full_name", "city") == {
        "C1": ("Zoe", "Port-Royal")
    }


def test_loan_validity_uses_inclusive_rate_bounds_and_cleaned_status(spark):
    loans = [
        loan("lowest", annual_rate="0.01", principal_amount="0.50"),
        loan("highest", annual_rate="0.99", term_months=361, loan_status=" closed\n"),
        loan("too high", annual_rate="0.990000001"),
        loan("no rate", annual_rate=None),
        loan("undated", origination_date=None),
    ]
    assert collect_by_key(
        staged_book(spark, loans=loans).loans, "loan_status", "loan_cohort", "is_valid"
    ) == {
        "lowest": ("ACTIVE", "2025-01", True),
        "highest": ("CLOSED", "2025-01", True),
        "too high": ("ACTIVE", "2025-01", False),
        "no rate": ("ACTIVE", "2025-01", None),
        "undated": ("ACTIVE", None, False),
    }


def test_installment_must_be_consistent_with_a_single_loan_version(spark):
    loans = [
        loan(origination_date="2025-01-01", term_months=2),
        loan(origination_date="2025-06-01", term_months=12),
    ]
    installments = [
        make_installment("fits old", installment_number=2, due_date="2025-01-01"),
        make_installment("fits new", installment_number=12, due_date="2025-06-01"),
        make_installment("half of each", installment_number=3, due_date="2025-05-31"),
        make_installment("undated", due_date=None),
        make_installment("orphan", loan_id="L9"),
        make_installment(None),
    ]
    staged_df = staged_book(spark, loans=loans, installments=installments).installments
    assert collect_by_key(staged_df, "total_due") == {"fits old": 110, "fits new": 110}


def test_installment_deduplication_keeps_earliest_valid_due_date(spark):
    versions = [
        make_installment(due_date="2025-01-14"),
        make_installment(due_date="2025-02-01", interest_due=None),
        make_installment(due_date="2025-02-02"),
    ]
    staged_df = staged_book(spark, installments=versions).installments
    assert collect_by_key(staged_df, "due_date", "total_due", "is_valid") == {
        "I1": (date(2025, 2, 1), None, None)
    }


def test_later_reversal_supersedes_payment_but_later_zero_amount_does_not(spark):
    payments = [
        make_payment("reversed"),
        make_payment("reversed", payment_status="REVERSED", loaded_at="2025-08-01"),
        make_payment("zeroed"),
        make_payment("zeroed", payment_amount=0, loaded_at="2025-09-01"),
        make_payment("orphan", installment_id="I9"),
        make_payment(None),
    ]
    staged_df = staged_book(spark, payments=payments).payments
    assert collect_by_key(staged_df, "payment_amount", "is_reversed") == {
        "reversed": (110, True),
        "zeroed": (110, False),
    }
    assert compute_watermark(staged_df) == utc("2025-08-01")


def test_effective_payments_include_unknown_status_and_exclude_null_status(spark):
    statuses = ["CONFIRMED", "reversed", "", "REVERSED", "PENDING", None]
    staged_df = staged_book(
        spark,
        payments=[
            make_payment(str(status), payment_status=status) for status in statuses
        ],
    ).payments
    assert collect_by_key(effective_payments(staged_df), "payment_status").keys() == {
        "CONFIRMED",
        "reversed",
        "",
    }


def test_stages_only_payments_loaded_strictly_after_watermark(spark):
    load_times = {
        "before": "2025-02-28",
        "at": "2025-03-01",
        "after": "2025-03-01 00:00:00.000001",
        "never": None,
    }
    raw = raw_book(
        spark,
        payments=[
            make_payment(payment_id, loaded_at=time)
            for payment_id, time in load_times.items()
        ],
    )
    staged_df = stage_payments(
        raw.payments, raw.installments, utc("2025-04-01"), mark=utc("2025-03-01")
    )
    assert collect_by_key(staged_df, "raw_loaded_at", "loaded_at") == {
        "after": (utc(load_times["after"]), utc("2025-04-01"))
    }


def test_inbox_lines_are_cast_strictly_or_rejected(spark):
    # The malformed values are synthetic.
    valid_values = {
        1: (" 2024-02-29 ", " -7.5 "),
        2: ("", None),
        3: ("1900-01-01", "9" * 16),
    }
    bad_dates = [
        "2025-02-29",
        "1899-12-31",
        "2025-2-3",
        "2025-02-03\n",
        "\t2025-02-03",
        "2025-02-03 10:00",
    ]
    bad_amounts = ["1,000", "1e3", "1.234", "1.", ".5", "+1", "\u0663", "9" * 17, "N/A"]
    lines = [
        make_inbox_line(n, payment_date=day, payment_amount=amount)
        for n, (day, amount) in valid_values.items()
    ]
    lines += [
        make_inbox_line(10 + n, payment_date=day) for n, day in enumerate(bad_dates)
    ]
    lines += [
        make_inbox_line(20 + n, payment_amount=amount)
        for n, amount in enumerate(bad_amounts)
    ]
    inbox_df = create_df(
        spark,
        PAYMENT_INBOX,
        [*lines, make_inbox_line(30, payment_date="x", payment_amount="x")],
    )

    assert collect_by_key(
        accepted_lines(inbox_df), "payment_date", "payment_amount"
    ) == {
        1: (date(2024, 2, 29), Decimal("-7.50")),
        2: (None, None),
        3: (date(1900, 1, 1), Decimal("9" * 16)),
    }
    assert collect_by_key(rejected_lines(inbox_df), "reason") == {
        **{10 + n: "bad_payment_date" for n in range(len(bad_dates))},
        **{20 + n: "bad_payment_amount" for n in range(len(bad_amounts))},
        30: "bad_payment_date,bad_payment_amount",
    }


def test_normalizes_send_times_around_timezone_transitions(spark):
    cases = {
        ("2025-10-26 01:59:59", "Europe/Madrid"): (utc("2025-10-25 23:59:59"), "ok"),
        ("2025-10-26 02:00:00", "Europe/Madrid"): (
            utc("2025-10-26 00:00"),
            "ambiguous",
        ),
        ("2025-10-26 03:00:00", "Europe/Madrid"): (utc("2025-10-26 02:00"), "ok"),
        ("2025-03-30 02:30:00", "Europe/Madrid"): (utc("2025-03-30 01:30"), "skipped"),
        ("2025-04-06 01:45:00", "Australia/Lord_Howe"): (
            utc("2025-04-05 14:45"),
            "ambiguous",
        ),
        ("2011-12-30 12:00:00", "Pacific/Apia"): (utc("2011-12-30 22:00"), "skipped"),
        ("1970-01-01 00:00:00", "Asia/Tokyo"): (utc("1969-12-31 15:00"), "ok"),
        ("1969-12-31 23:59:59", "UTC"): (None, "invalid"),
        ("2025-02-30 12:00:00", "UTC"): (None, "invalid"),
        ("2025-10-15 12:00:00", "CET"): (None, "invalid"),
        ("2025-10-15 12:00:00", "europe/madrid"): (None, "invalid"),
        (None, None): (None, "invalid"),
    }
    lines = [
        make_inbox_line(n, sent_at=time, sent_zone=zone)
        for n, (time, zone) in enumerate(cases)
    ]
    normalized_df = normalize_send_times(create_df(spark, PAYMENT_INBOX, lines))
    assert collect_by_key(normalized_df, "sent_utc", "time_status") == dict(
        enumerate(cases.values())
    )
