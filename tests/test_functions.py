"""Tests for the text, date and money column expressions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from loanbook.functions import dates, money, text
from tests.support.rows import create_df, collect_records, utc


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression on the given rows."""

    def evaluate_expression(expression, schema, rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row["value"]
            for row in collect_records(
                create_df(spark, schema, tuples).select(expression.alias("value"))
            )
        ]

    return evaluate_expression


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    cases = {
        "\t a  b\u00a0\u2003\r\n": "a  b",
        "\u0085": "",
        "\u200ba": "\u200ba",
        "": "",
        None: None,
    }
    assert evaluate(text.strip_text("s"), "s string", cases) == list(cases.values())


def test_strip_handles_a_long_run_of_inner_spaces(evaluate):
    long_string = "a" + " " * 300_000 + "b"
    assert evaluate(text.strip_text("s"), "s string", [long_string + " "]) == [
        long_string
    ]


def test_title_case_capitalizes_after_punctuation_except_apostrophes(evaluate):
    cases = {
        "santa-IRENE d.e.": "Santa-Irene D.E.",
        "L'ISLE (norte)/sur": "L'isle (Norte)/Sur",
        "ávila\u00a0ñu": "Ávila\u00a0Ñu",
        "km 14TH": "Km 14th",
        "": "",
        None: None,
    }
    assert evaluate(text.title_case("s"), "s string", cases) == list(cases.values())


def test_codes_are_stripped_and_upper_cased(evaluate):
    cases = {"LATE": "LATE", " late\t": "LATE", "waived": "WAIVED", None: None}
    assert evaluate(text.normalize_code("s", ["LATE"]), "s string", cases) == list(
        cases.values()
    )


def test_utc_date_ignores_session_timezone(evaluate):
    cases = {
        "2025-03-31 23:59:59.999999": date(2025, 3, 31),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
        None: None,
    }
    assert evaluate(dates.utc_date("t"), "t timestamp", cases) == list(cases.values())


@pytest.mark.parametrize("spelling", ["2025-10-01 00:00", "2025-09-30 19:00-05:00"])
def test_naive_timestamp_defaults_to_utc(evaluate, spelling):
    assert evaluate(dates.to_instant(spelling), "n int", [0]) == [utc("2025-10-01")]


@pytest.mark.parametrize(
    "day, closed", [("2024-02-29", "2024-02-29"), ("2024-02-28", "2024-01-31")]
)
def test_month_is_closed_on_its_last_day(evaluate, day, closed):
    closed_month_end = dates.month_end(dates.last_closed_month(date.fromisoformat(day)))
    assert evaluate(closed_month_end, "n int", [0]) == [date.fromisoformat(closed)]


def test_as_of_date_and_load_timestamp_default_to_now(evaluate):
    is_now = (dates.as_of_date() == F.current_date()) & (
        dates.load_timestamp() == F.current_timestamp()
    )
    assert evaluate(is_now, "n int", [0]) == [True]


def test_floor_at_zero_preserves_nulls(evaluate):
    assert evaluate(money.floor_at_zero(F.col("n")), "n int", [-1, 0, 2, None]) == [
        0,
        0,
        2,
        None,
    ]


def test_percentages_round_to_nine_decimals_then_two(evaluate):
    cases = {
        (1_234_496, 10_000_000): Decimal("12.34"),
        (1_234_499_995, 10_000_000_000): Decimal("12.35"),
        ("123449999499999.99", 10**15): Decimal("12.34"),
        (-1, 800): Decimal("-0.13"),
        (10**16, "0.01"): Decimal(10**20),
        (1, 0): None,
        (None, 1): None,
    }
    assert evaluate(
        money.safe_pct("a", "b"), "a decimal(28,2), b decimal(28,2)", cases
    ) == list(cases.values())


def test_quotient_rounds_half_away_from_zero(evaluate):
    cases = {
        (1, 4): Decimal("0.3"),
        (-1, 4): Decimal("-0.3"),
        (7, 20): Decimal("0.4"),
        (1, 0): None,
    }
    assert evaluate(
        money.rounded_quotient(F.col("a"), F.col("b"), 1), "a long, b long", cases
    ) == list(cases.values())


def test_monthly_interest_is_exact_for_any_balance_and_rate(evaluate):
    rng = Random(0)
    cases = [(Decimal("0.50"), Decimal("0.12"))] + [
        (
            Decimal(rng.randrange(10 ** rng.randint(1, 18))).scaleb(-2),
            Decimal(rng.randrange(10**9)).scaleb(-9),
        )
        for _ in range(500)
    ]
    with localcontext(prec=60):
        expected = [
            (balance * rate / 12).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for balance, rate in cases
        ]
    assert (
        evaluate(
            money.monthly_interest(F.col("b"), F.col("r")),
            "b decimal(18,2), r decimal(18,9)",
            cases,
        )
        == expected
    )
