"""Tests for the late-payment model's borrower payment history features as of each notice date."""

from datetime import date, timedelta

import pytest

from loanbook.models.late_payment import NOTICE_DAYS, _with_payment_history
from loanbook.operators.running import RunningWindow
from tests.support.rows import collect_by_key

OUTCOME_SCHEMA = (
    "installment_id string, customer_id string, loan_id string, "
    "due_date date, settled_date date, was_late boolean, notice_day date"
)


@pytest.mark.parametrize("sliced", [False, True])
def test_payment_history_includes_events_through_end_of_notice_day(spark, sliced):
    outcomes = [
        ("I1", "C1", "L1", date(2025, 1, 22), date(2025, 3, 1), True),
        ("I2", "C1", "L1", date(2025, 2, 22), None, True),
        ("I3", "C1", "L1", date(2025, 3, 22), None, None),
        ("I4", "C1", "L2", date(2025, 3, 22), date(2025, 3, 2), None),
        ("I5", "C2", "L3", date(2025, 3, 22), None, None),
    ]
    outcomes_df = spark.createDataFrame(
        [(*row, row[3] - timedelta(NOTICE_DAYS)) for row in outcomes], OUTCOME_SCHEMA
    )
    feature_cols = ("fallen_due", "missed", "still_open", "last_settled")
    assert collect_by_key(
        _with_payment_history(outcomes_df, RunningWindow(sliced)).select(
            "installment_id", *feature_cols
        ),
        *feature_cols
    ) == {
        "I1": (0, 0, 0, None),
        "I2": (1, 1, 1, None),
        "I3": (2, 2, 1, date(2025, 3, 1)),
        "I4": (2, 2, 1, None),
        "I5": (0, 0, 0, None),
    }
