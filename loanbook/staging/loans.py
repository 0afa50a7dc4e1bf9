"""Staging rules for loans."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import load_timestamp, month_cohort
from loanbook.functions.text import normalize_code, strip_text
from loanbook.operators.changes import drop_null_keys
from loanbook.operators.ranking import keep_latest
from loanbook.schemas import LOAN_STATUSES, MAX_RATE, MIN_RATE
from loanbook.staging.validity import is_valid


def deduplicate_loans(raw_df: DataFrame) -> DataFrame:
    """Return the raw row with the latest origination date for each loan."""
    return keep_latest(
        drop_null_keys(raw_df, "loan_id"), ["loan_id"], "origination_date"
    )


def loan_validity_rules() -> dict[str, Column]:
    """Return the validation rules for raw loans, by column. ``customer_id`` is required but need not match a customer."""
    return {
        "customer_id": F.col("customer_id").isNotNull(),
        "origination_date": F.col("origination_date").isNotNull(),
        "principal_amount": F.col("principal_amount") > 0,
        "annual_rate": F.col("annual_rate").between(MIN_RATE, MAX_RATE),
        "term_months": F.col("term_months") > 0,
        "loan_status": normalize_code("loan_status", LOAN_STATUSES).isin(
            *LOAN_STATUSES
        ),
    }


def stage_loans(raw_df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Deduplicate loans, normalize the status, and add the origination cohort and a validity flag."""
    return deduplicate_loans(raw_df).withColumns(
        {
            "loan_status": normalize_code("loan_status", LOAN_STATUSES),
            "product_type": strip_text("product_type"),
            "loan_cohort": month_cohort("origination_date"),
            "is_valid": is_valid(loan_validity_rules()),
            "loaded_at": load_timestamp(run_ts),
        }
    )


def is_open() -> Column:
    """Check whether a staged loan is valid and not closed."""
    return F.col("is_valid") & (F.col("loan_status") != "CLOSED")


def filter_open_loans(loans_df: DataFrame) -> DataFrame:
    """Return the staged loans in the open portfolio."""
    return loans_df.filter(is_open())
