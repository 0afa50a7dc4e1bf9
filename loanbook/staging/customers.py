"""Staging rules for customers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import load_timestamp
from loanbook.functions.text import strip_text, title_case
from loanbook.operators.changes import drop_null_keys
from loanbook.operators.ranking import keep_latest
from loanbook.schemas import SEGMENTS
from loanbook.staging.validity import is_valid


def deduplicate_customers(raw_df: DataFrame) -> DataFrame:
    """Return the most recently created raw row for each customer."""
    return keep_latest(
        drop_null_keys(raw_df, "customer_id"), ["customer_id"], "created_at"
    )


def customer_validity_rules() -> dict[str, Column]:
    """Return the validation rules for raw customers, by column. A whitespace-padded segment is invalid."""
    return {
        "monthly_income": F.col("monthly_income") > 0,
        "created_at": F.col("created_at").isNotNull(),
        "segment": F.col("segment").isin(*SEGMENTS),
    }


def stage_customers(raw_df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Deduplicate customers, normalize text columns and add a validity flag. Invalid rows are retained."""
    # Use a single projection so that is_valid is evaluated on the untrimmed segment.
    return deduplicate_customers(raw_df).withColumns(
        {
            "full_name": strip_text("full_name"),
            "city": title_case(strip_text("city")),
            "segment": strip_text("segment"),
            "is_valid": is_valid(customer_validity_rules()),
            "loaded_at": load_timestamp(run_ts),
        }
    )
