"""Staging rules for installments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import load_timestamp
from loanbook.functions.text import normalize_code
from loanbook.operators.changes import drop_null_keys
from loanbook.operators.joins import lookup
from loanbook.operators.ranking import keep_earliest
from loanbook.operators.sieves import is_large, may_repeat, sieve
from loanbook.schemas import INSTALLMENT_STATUSES
from loanbook.staging.validity import is_valid


def loan_terms(raw_loans_df: DataFrame) -> DataFrame:
    """Return the longest term ever delivered for each loan and origination date.

    However many duplicates a loan has, this leaves at most one row per origination date for it.
    """
    return raw_loans_df.groupBy("loan_id", "origination_date").agg(
        F.max("term_months").alias("term_months")
    )


def is_within_loan_term() -> Column:
    """Check whether an installment is within the loan term and isn't due before origination."""
    return (F.col("installment_number") <= F.col("term_months")) & (
        F.col("due_date") >= F.col("origination_date")
    )


def installments_within_term(raw_df: DataFrame, raw_loans_df: DataFrame) -> DataFrame:
    """Return the raw installments that have an id and are within the term of any raw version of their loan."""
    keyed_df = drop_null_keys(raw_df, "installment_id")
    return lookup(
        keyed_df,
        loan_terms(raw_loans_df),
        "loan_id",
        "left_semi",
        where=is_within_loan_term(),
    )


def deduplicate_installments(raw_df: DataFrame, raw_loans_df: DataFrame) -> DataFrame:
    """Return the earliest-due raw row for each installment, among rows within the loan term."""
    if not is_large(raw_df):
        return _keep_earliest_due(installments_within_term(raw_df, raw_loans_df))
    keyed_df = drop_null_keys(raw_df, "installment_id")
    maybe_outside_term = _may_be_outside_term(keyed_df, raw_loans_df)
    maybe_duplicate = may_repeat(keyed_df, "installment_id")
    verified_df = installments_within_term(
        keyed_df.filter(maybe_outside_term), raw_loans_df.filter(maybe_outside_term)
    )
    within_term_df = keyed_df.filter(~maybe_outside_term)
    return within_term_df.filter(~maybe_duplicate).unionByName(
        _keep_earliest_due(
            within_term_df.filter(maybe_duplicate).unionByName(verified_df)
        )
    )


def _keep_earliest_due(within_term_df: DataFrame) -> DataFrame:
    return keep_earliest(within_term_df, ["installment_id"], "due_date")


def _may_be_outside_term(raw_df: DataFrame, raw_loans_df: DataFrame) -> Column:
    """Build a Bloom filter predicate for loans with no single raw version whose term covers all installments."""
    bounds_df = raw_df.groupBy("loan_id").agg(
        F.max("installment_number").alias("installment_number"),
        F.min("due_date").alias("due_date"),
        F.bool_and(
            F.col("installment_number").isNotNull() & F.col("due_date").isNotNull()
        ).alias("are_complete"),
    )
    all_within_term = F.col("are_complete") & is_within_loan_term()
    return sieve(
        lookup(
            bounds_df,
            loan_terms(raw_loans_df),
            "loan_id",
            "left_anti",
            where=all_within_term,
        ),
        "loan_id",
    )


def installment_validity_rules() -> dict[str, Column]:
    """Return the validation rules for raw installments within their loan term, by column."""
    return {
        "installment_number": F.col("installment_number") > 0,
        "principal_due": F.col("principal_due") > 0,
        "interest_due": F.col("interest_due") >= 0,
        "installment_status": normalize_code(
            "installment_status", INSTALLMENT_STATUSES
        ).isin(*INSTALLMENT_STATUSES),
    }


def stage_installments(
    raw_df: DataFrame, raw_loans_df: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Return one row per installment within its loan term, with the total due and a validity flag."""
    return deduplicate_installments(raw_df, raw_loans_df).withColumns(
        {
            "installment_status": normalize_code(
                "installment_status", INSTALLMENT_STATUSES
            ),
            "total_due": F.col("principal_due") + F.col("interest_due"),
            "is_valid": is_valid(installment_validity_rules()),
            "loaded_at": load_timestamp(run_ts),
        }
    )
