"""Data quality jobs for a folder containing either a warehouse or an initial delivery."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.changes import union_all
from loanbook.quality import cross_checks, gate, spellings, suites
from loanbook.quality.profile import profile_columns
from loanbook.schemas import CUSTOMERS, ENTITIES, INSTALLMENTS, LOANS, PAYMENTS
from loanbook.staging.layer import open_raw, open_staged, open_materialized


def run_customer_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each quality rule on the staged customers."""
    return suites.entity_suite(open_staged(spark, folder), CUSTOMERS)


def loan_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each quality rule on the staged loans."""
    return suites.entity_suite(open_staged(spark, folder), LOANS)


def installment_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each quality rule on the staged installments."""
    return suites.entity_suite(open_staged(spark, folder), INSTALLMENTS)


def run_payment_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each quality rule on the staged payments."""
    return suites.entity_suite(open_staged(spark, folder), PAYMENTS)


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that staged payments and installments have staged parents, and include sample violations."""
    return cross_checks.referential_integrity(open_staged(spark, folder))


def temporal_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check for staged payments dated before loan origination, and include sample violations."""
    return cross_checks.temporal_consistency(open_staged(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of all rules and cross-table checks in one table."""
    return gate.quality_report(spark, open_materialized(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Log all check results and aggregate them into an exit status."""
    return gate.validate(spark, open_materialized(spark, folder))


def run_suite_on_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of the staging rules on the uncleaned raw tables."""
    return suites.raw_suites(open_raw(spark, folder))


def unexpected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unknown codes found in the staged tables."""
    return suites.unexpected_values(open_staged(spark, folder))


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return city names that reports group separately because their accents differ."""
    return spellings.find_city_spelling_variants(open_staged(spark, folder).customers)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every staged row whose parent is missing."""
    return cross_checks.orphan_rows(open_staged(spark, folder))


def misbooked_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments posted to the wrong loan or dated before loan origination."""
    return cross_checks.misbooked_payments(open_staged(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, blank, whitespace-padded and approximate distinct counts for every raw column."""
    raw_book = open_raw(spark, folder)
    return union_all(
        profile_columns(raw_book[entity], f"raw_{entity.name}") for entity in ENTITIES
    )
