"""Amortization schedules derived from loan terms, and the reports built on them."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import as_of_date, month_cohort, month_number, month_start
from loanbook.functions.money import (
    floor_at_zero,
    sum_or_null,
    monthly_interest,
    or_zero,
    total,
)
from loanbook.operators.partitioning import repartition_by_key
from loanbook.schemas import MAX_TERM_MONTHS, MONEY, MONEY_TOTAL
from loanbook.staging.validity import filter_valid

BILLING_TOLERANCE = Decimal("1.00")


def plannable_loans(loans: DataFrame) -> DataFrame:
    """Return the valid loans whose term does not exceed the lender's maximum."""
    return filter_valid(loans).filter(F.col("term_months") <= MAX_TERM_MONTHS)


def planned_installments(loans: DataFrame) -> DataFrame:
    """Explode :func:`plannable_loans` into one row per loan and month, keeping the loan's columns.

    Principal is repaid in equal shares rounded down to cents, with the remainder added to the last
    installment. Interest is one month's interest on the opening balance.
    """
    installment_number = F.col("installment_number")
    principal = F.col("principal_amount")
    # Low-precision operands keep the decimal results exact.
    term = F.col("term_months").cast("decimal(3,0)")
    prior_count = (installment_number - 1).cast("decimal(3,0)")
    opening_balance = F.col("opening_balance")
    share = F.col("equal_share")
    return (
        repartition_by_key(plannable_loans(loans), "loan_id")
        .withColumn("equal_share", F.floor(principal / term, 2).cast(MONEY))
        .withColumn(
            "installment_number", F.explode(F.sequence(F.lit(1), "term_months"))
        )
        .withColumn("opening_balance", (principal - share * prior_count).cast(MONEY))
        .withColumns(
            {
                "due_date": F.add_months(
                    "origination_date", installment_number.cast("int")
                ),
                "principal_due": F.when(
                    installment_number == F.col("term_months"), opening_balance
                ).otherwise(share),
                "interest_due": monthly_interest(
                    opening_balance, F.col("annual_rate")
                ).cast(MONEY),
            }
        )
        .withColumn(
            "closing_balance", (opening_balance - F.col("principal_due")).cast(MONEY)
        )
    )


def amortization_schedule(loans: DataFrame) -> DataFrame:
    """Return each loan's full theoretical schedule, split into principal and interest."""
    amount_cols = (
        "opening_balance",
        "principal_due",
        "interest_due",
        "closing_balance",
    )
    return planned_installments(loans).select(
        "loan_id", "installment_number", "due_date", *amount_cols
    )


def schedule_reconciliation(
    loans: DataFrame, installments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the planned installments due by ``as_of`` whose billing is missing, duplicated or mismatched."""
    compared_cols = ("due_date", "principal_due", "interest_due")
    billed_df = installments.groupBy("loan_id", "installment_number").agg(
        F.count("*").alias("billed_rows"),
        sum_or_null("total_due").alias("billed_total"),
        *(F.min(name).alias(f"billed_{name}") for name in compared_cols),
    )

    def is_amount_mismatch(amount_col: str) -> Column:
        abs_diff = F.abs(F.col(f"billed_{amount_col}") - F.col(amount_col))
        return abs_diff.isNull() | (abs_diff > BILLING_TOLERANCE)

    finding = (
        F.when(F.col("billed_rows").isNull(), "missing")
        .when(F.col("billed_rows") > 1, "repeated")
        .when(F.col("billed_due_date") != F.col("due_date"), "date_differs")
        .when(
            is_amount_mismatch("principal_due") | is_amount_mismatch("interest_due"),
            "amount_differs",
        )
    )
    planned_df = amortization_schedule(loans).filter(
        F.col("due_date") <= as_of_date(as_of)
    )
    findings_df = planned_df.join(
        billed_df, ["loan_id", "installment_number"], "left"
    ).select(
        "loan_id",
        "installment_number",
        finding.alias("finding"),
        or_zero("billed_rows").alias("billed_rows"),
        (F.col("principal_due") + F.col("interest_due")).alias("planned_total"),
        "billed_total",
    )
    return findings_df.filter(F.col("finding").isNotNull())


def expected_collections(
    loans: DataFrame, installments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Forecast the monthly principal and interest due on active loans after ``as_of``."""
    delinquent_df = (
        installments.filter(F.col("installment_status") == "LATE")
        .select("loan_id", F.lit("DELINQUENT").alias("portfolio_status"))
        .distinct()
    )
    active_df = loans.filter(F.col("loan_status") == "ACTIVE").join(
        delinquent_df, "loan_id", "left"
    )
    totals_df = (
        planned_installments(active_df.fillna({"portfolio_status": "CURRENT"}))
        .filter(F.col("due_date") > as_of_date(as_of))
        .groupBy(
            month_start("due_date").alias("due_month"),
            "product_type",
            "portfolio_status",
        )
        .agg(
            F.count("*").alias("loan_count"),
            total("principal_due").alias("expected_principal"),
            total("interest_due").alias("expected_interest"),
            total("closing_balance").alias("remaining_principal"),
        )
    )
    return totals_df.withColumn("due_month", month_cohort("due_month"))


def early_payoffs(loans: DataFrame, prepayments: DataFrame) -> DataFrame:
    """Compute the principal prepaid, months saved and interest lost for each loan with prepayments.

    A positive prepayment counts if it falls between origination and the last due date, and is applied to the
    first installment due on or after it. Planned principal is unchanged, so the recalculated balance is the planned
    balance minus cumulative prepayments, floored at 0. Any amount above the remaining balance is reported as excess.
    """
    prepaid_on = F.col("prepaid_on")
    start = F.col("origination_date")
    aggs = F.sum("prepayment_count").alias("prepayment_count"), total("prepaid").alias(
        "prepaid"
    )
    positive_df = prepayments.filter(F.col("prepaid_amount") > 0).withColumnRenamed(
        "prepaid_amount", "prepaid"
    )
    # Pre-aggregate to at most one row per loan and calendar day, however many prepayments a loan has.
    daily_df = (
        positive_df.withColumn("prepayment_count", F.lit(1))
        .groupBy("loan_id", prepaid_on)
        .agg(*aggs)
    )
    months = month_number(prepaid_on) - month_number(start)
    installment_num = F.greatest(
        months + (prepaid_on > F.add_months(start, months)).cast("int"), F.lit(1)
    ).cast("long")
    loan_cols = (
        "loan_id",
        "origination_date",
        "principal_amount",
        "annual_rate",
        "term_months",
        "is_valid",
    )
    prepaid_loans_df = (
        daily_df.join(plannable_loans(loans), "loan_id")
        .filter((prepaid_on >= start) & (installment_num <= F.col("term_months")))
        .groupBy(*loan_cols, installment_num.alias("number"))
        .agg(*aggs)
        .groupBy(*loan_cols)
        .agg(
            *aggs,
            F.map_from_entries(F.collect_list(F.struct("number", "prepaid"))).alias(
                "by_installment"
            ),
        )
    )

    prepayment = or_zero(F.try_element_at("by_installment", "installment_number"))
    prior_rows = (
        Window.partitionBy("loan_id")
        .orderBy("installment_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    balance = floor_at_zero(
        F.col("opening_balance")
        - or_zero(F.sum(prepayment).over(prior_rows).cast(MONEY_TOTAL))
    )
    remaining_balance = floor_at_zero(F.col("replayed") - F.col("principal_due"))
    principal_prepaid = total(F.least(prepayment, remaining_balance))
    is_paid_off = prepayment >= remaining_balance
    adjusted_interest = monthly_interest(F.col("replayed"), F.col("annual_rate"))
    return (
        planned_installments(prepaid_loans_df)
        .withColumn("replayed", balance.cast(MONEY))
        .groupBy("loan_id", "prepayment_count")
        .agg(
            principal_prepaid.alias("principal_prepaid"),
            (total(prepayment) - principal_prepaid)
            .cast(MONEY_TOTAL)
            .alias("excess_prepaid"),
            F.min(F.when(is_paid_off, F.col("due_date"))).alias("payoff_date"),
            (F.count_if(is_paid_off) - 1).alias("months_saved"),
            total("interest_due").alias("planned_interest"),
            total(F.col("interest_due") - adjusted_interest).alias("interest_lost"),
        )
    )
