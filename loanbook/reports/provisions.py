"""Risk grades and loss provisions for regulatory reporting."""

import csv
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import as_of_date, days_between
from loanbook.functions.money import floor_at_zero, or_zero, total
from loanbook.operators.joins import lookup
from loanbook.operators.ranking import keep_first
from loanbook.reports.portfolio import installments_with_paid
from loanbook.schemas import MONEY_TOTAL
from loanbook.sources.scratch import materialize
from loanbook.staging.loans import filter_open_loans


@dataclass(frozen=True)
class Grade:
    """A risk category with its minimum days past due and its principal and interest provision rates."""

    name: str
    from_days: int
    principal_rate: Decimal
    interest_rate: Decimal


# A typical five-grade regulatory scale for consumer credit, ordered from lowest to highest risk.
# Pass your own jurisdiction's scale for regulatory filings.
CONSUMER_SCALE = (
    Grade("A", 0, Decimal("0.01"), Decimal("0.01")),
    Grade("B", 31, Decimal("0.032"), Decimal("0.032")),
    Grade("C", 61, Decimal("0.20"), Decimal("1")),
    Grade("D", 91, Decimal("0.50"), Decimal("1")),
    Grade("E", 181, Decimal("1"), Decimal("1")),
)


def parse_scale(lines: Iterable[str]) -> list[Grade]:
    """Parse a risk scale from CSV lines whose header matches the :class:`Grade` fields."""
    return [
        Grade(
            row["name"],
            int(row["from_days"]),
            Decimal(row["principal_rate"]),
            Decimal(row["interest_rate"]),
        )
        for row in csv.DictReader(lines)
    ]


def regulatory_provisions(
    book: Book, as_of: date | None = None, scale: Sequence[Grade] = CONSUMER_SCALE
) -> DataFrame:
    """Grade every valid open loan and compute the provision on its principal and interest.

    ``own_category`` is based on the days past due of the loan's oldest installment with an unpaid
    balance; loans in default get the worst grade. ``risk_category`` determines the provision rates
    and is the worst ``own_category`` among the borrower's open loans.
    """
    scale = sorted(scale, key=lambda grade: grade.from_days)
    if not scale or scale[0].from_days != 0:
        raise ValueError("a scale must begin at 0 days past due")
    index_by_days = sum(
        (F.col("days_past_due") >= grade.from_days).cast("int") for grade in scale[1:]
    )
    grade_index = F.when(F.col("loan_status") == "DEFAULT", len(scale) - 1).otherwise(
        index_by_days
    )
    graded_loans = materialize(
        _exposures(book, as_of).withColumn("own_step", grade_index)
    )
    borrowers = (
        graded_loans.groupBy("customer_id")
        .agg(F.max("own_step").alias("step"))
        .join(book.customers.select("customer_id", "segment"), "customer_id", "left")
    )

    def get_grade_attr(attribute: str, index_col: str = "step") -> Column:
        return F.lit([getattr(grade, attribute) for grade in scale])[F.col(index_col)]

    principal_provision = F.round(
        F.col("principal_outstanding") * get_grade_attr("principal_rate"), 2
    )
    interest_provision = F.round(
        F.col("interest_outstanding") * get_grade_attr("interest_rate"), 2
    )
    return lookup(graded_loans, borrowers, "customer_id").select(
        "loan_id",
        "customer_id",
        "segment",
        "product_type",
        "days_past_due",
        get_grade_attr("name", "own_step").alias("own_category"),
        get_grade_attr("name").alias("risk_category"),
        "principal_outstanding",
        "interest_outstanding",
        principal_provision.cast(MONEY_TOTAL).alias("principal_provision"),
        interest_provision.cast(MONEY_TOTAL).alias("interest_provision"),
        (principal_provision + interest_provision).cast(MONEY_TOTAL).alias("provision"),
    )


def collateral_cover(appraisals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the count and total value of each loan's collateral assets on the as-of date.

    Uses each asset's latest valid appraisal up to that date, breaking ties by highest ``appraisal_id``.
    That appraisal may release the asset (a value of 0) or pledge it to another loan.
    """
    valid = appraisals.dropna(subset=["collateral_id"]).filter(
        F.col("appraised_value") >= 0
    )
    valid_as_of = valid.filter(F.col("appraised_on") <= as_of_date(as_of))
    latest = keep_first(
        valid_as_of, ["collateral_id"], [F.desc("appraised_on"), F.desc("appraisal_id")]
    )
    pledged = latest.filter(F.col("appraised_value") > 0).groupBy("loan_id")
    return pledged.agg(
        F.count("*").alias("asset_count"),
        total("appraised_value").alias("collateral_value"),
    )


def secured_provisions(
    book: Book, appraisals: DataFrame, rules: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each valid open loan's provision under regulatory ``rules``, at a lower rate for secured exposure.

    Exposure is unpaid principal plus unpaid interest due. Each loan gets the highest band its days past due
    reach. If a band has multiple rules, the highest ``rule_id`` applies. Loans below every band have a null
    grade and provision.
    """
    exposure = (F.col("principal_outstanding") + F.col("interest_outstanding")).cast(
        MONEY_TOTAL
    )
    loans = materialize(
        _exposures(book, as_of).select(
            "loan_id", "days_past_due", exposure.alias("exposure")
        )
    )
    rule = F.struct(
        "min_days_late", "rule_id", "grade", "secured_rate", "unsecured_rate"
    )
    # The lookup stays small: one row per band and per distinct days past due, bounded by the date range.
    thresholds = rules.groupBy(F.col("min_days_late").alias("days_past_due")).agg(
        F.max(rule).alias("rule")
    )
    distinct_days = thresholds.join(
        loans.select("days_past_due").distinct(), "days_past_due", "full"
    )
    rule_lookup = distinct_days.withColumn(
        "rule", F.max("rule").over(Window.orderBy("days_past_due"))
    )

    secured = F.least("exposure", or_zero("collateral_value"))
    provision = _apply_rate(secured, "rule.secured_rate") + _apply_rate(
        F.col("exposure") - secured, "rule.unsecured_rate"
    )
    return (
        loans.join(F.broadcast(rule_lookup), "days_past_due")
        .join(collateral_cover(appraisals, as_of), "loan_id", "left")
        .select(
            "loan_id",
            "days_past_due",
            "rule.grade",
            "exposure",
            or_zero("asset_count").alias("asset_count"),
            or_zero("collateral_value").alias("collateral_value"),
            secured.alias("secured_exposure"),
            F.round(provision, 2).cast(MONEY_TOTAL).alias("provision"),
        )
    )


def _apply_rate(amount: Column, rate_col: str) -> Column:
    # Cast to narrower decimals so the product does not lose precision.
    return amount.cast("decimal(24,2)") * F.col(rate_col).cast("decimal(12,9)")


def _exposures(book: Book, as_of: date | None) -> DataFrame:
    """Compute each open loan's outstanding principal, billed or unbilled, and unpaid interest due."""
    cutoff_date = as_of_date(as_of)
    billed = book.installments.filter(F.col("total_due") > 0)
    interest_due = floor_at_zero(F.col("interest_due"))
    interest_paid = F.least("paid", interest_due)
    principal_paid = F.least(
        F.col("paid") - interest_paid, floor_at_zero(F.col("principal_due"))
    )
    per_loan = (
        installments_with_paid(
            billed, book.payments.filter(F.col("payment_date") <= cutoff_date)
        )
        .groupBy("loan_id")
        .agg(
            F.min(F.when(F.col("balance") > 0, F.col("due_date"))).alias(
                "unpaid_since"
            ),
            total(principal_paid).alias("principal_paid"),
            total(
                interest_due - interest_paid, where=F.col("due_date") <= cutoff_date
            ).alias("interest_unpaid"),
        )
    )
    principal_outstanding = floor_at_zero(
        F.col("principal_amount") - or_zero("principal_paid")
    )
    return (
        filter_open_loans(book.loans)
        .join(per_loan, "loan_id", "left")
        .select(
            "loan_id",
            "customer_id",
            "product_type",
            "loan_status",
            or_zero(floor_at_zero(days_between(cutoff_date, "unpaid_since"))).alias(
                "days_past_due"
            ),
            principal_outstanding.cast(MONEY_TOTAL).alias("principal_outstanding"),
            or_zero("interest_unpaid").alias("interest_outstanding"),
        )
    )
