"""Monthly portfolio history, reconstructed from due dates and payment dates."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import (
    as_of_date,
    days_between,
    last_closed_month,
    month_end,
    month_number,
    ascending_sequence,
)
from loanbook.functions.money import or_zero, ratio, total
from loanbook.operators.joins import lookup
from loanbook.reports.arrears import (
    BAD_AFTER_DAYS,
    BANDS,
    LAST_BAND,
    arrears_band,
    installment_arrears,
)
from loanbook.reports.cash import applied_payments
from loanbook.schemas import MONEY_TOTAL
from loanbook.staging.validity import filter_valid

REPAID = "repaid"
STATES = (*BANDS, LAST_BAND, REPAID)
PROJECTED_MONTHS = 24


def loan_months(book: Book, since: date, as_of: date | None = None) -> DataFrame:
    """Return one row per valid loan and month end from ``since`` to ``as_of``, until the loan is repaid.

    A loan is repaid once its final installment has been billed and all installments are fully paid.
    """
    first_month = month_number(F.lit(since))
    last_month = last_closed_month(as_of)
    settled_month = F.coalesce(month_number("settled_date"), last_month + 1)
    overdue_months = ascending_sequence(
        F.greatest(month_number(F.date_add("due_date", 1)), first_month),
        F.least(settled_month - 1, last_month),
    )
    per_month = (
        installment_arrears(book.installments, book.payments, as_of)
        .withColumn("month", F.explode_outer(overdue_months))
        .groupBy("loan_id", "month")
        .agg(
            F.struct(
                F.count("*").alias("installments"), F.min("due_date").alias("since")
            ).alias("overdue"),
            F.max("installment_number").alias("last_number"),
            F.max(settled_month).alias("settled_month"),
        )
    )
    # Each loan's map is bounded by the number of months in the period, regardless of its installment count.
    overdue_entry = F.when(F.col("month").isNotNull(), F.struct("month", "overdue"))
    per_loan = per_month.groupBy("loan_id").agg(
        F.map_from_entries(F.collect_list(overdue_entry)).alias("overdue_by_month"),
        F.max("last_number").alias("last_number"),
        F.max("settled_month").alias("settled_month"),
    )

    start_month = F.greatest(month_number("origination_date"), first_month)
    repaid_month = F.when(
        F.col("last_number") >= F.col("term_months"),
        F.greatest("settled_month", start_month),
    )
    overdue = F.try_element_at("overdue_by_month", F.col("month"))
    return (
        filter_valid(book.loans)
        .join(per_loan, "loan_id", "left")
        .withColumn("repaid_month", repaid_month)
        .withColumn(
            "month",
            F.explode(
                ascending_sequence(start_month, F.least("repaid_month", last_month))
            ),
        )
        .withColumns({"month_end": month_end(F.col("month")), "overdue": overdue})
        .withColumns(
            {
                "days_past_due": or_zero(days_between("month_end", "overdue.since")),
                "overdue_installments": or_zero("overdue.installments"),
            }
        )
        .withColumn(
            "state",
            F.when(F.col("month") == F.col("repaid_month"), REPAID).otherwise(
                arrears_band(F.col("days_past_due"))
            ),
        )
    )


def loan_month_snapshots(
    book: Book, since: date, as_of: date | None = None
) -> DataFrame:
    """Return each valid loan's arrears state at every month end in the period."""
    return loan_months(book, since, as_of).select(
        "loan_id", "month_end", "state", "days_past_due", "overdue_installments"
    )


def _state_transitions(book: Book, since: date, as_of: date | None) -> DataFrame:
    """Return loan months with the previous month's state as ``from_state``, null in a loan's first month."""
    prev_state = F.lag("state").over(Window.partitionBy("loan_id").orderBy("month"))
    return (
        loan_months(book, since, as_of)
        .withColumn("from_state", prev_state)
        .withColumnRenamed("state", "to_state")
    )


def roll_rates(book: Book, since: date, as_of: date | None = None) -> DataFrame:
    """Compute the loan count, principal and roll rate for each state transition at each month end."""
    transitions = (
        _state_transitions(book, since, as_of)
        .filter(F.col("from_state").isNotNull())
        .groupBy("month_end", "from_state", "to_state")
        .agg(
            F.count("*").alias("loan_count"),
            total("principal_amount").alias("principal"),
        )
    )
    from_state_total = F.sum("loan_count").over(
        Window.partitionBy("month_end", "from_state")
    )
    return transitions.withColumn("roll_rate", ratio("loan_count", from_state_total))


def delinquency_projection(
    book: Book, since: date, as_of: date | None = None, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project monthly loan counts per state using a Markov chain of historical roll rates.

    A state with no observed outgoing or self-transitions is treated as absorbing. Assumes no new loans.
    """
    transitions = (
        _state_transitions(book, since, as_of)
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(F.col("month") == last_closed_month(as_of)).alias("present"),
        )
        .withColumn(
            "chance",
            ratio("loans", F.sum("loans").over(Window.partitionBy("from_state"))),
        )
    )
    # The transition matrix fits in a single row, with at most one entry per pair of states.
    transition_matrix = transitions.agg(
        F.sort_array(F.collect_list(F.struct(*transitions.columns))).alias("moves")
    )

    def sum_inflows(state: Column, weight: Callable[[Column], Column]) -> Column:
        incoming = F.filter("moves", lambda t: t["to_state"] == state)
        return F.aggregate(
            incoming, F.lit(0.0), lambda acc, t: acc + or_zero(weight(t))
        )

    def project_next_month(loan_counts: Column) -> Column:
        def project_count(state: Column, count: Column) -> Column:
            retained = F.when(
                F.exists("moves", lambda t: t["from_state"] == state), 0
            ).otherwise(count)
            return retained + sum_inflows(
                state, lambda t: loan_counts[t["from_state"]] * t["chance"]
            )

        return F.transform_values(loan_counts, project_count)

    states = F.lit(list(STATES))
    initial = F.map_from_arrays(
        states,
        F.transform(states, lambda state: sum_inflows(state, lambda t: t["present"])),
    )
    projections = F.aggregate(
        F.array_repeat(F.lit(0), months),
        F.array(initial),
        lambda acc, _: F.array_append(acc, project_next_month(F.element_at(acc, -1))),
    )
    return transition_matrix.select(
        F.posexplode(projections).alias("months_ahead", "loans")
    ).select(
        F.col("months_ahead").cast("long"),
        F.explode("loans").alias("state", "expected_loans"),
    )


def vintage_curves(book: Book, since: date, as_of: date | None = None) -> DataFrame:
    """Aggregate loans that have ever been over 30 days past due, by cohort and months on book."""
    per_loan = (
        loan_months(book, since, as_of)
        .groupBy("loan_id", "loan_cohort", "origination_date", "principal_amount")
        .agg(
            F.min(
                F.when(F.col("days_past_due") > BAD_AFTER_DAYS, F.col("month"))
            ).alias("bad_from")
        )
    )
    cohort_groups = per_loan.groupBy(
        F.col("loan_cohort").alias("cohort"),
        month_number("origination_date").alias("cohort_month"),
        "bad_from",
    ).agg(F.count("*").alias("loans"), F.sum("principal_amount").alias("principal"))

    months = ascending_sequence(
        F.greatest("cohort_month", month_number(F.lit(since))), last_closed_month(as_of)
    )
    is_bad = F.col("bad_from") <= F.col("month")
    return (
        cohort_groups.withColumn("month", F.explode(months))
        .groupBy("cohort", _months_on_book())
        .agg(
            F.sum("loans").alias("cohort_loans"),
            F.sum(F.when(is_bad, F.col("loans")).otherwise(0)).alias("bad_loans"),
            total("principal", where=is_bad).alias("bad_principal"),
        )
        .withColumn("bad_rate", ratio("bad_loans", "cohort_loans"))
    )


def cohort_recovery_curves(book: Book, as_of: date | None = None) -> DataFrame:
    """Compare cumulative collections with disbursed principal, by cohort and months on book."""
    cutoff_date = as_of_date(as_of)
    loans = (
        filter_valid(book.loans)
        .filter(F.col("origination_date") <= cutoff_date)
        .withColumn("cohort_month", month_number("origination_date"))
    )
    originations = loans.select("loan_id", "origination_date", "cohort_month")
    monthly_collections = (
        lookup(
            applied_payments(book.payments, book.installments), originations, "loan_id"
        )
        .filter(F.col("payment_date").between(F.col("origination_date"), cutoff_date))
        .groupBy("cohort_month", month_number("payment_date").alias("month"))
        .agg(F.sum("payment_amount").alias("cash"))
    )
    month_spine = (
        loans.groupBy(F.col("loan_cohort").alias("cohort"), "cohort_month")
        .agg(total("principal_amount").alias("cohort_principal"))
        .withColumn(
            "month", F.explode(F.sequence("cohort_month", month_number(cutoff_date)))
        )
    )
    running_total = F.sum(or_zero("cash")).over(
        Window.partitionBy("cohort", "cohort_month").orderBy("month")
    )
    return month_spine.join(
        monthly_collections, ["cohort_month", "month"], "left"
    ).select(
        "cohort",
        _months_on_book(),
        "cohort_principal",
        or_zero("cash").alias("collected"),
        running_total.cast(MONEY_TOTAL).alias("cumulative_collected"),
        ratio(running_total, "cohort_principal").alias("recovery_ratio"),
    )


def _months_on_book() -> Column:
    return (F.col("month") - F.col("cohort_month")).cast("long").alias("months_on_book")
