"""Forecast daily collections from scheduled installments and recent payment behaviour."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import as_of_date
from loanbook.functions.money import or_zero, ratio, total
from loanbook.operators.changes import union_all
from loanbook.reports.cash import applied_payments

HORIZON_DAYS = 28
TRAINING_DAYS = 112
# Payments within this range of days relative to the due date are attributed to the installment.
LAG_RANGE = (-21, 45)


def collections_forecast(
    installments: DataFrame,
    payments: DataFrame,
    cutoffs: Sequence[date],
    as_of: date | None = None,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Forecast collections for the four weeks after each cutoff, using only payments dated up to that cutoff.

    The ``training_days`` up to a cutoff are used to estimate the collection rate at each lag from the due date, by
    weekday and installment size. These rates are applied to the installments due around each forecast date.
    Unattributed cash is forecast at its weekday mean. Dates up to ``as_of`` also include the actual
    amount, so an earlier cutoff serves as a backtest.
    """
    offset_range = (1 - training_days, HORIZON_DAYS)

    def is_near_cutoff(column: str, start_offset: int, end_offset: int) -> Column:
        periods = (
            (cutoff + timedelta(start_offset), cutoff + timedelta(end_offset))
            for cutoff in cutoffs
        )
        return reduce(or_, (F.col(column).between(*period) for period in periods))

    size_bucket = F.when(F.col("total_due") > 0, F.floor(F.log10("total_due")))
    lag = F.datediff("payment_date", "due_date")
    is_attributed = size_bucket.isNotNull() & lag.between(*LAG_RANGE)
    daily_cash = (
        applied_payments(
            payments.filter(is_near_cutoff("payment_date", *offset_range)), installments
        )
        .withColumns(
            {
                "size": F.when(is_attributed, size_bucket),
                "lag": F.when(is_attributed, lag),
            }
        )
        .groupBy(F.col("payment_date").alias("day"), "size", "lag")
        .agg(F.sum("payment_amount").alias("cash"))
    )
    daily_billed = (
        installments.filter(
            size_bucket.isNotNull()
            & is_near_cutoff(
                "due_date",
                offset_range[0] - LAG_RANGE[1],
                offset_range[1] - LAG_RANGE[0],
            )
        )
        .groupBy("due_date", size_bucket.alias("size"))
        .agg(F.sum("total_due").cast("double").alias("billed"))
        .withColumn("lag", F.explode(F.sequence(*map(F.lit, LAG_RANGE))))
        .select(
            F.date_add("due_date", F.col("lag")).alias("day"), "size", "lag", "billed"
        )
    )

    cutoff, day = F.col("cutoff_date"), F.col("day")
    exploded_cutoffs = F.explode(F.lit(sorted(set(cutoffs)))).alias("cutoff_date")
    amounts_by_cutoff = (
        union_all([daily_cash, daily_billed])
        .select("*", exploded_cutoffs)
        .filter(F.datediff(day, cutoff).between(*offset_range))
    )
    # Billing one unit per day makes the unattributed rate a daily mean, and gives days without activity a row.
    calendar = (
        installments.sparkSession.range(1)
        .select(exploded_cutoffs)
        .withColumn("offset", F.explode(F.sequence(*map(F.lit, offset_range))))
        .select(
            cutoff,
            F.date_add(cutoff, F.col("offset")).alias("day"),
            F.lit(1.0).alias("billed"),
        )
    )

    def sum_training_period(amount_column: str) -> Column:
        segment_window = Window.partitionBy(cutoff, "size", "lag", F.dayofweek(day))
        return F.sum(F.when(day <= cutoff, F.col(amount_column))).over(segment_window)

    return (
        union_all([amounts_by_cutoff, calendar])
        .withColumn(
            "share", ratio(sum_training_period("cash"), sum_training_period("billed"))
        )
        .filter(day > cutoff)
        .groupBy(cutoff, day.alias("forecast_date"))
        .agg(
            or_zero(F.sum(F.col("billed") * F.col("share"))).alias("forecast_amount"),
            total("cash").alias("actual_amount"),
        )
        .withColumn(
            "actual_amount",
            F.when(F.col("forecast_date") <= as_of_date(as_of), F.col("actual_amount")),
        )
    )
