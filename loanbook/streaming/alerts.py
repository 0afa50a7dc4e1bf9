"""Payment lifecycle alerts: payments reversed after confirmation, or pending for too long.

Spark's state store holds an aggregate for every payment: the earliest load time of the initial status, and
the distinct load times of the statuses that may follow it. A micro-batch updates and re-evaluates only the
aggregates of its own payments. There is no watermark, so a late row can correct an alert as well as raise one.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import EPOCH, MICROS_PER_HOUR, micros_between, to_instant
from loanbook.operators.changes import drop_null_keys, upsert
from loanbook.operators.joins import KeySet
from loanbook.schemas import COUNT, FLAG, INSTANT, MONEY, TEXT, columns
from loanbook.sources.scratch import cached
from loanbook.sources.tables import Table
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.payments import (
    has_positive_amount,
    compute_watermark,
    filter_after_watermark,
)
from loanbook.streaming.feed import PaymentStream

PENDING_LIMIT = timedelta(hours=72)

REVERSED_AMOUNTS = columns(payment_id=TEXT, reversed_at=INSTANT, reversed_amount=MONEY)
REVERSALS = columns(
    payment_id=TEXT,
    confirmed_at=INSTANT,
    reversed_at=INSTANT,
    reversed_amount=MONEY,
    hours_to_reversal=COUNT,
)
PENDING_PERIODS = columns(
    payment_id=TEXT,
    pending_since=INSTANT,
    resolved_at=INSTANT,
    outcome=TEXT,
    is_overdue=FLAG,
)

_MICROSECOND = timedelta(microseconds=1)


def status_events(raw_payments: DataFrame) -> DataFrame:
    """Return the raw payment rows that have an ID, a positive amount and a load time."""
    return filter_after_watermark(drop_null_keys(raw_payments, "payment_id")).filter(
        has_positive_amount()
    )


def _if_status(value: Column, *statuses: str) -> Column:
    return F.when(F.col("payment_status").isin(*statuses), value)


@contextmanager
def _materialized_summaries(summaries: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch's aggregates, since each action on the batch would otherwise update the state again."""
    with cached(summaries) as cached_df:
        # Spark disables adaptive query execution in the stream's session because of the stateful operator.
        conf = cached_df.sparkSession.conf
        aqe_key = "spark.sql.adaptive.enabled"
        original_value = conf.get(aqe_key)
        conf.set(aqe_key, True)
        try:
            yield cached_df
        finally:
            conf.set(aqe_key, original_value)


class ReversalAlertStream(PaymentStream):
    """Maintains one alert per payment that was reversed after being confirmed.

    Reversal amounts are aggregated under separate state keys, one per payment and load time. A payment's
    state therefore grows at most with its number of loads, never with its number of rows.
    """

    name = "reversal_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._amounts = Table(
            warehouse.spark, self.own_path("amounts"), "payment_id"
        ).create(REVERSED_AMOUNTS)
        self.alerts = warehouse.keyed_mart(self.name, "payment_id").create(REVERSALS)

    def summarize(self, payments: DataFrame) -> DataFrame:
        loaded_at = F.col("loaded_at")
        reversal_time = _if_status(loaded_at, "REVERSED")
        events = status_events(payments).withColumn(
            "load", F.explode(F.array_distinct(F.array(F.lit(None), reversal_time)))
        )
        return events.groupBy("payment_id", "load").agg(
            F.min(_if_status(loaded_at, "CONFIRMED")).alias("confirmed_at"),
            F.collect_set(reversal_time).alias("reversals"),
            F.max("payment_amount").alias("amount"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = self.batch_tag(batch_id)
        reversed_at = F.array_min(
            F.filter("reversals", lambda ts: ts > F.col("confirmed_at"))
        )
        hours = F.call_function(
            "div", micros_between("reversed_at", "confirmed_at"), F.lit(MICROS_PER_HOUR)
        )
        with _materialized_summaries(
            batch_df.filter(F.size("reversals") > 0).withColumn(
                "reversed_at", reversed_at
            )
        ) as summaries:
            amounts_by_load = summaries.filter(F.col("load").isNotNull()).select(
                "payment_id", "load", "amount"
            )
            self._amounts.append(
                amounts_by_load.toDF(*REVERSED_AMOUNTS.names).hint("rebalance"), tag
            )
            reversed_df = summaries.filter(F.col("reversed_at").isNotNull())
            alerts = (
                reversed_df.join(
                    self._amounts.read(only=KeySet(reversed_df, "payment_id")),
                    ["payment_id", "reversed_at"],
                )
                .groupBy("payment_id", "confirmed_at", "reversed_at")
                .agg(F.max("reversed_amount").alias("reversed_amount"))
            )
            self.alerts.upsert(
                alerts.withColumn("hours_to_reversal", hours).hint(
                    "rebalance", "payment_id"
                ),
                tag,
            )

    def growing_tables(self) -> list[Table]:
        return [self._amounts, self.alerts]

    def result(self) -> DataFrame:
        return self.alerts.read()


class PendingTimeoutStream(PaymentStream):
    """Maintains one row per payment that was ever pending, and alerts on those pending for longer than ``limit``.

    Event time is the latest load time across all payments, so a payment can time out without receiving new rows.
    An alert is retracted if a late row shows that the payment was resolved within the limit.
    """

    name = "pending_timeouts"

    def __init__(self, warehouse: Warehouse, limit: timedelta = PENDING_LIMIT):
        super().__init__(warehouse)
        self._limit = limit
        self.spells = warehouse.keyed_mart(self.name, "payment_id").create(
            PENDING_PERIODS
        )

    def summarize(self, payments: DataFrame) -> DataFrame:
        resolution = _if_status(
            F.struct("loaded_at", "payment_status"), "CONFIRMED", "REVERSED"
        )
        return (
            status_events(payments)
            .groupBy("payment_id")
            .agg(
                F.min(_if_status(F.col("loaded_at"), "PENDING")).alias("pending_since"),
                F.collect_set(resolution).alias("endings"),
                F.max("loaded_at").alias("last_seen"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_since = F.col("pending_since")
        resolution = F.array_min(
            F.filter("endings", lambda event: event.loaded_at >= pending_since)
        )
        resolution_cols = {
            "resolved_at": resolution.loaded_at,
            "outcome": F.coalesce(resolution.payment_status, F.lit("PENDING")),
        }
        with _materialized_summaries(
            batch_df.withColumns(resolution_cols).drop("endings")
        ) as summaries:
            previous_time = self.clock()
            current_time = max(previous_time, compute_watermark(summaries, "last_seen"))
            updates = summaries.filter(pending_since.isNotNull()).drop("last_seen")
            periods_to_check = upsert(
                self._expiring(previous_time, current_time), updates, "payment_id"
            )
            pending_micros = micros_between(
                F.coalesce("resolved_at", to_instant(current_time)), pending_since
            )
            tag = f"{self.batch_tag(batch_id)}-{(current_time - EPOCH) // _MICROSECOND}"
            self.spells.upsert(
                periods_to_check.withColumn(
                    "is_overdue", pending_micros > self._limit // _MICROSECOND
                ),
                tag,
            )

    def clock(self) -> datetime:
        """Return the event time up to which alerts have been raised, as stored in their commit tag."""
        return (
            EPOCH + int(self.spells.last_tag().rpartition("-")[2] or 0) * _MICROSECOND
        )

    def growing_tables(self) -> list[Table]:
        return [self.spells]

    def result(self) -> DataFrame:
        return self.spells.read().filter("is_overdue").drop("is_overdue")

    def _expiring(self, previous_time: datetime, current_time: datetime) -> DataFrame:
        """Return a superset of the open periods that time out between the two times. The filter is pushed down."""
        in_expiry_window = F.col("pending_since").between(
            to_instant(previous_time - self._limit),
            to_instant(current_time - self._limit),
        )
        candidates = self.spells.read_unmerged().filter(
            F.col("resolved_at").isNull() & in_expiry_window
        )
        return self.spells.read(only=KeySet(candidates, "payment_id")).drop(
            "is_overdue"
        )
