"""Data quality monitoring for the incoming payment stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import utc_date
from loanbook.operators.joins import join_with_parent_flag
from loanbook.schemas import COUNT, DAY, PAYMENT_STATUSES, columns
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.payments import has_positive_amount, known_installment_ids
from loanbook.streaming.feed import PaymentStream
from loanbook.streaming.lookups import MaterializedLookup


def _headings() -> dict[str, Column]:
    """Map each metric name to the condition for the raw payments it counts."""
    return {
        "row_count": F.lit(True),
        "null_ids": F.col("payment_id").isNull(),
        "bad_amounts": ~has_positive_amount().eqNullSafe(True),
        "null_channels": F.col("payment_channel").isNull(),
        "bad_statuses": ~F.col("payment_status")
        .isin(*PAYMENT_STATUSES)
        .eqNullSafe(True),
        "unknown_installments": ~F.col("has_installment"),
        "unknown_loans": ~F.col("has_loan"),
        "before_origination": F.col("payment_date") < F.col("origination_date"),
    }


class LoadQualityStream(PaymentStream):
    """Counts data quality and referential integrity violations per UTC load date, including duplicate raw rows."""

    name = "load_quality"

    def __init__(
        self, warehouse: Warehouse, raw_installments: DataFrame, staged_loans: DataFrame
    ):
        super().__init__(warehouse)
        self._installment_ids = MaterializedLookup(
            known_installment_ids(raw_installments), "installment_id"
        )
        self._loans = MaterializedLookup(
            staged_loans.select("loan_id", "origination_date"), "loan_id"
        )
        self._headings = _headings()
        self.table = warehouse.mart(self.name).create(
            columns(load_date=DAY, **dict.fromkeys(self._headings, COUNT))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_with_parent_flag(
            batch_df,
            self._installment_ids.needed_by(batch_df),
            "installment_id",
            "has_installment",
        )
        enriched_df = join_with_parent_flag(
            enriched_df, self._loans.needed_by(batch_df), "loan_id", "has_loan"
        )
        counts = enriched_df.select(
            utc_date("loaded_at").alias("load_date"),
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in self._headings.items()
            ),
        )
        totals = (
            counts.unionByName(self.table.read())
            .groupBy("load_date")
            .agg(*(F.sum(name).alias(name) for name in self._headings))
        )
        # The counts and the batch tag are committed atomically, so a replayed batch is skipped.
        self.table.replace(totals, self.batch_tag(batch_id))

    def result(self) -> DataFrame:
        return self.table.read()
