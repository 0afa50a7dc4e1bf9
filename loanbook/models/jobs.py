"""Job entry points for the models. The input folder is either a warehouse or an initial data delivery.

Holdout metrics are written to the warehouse at ``root``, which defaults to a scratch warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.models import default_risk, forecast, fraud, late_payment, payer_types
from loanbook.models.scoring import record_score_quality
from loanbook.operators.changes import union_all
from loanbook.periods import (
    BOOK_DATE,
    CREDIT_SCORE_SPLIT,
    FORECAST_BACKTEST,
    LATE_SCORE_SPLIT,
)
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.layer import open_raw, open_staged

DEFAULT_RISK_QUALITY = "default_risk_quality"
LATE_PAYMENT_QUALITY = "late_payment_quality"


def default_risk_scores(
    spark: SparkSession,
    folder: str,
    train_before: date = CREDIT_SCORE_SPLIT,
    root: str | None = None,
) -> DataFrame:
    """Predict each loan's probability of default at origination and save holdout metrics for later loans."""
    book = open_staged(spark, folder)
    scores = default_risk.default_risk_scores(book.loans, book.customers, train_before)
    record_score_quality(
        Warehouse.at(spark, root).mart(DEFAULT_RISK_QUALITY),
        default_risk.evaluate_default_risk(scores),
    )
    return scores


def late_payment_scores(
    spark: SparkSession,
    folder: str,
    score_from: date = LATE_SCORE_SPLIT,
    as_of: date | None = BOOK_DATE,
    root: str | None = None,
) -> DataFrame:
    """Predict the late-payment probability of recent and upcoming installments and save holdout metrics."""
    scores = late_payment.late_payment_scores(
        open_staged(spark, folder), score_from, as_of
    )
    record_score_quality(
        Warehouse.at(spark, root).mart(LATE_PAYMENT_QUALITY),
        late_payment.evaluate_late_payments(scores),
    )
    return scores


def model_quality(
    spark: SparkSession,
    folder: str,
    as_of: date | None = BOOK_DATE,
    root: str | None = None,
) -> DataFrame:
    """Run the default-risk and late-payment models and return their holdout ranking and calibration metrics."""
    warehouse = Warehouse.at(spark, root)
    default_risk_scores(spark, folder, root=warehouse.root)
    late_payment_scores(spark, folder, as_of=as_of, root=warehouse.root)
    tables = {
        "default_risk": DEFAULT_RISK_QUALITY,
        "late_payment": LATE_PAYMENT_QUALITY,
    }
    return union_all(
        warehouse.mart(name).read().select(F.lit(model).alias("model"), "*")
        for model, name in tables.items()
    )


def payer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four types by payment behavior."""
    return payer_types.payer_clusters(open_staged(spark, folder))


def collections_forecast(
    spark: SparkSession,
    folder: str,
    backtest: date = FORECAST_BACKTEST,
    as_of: date = BOOK_DATE,
) -> DataFrame:
    """Forecast daily collections for the four weeks after ``as_of`` and after the earlier ``backtest`` date."""
    book = open_staged(spark, folder)
    return forecast.collections_forecast(
        book.installments, book.payments, [backtest, as_of], as_of
    )


def payment_fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all payments by fraud score and list the reasons for each score."""
    return fraud.payment_fraud_scores(
        open_staged(spark, folder), open_raw(spark, folder).payments
    )
