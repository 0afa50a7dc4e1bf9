"""Cluster customers by payment behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import days_between
from loanbook.models.scoring import clamp
from loanbook.operators.joins import lookup
from loanbook.reports.cash import applied_payments, is_late
from loanbook.sources.scratch import materialize
from loanbook.staging.validity import filter_valid

NUM_PAYER_CLUSTERS = 4
MIN_PAYMENTS = 3
# Clamp delays to this range so a single outlier date doesn't dominate a customer's average.
DELAY_RANGE = (-30, 90)
PAYER_FEATURES = ("late_share", "mean_delay", "partial_share")


def build_payer_features(book: Book) -> DataFrame:
    """Compute late share, mean delay and partial share for customers with at least ``MIN_PAYMENTS`` payments."""
    dated_payments = applied_payments(book.payments, book.installments).filter(
        F.col("payment_date").isNotNull()
    )
    payment_count = F.count("*")
    return (
        lookup(
            dated_payments,
            filter_valid(book.loans).select("loan_id", "customer_id"),
            "loan_id",
        )
        .groupBy("customer_id")
        .agg(
            payment_count.alias("payment_count"),
            (F.count_if(is_late()) / payment_count).alias("late_share"),
            F.avg(clamp(days_between("payment_date", "due_date"), *DELAY_RANGE)).alias(
                "mean_delay"
            ),
            (
                F.count_if(F.col("payment_amount") < F.col("total_due")) / payment_count
            ).alias("partial_share"),
        )
        .filter(F.col("payment_count") >= MIN_PAYMENTS)
    )


def payer_clusters(
    book: Book, num_clusters: int = NUM_PAYER_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id`` to the output of :func:`build_payer_features`. Cluster 0 is the most punctual."""
    features = materialize(build_payer_features(book))
    stats = features.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name), F.max(name) - F.min(name))
            for name in PAYER_FEATURES
        )
    )
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, value_range) in zip(PAYER_FEATURES, stats.first())
        if value_range
    ]
    if not standardized:
        return features.withColumn("cluster_id", F.lit(0).cast("long"))

    vectorized = features.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.01).fit(vectorized)
    centers = [tuple(center) for center in model.clusterCenters()]
    center_ranks = F.lit([sorted(centers).index(center) for center in centers])
    cluster_id = center_ranks[F.col("prediction")].cast("long")
    return model.transform(vectorized).select(
        *features.columns, cluster_id.alias("cluster_id")
    )
