"""Train and evaluate binary classifiers."""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import or_zero, ratio
from loanbook.sources.tables import Table

log = logging.getLogger(__name__)

# Feature hashing avoids collecting a vocabulary and needs no special handling for unseen categories.
CATEGORY_HASH_BUCKETS = 256
# L2 regularization strength, as an equivalent sample size. Shrinks rare categories toward the mean.
PRIOR_STRENGTH = 30
# Probabilities that agree to this many decimals count as tied in the ROC curve.
ROC_DIGITS = 5


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def fit_predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numeric_features: dict[str, Column],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add a ``probability`` column to ``scoring_df``.

    Scale ``numeric_features`` to a range of a few units; nulls are filled with 0. If the training set has
    only one class, every row gets its positive rate. If it is empty, every row gets 0.
    """

    def with_features(df: DataFrame) -> DataFrame:
        filled = df.withColumns(
            {
                name: or_zero(value.cast("double"))
                for name, value in numeric_features.items()
            }
        )
        hasher = FeatureHasher(
            numFeatures=CATEGORY_HASH_BUCKETS,
            inputCols=list(categorical_cols),
            outputCol="categories",
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_features, "categories"], outputCol="features"
        )
        return assembler.transform(hasher.transform(filled))

    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            "probability", F.lit(num_positives / max(num_rows, 1))
        )

    regression = GeneralizedLinearRegression(
        family="binomial",
        predictionCol="probability",
        regParam=PRIOR_STRENGTH
        * num_rows
        / (num_positives * (num_rows - num_positives)),
        tol=1e-4,
    )
    examples = (
        with_features(train_df)
        .select("features", F.col(label_col).cast("double").alias("label"))
        .persist()
    )
    try:
        model = regression.fit(examples)
    finally:
        examples.unpersist()
    # Round for reproducibility: the trailing digits depend on task completion order.
    return model.transform(with_features(scoring_df)).select(
        *scoring_df.columns, F.round("probability", 9).alias("probability")
    )


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of ranking and calibration metrics for the predictions with a known label."""
    label = F.col(label_col)
    probability = F.col(probability_col)
    # Bin by rounded probability to bound the size of the unpartitioned window, regardless of input size.
    bins = (
        predictions.filter(label.isNotNull())
        .groupBy(F.round(probability, ROC_DIGITS).alias("step"))
        .agg(
            F.count_if(label).alias("yes"),
            F.count_if(~label).alias("no"),
            F.sum(probability).alias("predicted"),
            F.sum(F.pow(probability - label.cast("double"), 2)).alias("squared_error"),
        )
        .withColumn(
            "outranked", F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
        )
    )
    positives = or_zero(F.sum("yes"))
    negatives = or_zero(F.sum("no"))
    return bins.agg(
        (positives + negatives).alias("examples"),
        positives.alias("positives"),
        ratio(positives, positives + negatives).alias("observed_rate"),
        ratio(F.sum("predicted"), positives + negatives).alias("mean_probability"),
        ratio(F.sum("squared_error"), positives + negatives).alias("brier_score"),
        ratio(
            F.sum(F.col("yes") * F.col("outranked")),
            positives.cast("double") * negatives,
        ).alias("roc_auc"),
    )


def record_score_quality(table: Table, metrics_df: DataFrame) -> None:
    """Save and log the metrics from :func:`evaluate_predictions`, as a warning if ROC AUC is 0.5 or lower."""
    table.replace(metrics_df)
    metrics = table.read().first().asDict()
    is_low_auc = metrics["roc_auc"] is not None and metrics["roc_auc"] <= 0.5
    log.log(
        logging.WARNING if is_low_auc else logging.INFO,
        "quality on unseen rows, in %s: %s",
        table.path,
        metrics,
    )
