"""Credit scoring: estimate each loan's probability of default from features known at origination."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.models.scoring import clamp, evaluate_predictions, fit_predict_probability
from loanbook.reports.disbursements import disbursed_loans
from loanbook.sources.scratch import materialize

_NUMERIC_FEATURES = ("principal_amount", "annual_rate", "term_months", "monthly_income")
_CATEGORICAL_FEATURES = ("product_type", "segment", "city")


def default_risk_scores(
    loans: DataFrame, customers: DataFrame, train_before: date
) -> DataFrame:
    """Score the valid loans of valid customers, training only on loans originated before ``train_before``."""
    examples = materialize(
        disbursed_loans(loans, customers).select(
            "loan_id",
            (F.col("origination_date") < train_before).alias("is_training"),
            (F.col("loan_status") == "DEFAULT").alias("is_default"),
            *(F.col(name).cast("double") for name in _NUMERIC_FEATURES),
            *_CATEGORICAL_FEATURES,
        )
    )
    principal, rate, term, income = map(F.col, _NUMERIC_FEATURES)
    first_installment = principal / term + principal * rate / 12
    # Monetary amounts are used only in ratios, so the model is independent of the currency's scale.
    numeric_features = {
        "rate_points": clamp(rate, 0, 0.5) * 20,
        "log_term": F.log2(clamp(term, 1, 120)),
        "log_burden": clamp(F.log2(first_installment / income), -7, 1),
        "burden": clamp(first_installment / income, 0, 1) * 5,
    }
    scored = fit_predict_probability(
        examples.filter("is_training"),
        examples,
        "is_default",
        numeric_features,
        _CATEGORICAL_FEATURES,
    )
    return scored.select(
        "loan_id",
        "is_training",
        "is_default",
        F.col("probability").alias("default_probability"),
    )


def evaluate_default_risk(scores: DataFrame) -> DataFrame:
    """Evaluate the scores on the holdout loans.

    The most recent loans have not had time to default, so the observed default rate lags the predicted one.
    """
    return evaluate_predictions(
        scores.filter(~F.col("is_training")), "default_probability", "is_default"
    )
