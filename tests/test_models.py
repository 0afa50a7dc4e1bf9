"""Model tests: accuracy on holdout data and checks for data leakage."""

import logging
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanbook.catalog import JOBS
from loanbook.models.default_risk import evaluate_default_risk, default_risk_scores
from loanbook.models.forecast import collections_forecast
from loanbook.models.fraud import payment_fraud_scores
from loanbook.models.late_payment import NOTICE_DAYS, late_payment_scores
from loanbook.models.payer_types import (
    PAYER_FEATURES,
    payer_clusters,
    build_payer_features,
)
from loanbook.periods import (
    BOOK_DATE,
    CREDIT_SCORE_SPLIT,
    FORECAST_BACKTEST,
    LATE_SCORE_SPLIT,
)
from loanbook.reports.collections import daily_collections
from loanbook.schemas import INSTALLMENTS, LOANS, PAYMENTS
from loanbook.staging.layer import open_materialized, stage_book
from tests.support.rows import (
    collect_by_key,
    make_installment,
    loan,
    make_payment,
    raw_book,
    staged_book,
)
from tests.support.sql import run_reference_query


@pytest.fixture(scope="module")
def large_book(spark, sample_data):
    return open_materialized(spark, str(sample_data / "sf0.1"))


@pytest.fixture(scope="module")
def small_book(spark, folders):
    return open_materialized(spark, folders["sample"])


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_default_risk_score_is_calibrated_and_ranks_holdout_loans(large_book):
    scores = default_risk_scores(
        large_book.loans, large_book.customers, CREDIT_SCORE_SPLIT
    )
    loans = (
        scores.join(large_book.loans.select("loan_id", "origination_date"), "loan_id")
        .toArrow()
        .to_pandas()
    )
    training = loans[loans.is_training]
    holdout = loans[~loans.is_training]
    seasoned = holdout[holdout.origination_date <= date(2025, 3, 31)]
    assert training.default_probability.mean() == pytest.approx(
        training.is_default.mean(), abs=0.002
    )
    assert roc_auc(seasoned.default_probability, seasoned.is_default) >= 0.64
    metrics = evaluate_default_risk(scores).first()
    assert metrics.roc_auc == pytest.approx(
        roc_auc(holdout.default_probability, holdout.is_default), abs=1e-4
    )


def test_holdout_labels_do_not_leak_into_default_risk_scores(small_book):
    is_holdout = F.col("origination_date") >= CREDIT_SCORE_SPLIT
    relabeled = small_book.loans.withColumn(
        "loan_status", F.when(is_holdout, "DEFAULT").otherwise(F.col("loan_status"))
    )
    before, after = (
        collect_by_key(
            default_risk_scores(loans, small_book.customers, CREDIT_SCORE_SPLIT),
            "default_probability",
        )
        for loans in (small_book.loans, relabeled)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    "statuses, share", [([], 0.0), (["ACTIVE"], 0.0), (["DEFAULT"], 1.0)]
)
def test_empty_or_single_class_training_set_falls_back_to_base_rate(
    spark, statuses, share
):
    training_loans = [
        loan("old", origination_date="2024-01-01", loan_status=status)
        for status in statuses
    ]
    book = staged_book(spark, loans=[*training_loans, loan("new", product_type=None)])
    scores = default_risk_scores(book.loans, book.customers, CREDIT_SCORE_SPLIT)
    assert set(collect_by_key(scores, "default_probability").values()) == {share}


@pytest.mark.parametrize(
    "score_from, as_of",
    [(date(2025, 2, 1), date(2025, 5, 31)), (LATE_SCORE_SPLIT, BOOK_DATE)],
)
def test_late_payment_score_ranks_holdout_installments(large_book, score_from, as_of):
    scores = late_payment_scores(large_book, score_from, as_of).toArrow().to_pandas()
    seasoned = scores[scores.due_date <= as_of - timedelta(30)]
    assert roc_auc(seasoned.late_probability, seasoned.was_late) >= 0.66


def test_late_payment_score_ignores_statuses_and_payments_after_notice_date(small_book):
    last_due_date = LATE_SCORE_SPLIT + timedelta(10)
    known_payments = small_book.payments.where(
        F.col("payment_date") <= last_due_date - timedelta(NOTICE_DAYS)
    )
    point_in_time_book = (
        small_book.with_table(PAYMENTS, known_payments)
        .with_table(LOANS, small_book.loans.drop("loan_status"))
        .with_table(INSTALLMENTS, small_book.installments.drop("installment_status"))
    )
    full_data_scores, point_in_time_scores = (
        collect_by_key(
            late_payment_scores(book, LATE_SCORE_SPLIT, BOOK_DATE).where(
                F.col("due_date") <= last_due_date
            ),
            "late_probability",
        )
        for book in (small_book, point_in_time_book)
    )
    assert point_in_time_scores and full_data_scores == pytest.approx(
        point_in_time_scores
    )


def test_payer_features_clip_delays_and_require_three_payments(spark):
    payments = [
        make_payment("P1", payment_date="2026-02-15", payment_amount=50),
        make_payment("P2", payment_date="2024-02-15"),
        make_payment("P3"),
        make_payment("P4", installment_id="I2"),
    ]
    book = staged_book(
        spark,
        loans=[loan(), loan("L2", customer_id="C2")],
        installments=[make_installment(), make_installment("I2", loan_id="L2")],
        payments=payments,
    )
    assert collect_by_key(build_payer_features(book), *PAYER_FEATURES) == {
        "C1": (1 / 3, 20.0, 1 / 3)
    }


@pytest.mark.parametrize("size", ["small_book", "large_book"])
def test_payer_clusters_are_compact(request, size):
    payers = payer_clusters(request.getfixturevalue(size)).toArrow().to_pandas()
    features = payers[list(PAYER_FEATURES)].to_numpy()
    cluster_ids = payers.cluster_id.to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3}
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == cluster_ids).mean() >= 0.9
    assert ((scaled - centroids[cluster_ids]) ** 2).sum() <= 0.55 * (scaled**2).sum()


def test_forecast_outperforms_trailing_mean_baseline(large_book):
    daily_totals = collect_by_key(
        daily_collections(large_book.payments, large_book.installments),
        "total_collected",
    )
    trailing_mean = (
        sum(
            float(daily_totals[FORECAST_BACKTEST - timedelta(lag)]) for lag in range(28)
        )
        / 28
    )
    forecast = collections_forecast(
        large_book.installments, large_book.payments, [FORECAST_BACKTEST], BOOK_DATE
    )
    by_day = collect_by_key(
        forecast.drop("cutoff_date"), "forecast_amount", "actual_amount"
    )
    assert len(by_day) == 28 and all(
        actual == daily_totals[day] for day, (_, actual) in by_day.items()
    )
    absolute_error = sum(
        abs(predicted - float(actual)) for predicted, actual in by_day.values()
    )
    assert absolute_error < sum(
        abs(trailing_mean - float(actual)) for _, actual in by_day.values()
    )


def test_forecast_ignores_payments_after_cutoff(small_book):
    def run_forecast(payments):
        forecast = collections_forecast(
            small_book.installments, payments, [FORECAST_BACKTEST], BOOK_DATE
        )
        return collect_by_key(forecast.drop("cutoff_date"), "forecast_amount")

    known_payments = small_book.payments.where(
        F.col("payment_date") <= FORECAST_BACKTEST
    )
    assert run_forecast(small_book.payments) == pytest.approx(
        run_forecast(known_payments)
    )


def test_fraud_score_ranks_tampered_payments_above_undated_and_normal_payments(spark):
    normal = [
        make_payment(f"P{amount}", payment_amount=amount) for amount in range(1, 21)
    ]
    # This tampering pattern is synthetic test data.
    tampered = [
        make_payment("tampered", payment_status="REVERSED"),
        make_payment("tampered", payment_amount=900, loaded_at="2025-03-01"),
    ]
    raw = raw_book(
        spark, payments=[*normal, *tampered, make_payment("sloppy", payment_date=None)]
    )
    ranking = collect_by_key(
        payment_fraud_scores(stage_book(raw), raw.payments), "fraud_rank", "reasons"
    )
    assert ranking == {
        "tampered": (1, "exceeds_bill,reinstated,amount_edited"),
        "sloppy": (2, "undated"),
        **{row["payment_id"]: (3, "") for row in normal},
    }


@pytest.mark.parametrize("book", ["awkward", "empty"])
class TestEdgeCaseDatasets:
    def test_scores_every_disbursed_loan_and_logs_metrics(
        self, spark, folders, book, caplog
    ):
        with caplog.at_level(logging.INFO, "loanbook.models"):
            scores = collect_by_key(
                JOBS["default_risk_scores"](spark, folders[book]), "default_probability"
            )
        assert scores.keys() == set(
            run_reference_query(folders[book], "disbursed_loans")["loan_id"].to_pylist()
        )
        assert all(0 <= probability <= 1 for probability in scores.values())
        assert "roc_auc" in caplog.text

    def test_stores_metrics_for_both_models(self, spark, warehouse, folders, book):
        counts = collect_by_key(
            JOBS["model_quality"](spark, folders[book], root=warehouse.root), "examples"
        )
        assert counts == {
            name: warehouse.mart(f"{name}_quality").read().first().examples
            for name in counts
        }
        assert [count > 0 for count in counts.values()] == [book != "empty"] * 2

    def test_scores_every_recent_installment(self, spark, folders, book):
        valid_loan_ids = {
            row["loan_id"]
            for row in run_reference_query(folders[book], "stage_loans").to_pylist()
            if row["is_valid"]
        }
        expected_labels = {
            row["installment_id"]: (
                row["days_late"] > 0 if row["due_date"] < BOOK_DATE else None
            )
            for row in run_reference_query(
                folders[book], "installment_arrears"
            ).to_pylist()
            if row["loan_id"] in valid_loan_ids and row["due_date"] >= LATE_SCORE_SPLIT
        }
        scores = collect_by_key(
            JOBS["late_payment_scores"](spark, folders[book]),
            "was_late",
            "late_probability",
        )
        assert {
            key: was_late for key, (was_late, _) in scores.items()
        } == expected_labels
        assert all(0 <= probability <= 1 for _, probability in scores.values())

    def test_every_payer_has_a_valid_cluster_id(self, spark, folders, book):
        assert set(
            collect_by_key(
                JOBS["payer_clusters"](spark, folders[book]), "cluster_id"
            ).values()
        ) <= {0, 1, 2, 3}

    def test_every_day_has_a_forecast(self, spark, folders, book):
        rows = JOBS["collections_forecast"](spark, folders[book]).collect()
        assert len(rows) == 56 and all(
            0 <= row.forecast_amount < np.inf for row in rows
        )
        assert all(
            (row.actual_amount is None) == (row.cutoff_date == BOOK_DATE)
            for row in rows
        )

    def test_every_staged_payment_has_a_fraud_score(self, spark, folders, book):
        scores = collect_by_key(
            JOBS["payment_fraud_scores"](spark, folders[book]),
            "fraud_score",
            "fraud_rank",
        )
        assert scores.keys() == set(
            run_reference_query(folders[book], "stage_payments")[
                "payment_id"
            ].to_pylist()
        )
        sorted_scores = sorted((score for score, _ in scores.values()), reverse=True)
        assert all(
            rank == sorted_scores.index(score) + 1 for score, rank in scores.values()
        )
