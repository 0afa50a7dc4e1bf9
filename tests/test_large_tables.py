"""Check that large-table code paths preserve job results and avoid shuffling the full payload of valid rows."""

from base64 import b64encode
from random import Random

import pytest

from loanbook.catalog import JOBS
from loanbook.definitions import definition_files
from loanbook.operators import joins
from loanbook.operators.sieves import LARGE_TABLE_BYTES, LARGE_TABLE_SETTING
from loanbook.streaming import lookups
from tests.support.awkward import generate_edge_case_tables
from tests.support.costs import costs
from tests.support.rows import make_installment, loan, make_payment, write_input_files
from tests.support.sql import assert_same_rows, run_reference_query

SOUND_ROWS, FILLER_BYTES = 200, 16_000
# Shuffle budget per job, as a multiple of one table's total filler bytes.
COPIES = {
    "live_portfolio_views": 3,
    "stream_loan_balances": 1,
    "refresh_next_delivery": 1,
    "model_quality": 1,
    "late_payment_scores": 1,
    "quality_changes": 1,
    "stream_daily_collections": 1,
    "incremental_collections_refresh": 1,
    "gated_refresh": 1,
    "payment_fraud_scores": 1,
    "refresh_portfolio": 1,
    "delinquency_movements": 1,
    "ordered_reports": 1,
    "incremental_payments": 1,
    "recover_skipped_payments": 3,
    "payment_waterfall": 1,
    "cohort_totals": 1,
    "loan_statement": 1,
    "installment_suite": 1,
    "orphan_rows": 1,
}
# The least significant digits of these jobs' results depend on the order in which the solver processes rows.
MODEL_JOBS = ("model_quality", "late_payment_scores")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write edge-case rows plus valid rows whose status or channel is random filler that shows in shuffle metrics."""
    tables = generate_edge_case_tables(seed=1)
    rng = Random(1)

    def generate_filler() -> str:
        return b64encode(rng.randbytes(FILLER_BYTES * 3 // 4)).decode()

    for key in (f"sound{i}" for i in range(SOUND_ROWS)):
        tables["raw_loans"].append(loan(key))
        tables["raw_installments"].append(
            make_installment(key, loan_id=key, installment_status=generate_filler())
        )
        tables["raw_payments"].append(
            make_payment(
                key, loan_id=key, installment_id=key, payment_channel=generate_filler()
            )
        )
    return write_input_files(tmp_path_factory.mktemp("bulky"), **tables)


@pytest.mark.parametrize("job", COPIES)
def test_large_table_path_preserves_results_within_shuffle_budget(
    spark, folder, configure, job
):
    configure(
        {
            LARGE_TABLE_SETTING: 0,
            joins.BROADCAST_SETTING: 0,
            lookups.BROADCAST_THRESHOLD_KEY: 0,
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with pytest.MonkeyPatch.context() as patch, costs(spark) as metrics:
        patch.setattr(joins, "LISTED_KEYS", 0)
        actual = JOBS[job](spark, folder).toArrow()
    if job in definition_files():
        assert_same_rows(actual, run_reference_query(folder, job))
    elif job not in MODEL_JOBS:
        configure({LARGE_TABLE_SETTING: LARGE_TABLE_BYTES * 100})
        assert_same_rows(actual, JOBS[job](spark, folder).toArrow())
    assert (
        len(actual)
        and metrics["bytes_shuffled"] < COPIES[job] * SOUND_ROWS * FILLER_BYTES
    )
