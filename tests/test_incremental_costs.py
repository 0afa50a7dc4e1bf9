"""Check that small incremental batches stay cheap on large tables, using the largest sample with auto-broadcast off."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from loanbook.periods import FIRST_RUN
from loanbook.plans.refresh import load_delivery
from loanbook.schemas import PAYMENTS
from loanbook.sources.deliveries import Delivery
from loanbook.sources.warehouse import Warehouse
from loanbook.streaming.feed import Feed
from loanbook.streaming.jobs import STREAMS
from loanbook.streaming.lookups import BROADCAST_THRESHOLD_KEY
from tests.support.costs import costs
from tests.support.rows import create_arrow_table, collect_records


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_THRESHOLD_KEY: 0})
    # Spark's input metrics don't count the bytes of vectored reads.
    configure(
        {
            "parquet.hadoop.vectored.io.enabled": False,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


@pytest.fixture(scope="module")
def opening(spark, sample_data, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("large"))
    load_delivery(warehouse, Delivery.opening(str(sample_data / "sf0.1")), FIRST_RUN)
    return warehouse


@pytest.fixture(scope="module")
def reversals(opening) -> list[dict]:
    """Return reversals of ten payments from a single day, with a later load timestamp."""
    payments_df = (
        opening.staged_book()
        .payments.filter("payment_date = '2025-06-16'")
        .orderBy("payment_amount", "payment_id")
    )
    overrides = {
        "payment_status": "REVERSED",
        "loaded_at": FIRST_RUN + timedelta(hours=6),
    }
    return [record | overrides for record in collect_records(payments_df.limit(10))]


@pytest.mark.parametrize("name", STREAMS)
def test_small_batch_reads_and_shuffles_fraction_of_stored_rows(
    spark, sample_data, opening, reversals, warehouse, tmp_path, name
):
    (feed_dir := tmp_path / "feed").mkdir()
    (feed_dir / "history.parquet").symlink_to(
        sample_data / "sf0.1" / "raw_payments.parquet"
    )
    stream = STREAMS[name](warehouse, opening.raw_book(), opening.staged_book())
    stream.catch_up(Feed(str(feed_dir)))
    pq.write_table(
        create_arrow_table(PAYMENTS.raw, reversals), feed_dir / "news.parquet"
    )
    with costs(spark) as metrics:
        stream.catch_up(Feed(str(feed_dir)))
    stored_count = opening.staged_book().payments.count()
    assert (
        0 < metrics["rows_shuffled"] < 0.01 * stored_count
        and metrics["rows_read"] < 0.5 * stored_count
    )
