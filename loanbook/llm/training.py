"""Select labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.frames import coerce_text
from loanbook.operators.joins import broadcast_if_small
from loanbook.sources.scratch import materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def join_labels(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return ``text`` and ``label`` for documents whose ``doc_id`` is labelled 0 or 1. Conflicts resolve to 1."""
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    resolved_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = documents.select("doc_id", coerce_text("text").alias("text"))
    return texts.join(broadcast_if_small(resolved_labels), "doc_id").drop("doc_id")


def bounded_sample(
    labelled: DataFrame, cost: Column, budget: int, by: Column
) -> DataFrame:
    """Sample distinct rows by a hash of ``text``, with a total ``cost`` of at most ``budget`` per value of ``by``.

    ``by`` must have low cardinality. Rows are pre-filtered map-side, so shuffle volume is on the order of the budget.
    """
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    with_cost = labelled.select(
        F.struct("*").alias("row"),
        by.alias("group"),
        cost.alias("cost"),
        sample_key.alias("lot"),
    )
    eligible = with_cost.filter(F.col("cost") <= budget)
    is_sampled = F.lit(False)
    for group, total_cost in eligible.groupBy("group").agg(F.sum("cost")).collect():
        is_sampled |= F.col("group").eqNullSafe(group) & (
            F.col("lot") * total_cost <= 2 * budget
        )
    running_window = (
        Window.partitionBy("group")
        .orderBy("lot", "row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_running_cost = (
        eligible.filter(is_sampled)
        .distinct()
        .withColumn("spent", F.sum("cost").over(running_window))
    )
    return with_running_cost.filter(F.col("spent") <= budget).select("row.*")
