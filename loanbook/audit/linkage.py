"""Record linkage: group related or duplicate records that have different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.text import squeeze_spaces
from loanbook.operators.components import connected_components
from loanbook.operators.joins import lookup, filter_with_parent
from loanbook.operators.near_matches import link_within_one_edit
from loanbook.quality.cross_checks import payments_with_owner
from loanbook.sources.scratch import materialize

# Shorter names produce too many false matches at edit distance 1.
MIN_NAME_LENGTH = 8


def linked_loan_groups(book: Book) -> DataFrame:
    """Group loans linked by payments that reference one loan but pay another loan's installment."""
    payment_counts = book.payments.groupBy("loan_id", "installment_id").count()
    edges = (
        payments_with_owner(payment_counts, book.installments, "inner")
        .filter(F.col("loan_id") != F.col("installment_loan_id"))
        .groupBy(
            F.col("loan_id").alias("left"), F.col("installment_loan_id").alias("right")
        )
        .agg(F.sum("count").alias("count"))
    )
    for endpoint_col in ("left", "right"):
        edges = filter_with_parent(
            edges, book.loans.withColumnRenamed("loan_id", endpoint_col), endpoint_col
        )
    edges = materialize(edges)

    components = connected_components(edges).withColumnRenamed("node", "loan_id")
    group_payment_counts = (
        lookup(edges.withColumnRenamed("left", "loan_id"), components, "loan_id")
        .groupBy("group_id")
        .agg(F.sum("count").alias("group_payments"))
    )
    return lookup(components, group_payment_counts, "group_id")


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Group customers in the same city whose names are within edit distance 1, ignoring case and spacing."""
    names = customers.select(
        "customer_id", "city", squeeze_spaces(F.lower("full_name"))
    ).toDF("id", "block", "text")
    candidates = names.filter(
        (F.col("block") != "") & (F.length("text") >= MIN_NAME_LENGTH)
    )
    return connected_components(link_within_one_edit(candidates)).withColumnRenamed(
        "node", "customer_id"
    )
