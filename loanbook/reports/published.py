"""The analytics layer: two materialized marts and two views that are computed on read.

A temp view is bound to the files its tables had when it was registered. Every warehouse writer
therefore calls :func:`republish`, so queries against the views always see the last completed write.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.changes import union_all
from loanbook.operators.running import RunningWindow
from loanbook.reports.collections import daily_collections
from loanbook.reports.disbursements import DISBURSEMENT_GRAIN, daily_disbursements
from loanbook.reports.portfolio import cohort_status, top_delinquent_loans
from loanbook.schemas import ENTITIES
from loanbook.sources.scratch import materialize
from loanbook.sources.warehouse import Warehouse

MARTS = {
    "daily_disbursements": lambda book: daily_disbursements(book.loans, book.customers),
    "daily_collections": lambda book: daily_collections(
        book.payments, book.installments
    ),
}
VIEWS = {"cohort_status": cohort_status, "top_delinquent_loans": top_delinquent_loans}
STAGED = {f"stage_{entity.name}": entity for entity in ENTITIES}

# Stored tables don't preserve row order, so reports are sorted by these columns for display.
REPORT_SORT_ORDER = {
    "daily_disbursements": DISBURSEMENT_GRAIN,
    "daily_collections": ("collection_date",),
    "cohort_status": ("cohort", "segment", "portfolio_status"),
    "top_delinquent_loans": ("ranking",),
}
# The count and amount columns of each report that is output with line numbers.
_LINE_METRICS = {
    "daily_disbursements": ("loan_count", "total_disbursed"),
    "daily_collections": ("payment_count", "total_collected"),
    "cohort_status": ("loan_count", "total_outstanding"),
}
# Per session, maps each published view name to its warehouse root and as-of date.
_PUBLISHED_SOURCES: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, date | None]]
] = WeakKeyDictionary()


def replace_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a mart and return its new contents in report sort order."""
    mart = warehouse.mart(name)
    mart.replace(df)
    republish(warehouse)
    return sort_report(name, mart.read())


def publish(
    warehouse: Warehouse, as_of: date | None = None, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Register the warehouse's staged tables, marts and views, or only those in ``names``, as temp views."""
    if names is None:
        names = [
            *STAGED,
            *(name for name in MARTS if warehouse.mart(name).exists()),
            *VIEWS,
        ]
    spark = warehouse.spark
    book = warehouse.staged_book()
    published = {}
    for name in names:
        if name in VIEWS:
            df = VIEWS[name](book, as_of)
        else:
            df = book[STAGED[name]] if name in STAGED else warehouse.mart(name).read()
        published[name] = register_temp_view(spark, name, df)
        _PUBLISHED_SOURCES[spark][name] = (warehouse.root, as_of)
    return published


def register_temp_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Register a DataFrame as a temp view in report sort order. Nothing is persisted."""
    _PUBLISHED_SOURCES.setdefault(spark, {}).pop(name, None)
    sort_report(name, df).createOrReplaceTempView(name)
    return spark.table(name)


def get_published_views(warehouse: Warehouse) -> dict[str, date | None]:
    """Return the as-of date of each view published from this warehouse in its session, keyed by view name."""
    sources = dict(_PUBLISHED_SOURCES.get(warehouse.spark, {}))
    return {
        name: as_of for name, (root, as_of) in sources.items() if root == warehouse.root
    }


def republish(warehouse: Warehouse) -> None:
    """Refresh any views listed by :func:`get_published_views` so they read the warehouse's current tables."""
    as_of_by_view = get_published_views(warehouse)
    for as_of in set(as_of_by_view.values()):
        publish(
            warehouse,
            as_of,
            [name for name in as_of_by_view if as_of_by_view[name] == as_of],
        )


def sort_report(name: str, df: DataFrame) -> DataFrame:
    """Sort a report by its ``REPORT_SORT_ORDER`` columns, if it has any."""
    return df.orderBy(*REPORT_SORT_ORDER[name]) if name in REPORT_SORT_ORDER else df


def combine_report_lines(published: Mapping[str, DataFrame]) -> DataFrame:
    """Union both marts and the cohort view into one schema, numbering each report's lines in its sort order."""

    def select_lines(name: str, count_col: str, amount_col: str) -> DataFrame:
        period, *dimensions = REPORT_SORT_ORDER[name]
        metrics = (
            F.col(count_col).alias("item_count"),
            F.col(amount_col).alias("amount"),
        )
        aliased_period = F.col(period).alias("cohort" if name in VIEWS else "day")
        return published[name].select(
            F.lit(name).alias("report_name"), aliased_period, *dimensions, *metrics
        )

    dimensions = ["city", "segment", "product_type", "portfolio_status"]
    df = materialize(
        union_all(
            select_lines(name, *metrics) for name, metrics in _LINE_METRICS.items()
        )
    )
    lines_df = RunningWindow(sliced=True).sums(
        df, ["report_name"], ["day", "cohort", *dimensions], line_number=F.lit(1)
    )
    period = F.coalesce(F.col("day").cast("string"), "cohort").alias("period")
    key_cols = ["report_name", "line_number"]
    return lines_df.select(
        *key_cols, period, *dimensions, "item_count", "amount"
    ).orderBy(*key_cols)
