"""Skew-tolerant running aggregates over ordered groups.

A standard window sorts each group in a single task, which works for all but hot (skewed) groups. Those
are range-partitioned into slices of similar size that are aggregated independently. Only a slice's
last group can continue into the next, so one carryover row per slice is enough to combine the results.

The sort order must be unique within each group, or results for tied rows are nondeterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.money import or_zero
from loanbook.operators.partitioning import get_shuffle_partitions
from loanbook.sources.scratch import materialize

HOT_GROUP_SETTING = "spark.loanbook.hotGroupRows"
HOT_GROUP_ROWS = 50_000
# Expected number of sampled rows for a group exactly at the hot group threshold.
_MIN_SAMPLE_ROWS = 100

_SLICE = "_slice"
_START = Window.unboundedPreceding

Order = Sequence[Column | str]


@dataclass(frozen=True)
class _RunningAggregate:
    """A window aggregate whose frame ends at ``last_row``, with a function to merge in earlier slices' results."""

    aggregate: Callable[[Column | str], Column]
    extend: Callable[[Column, Column], Column]
    last_row: int


_SUM = _RunningAggregate(
    F.sum, lambda partial_sum, carryover: partial_sum + or_zero(carryover), last_row=0
)
_PREVIOUS = _RunningAggregate(
    lambda value: F.last(value, ignorenulls=True), F.coalesce, last_row=-1
)


@dataclass(frozen=True)
class RunningWindow:
    """Computes running aggregates over standard or ``sliced`` windows. Both give the same results."""

    sliced: bool

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys`` so finer-grained windows share one shuffle. This is a no-op in sliced mode."""
        return df if self.sliced else df.repartition(*keys)

    def sums(
        self, df: DataFrame, keys: Sequence[str], order_by: Order, **exprs: Column
    ) -> DataFrame:
        """Add a cumulative sum per group for each expression, including the current row.

        Nulls count as 0. Summing a literal 1 gives row numbers, and empty ``keys`` treats the table as one group.
        """
        return self._scan(
            df,
            keys,
            order_by,
            {name: or_zero(expr) for name, expr in exprs.items()},
            _SUM,
        )

    def previous(
        self, df: DataFrame, keys: Sequence[str], order_by: Order, **exprs: Column
    ) -> DataFrame:
        """Add a column for each expression with its last non-null value in the group's preceding rows."""
        return self._scan(df, keys, order_by, exprs, _PREVIOUS)

    def _scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Order,
        exprs: dict[str, Column],
        agg: _RunningAggregate,
    ) -> DataFrame:
        if self.sliced:
            return _scan_in_slices(df, keys, order_by, exprs, agg)
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(_START, agg.last_row)
        )
        return df.withColumns(
            {name: agg.aggregate(expr).over(window) for name, expr in exprs.items()}
        )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, RunningWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to whole groups, using sliced windows for hot groups and standard windows for the rest.

    Sampling only selects the strategy for each group; every row is processed by exactly one of the two.
    The sample and both branches each scan ``df``, so it should be materialized.
    """
    hot_keys = _find_hot_groups(df, keys)
    if hot_keys is None:
        return transform(df, RunningWindow(sliced=False))

    def join_hot_keys(how: str) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys),
            [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys],
            how,
        )

    unskewed_result = transform(join_hot_keys("left_anti"), RunningWindow(sliced=False))
    return unskewed_result.unionByName(
        transform(join_hot_keys("left_semi"), RunningWindow(sliced=True))
    )


def _find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find the largest hot groups, capped at the shuffle partition count since any other fits an average partition."""
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
    fraction = min(1.0, _MIN_SAMPLE_ROWS / threshold)
    sample_counts = (
        df.sample(fraction, seed=0)
        .groupBy(*(F.col(key).alias(f"_hot_{key}") for key in keys))
        .count()
    )
    largest_groups = sample_counts.filter(
        F.col("count") >= threshold * fraction
    ).orderBy(F.desc("count"))
    hot_groups = largest_groups.limit(get_shuffle_partitions(spark)).toArrow()
    return (
        spark.createDataFrame(hot_groups).drop("count") if hot_groups.num_rows else None
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    exprs: dict[str, Column],
    agg: _RunningAggregate,
) -> DataFrame:
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)

    def aggregate_up_to(frame_end: int) -> Column:
        window = slice_window.rowsBetween(_START, frame_end)
        return F.struct(
            *(
                agg.aggregate(expr).over(window).alias(name)
                for name, expr in exprs.items()
            )
        )

    is_last_in_group = F.lead(_SLICE).over(slice_window).isNull()
    group_tail = F.when(
        is_last_in_group, F.struct(*keys, aggregate_up_to(0).alias("_through"))
    )
    # Range boundaries are sampled, so materialize to ensure both downstream reads see the same slices.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
        .withColumns({"_own": aggregate_up_to(agg.last_row), "_group_tail": group_tail})
    )
    same_group = [F.col(key).eqNullSafe(F.col("_tail")[key]) for key in keys]
    join_conditions = [F.col(_SLICE) == F.col("_next_slice"), *same_group]
    result_cols = [
        agg.extend(F.col("_own")[name], F.col("_earlier")[name]).alias(name)
        for name in exprs
    ]
    carryovers = F.broadcast(_compute_slice_carryovers(sliced, keys, list(exprs), agg))
    return sliced.join(carryovers, join_conditions, "left").select(
        *df.columns, *result_cols
    )


def _compute_slice_carryovers(
    sliced: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    agg: _RunningAggregate,
) -> DataFrame:
    """Compute the aggregates each slice carries into the next. Returns at most one row per shuffle partition."""
    slice_tails = (
        sliced.filter(F.col("_group_tail").isNotNull())
        .groupBy(_SLICE)
        .agg(F.max("_group_tail").alias("_tail"))
    )
    window = (
        Window.partitionBy(*(f"_tail.{key}" for key in keys))
        .orderBy(_SLICE)
        .rowsBetween(_START, 0)
    )
    carryover = F.struct(
        *(
            agg.aggregate(f"_tail._through.{name}").over(window).alias(name)
            for name in value_cols
        )
    )
    with_next_slice = slice_tails.withColumn(
        "_next_slice", F.lead(_SLICE).over(Window.orderBy(_SLICE))
    )
    return with_next_slice.select("_next_slice", "_tail", carryover.alias("_earlier"))
