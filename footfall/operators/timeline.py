"""Skew-resistant ordered operations per key that avoid sorting a whole key in one task.

A plain window partitioned by device or session sends all of a bot's rows to one task. Here each
key's timeline is split into short time buckets that are sorted independently. Only one summary row
per bucket enters the per-key window, so that step scales with the time range, not the row count.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, any_of
from footfall.functions.periods import MICROS_PER_MINUTE, time_bucket_start
from footfall.operators.grouping import union_by_name

# Must divide a day evenly, so that all rows in a bucket can be stored in one date partition.
TIME_BUCKET_MICROS = 15 * MICROS_PER_MINUTE


class RunningAggregate(NamedTuple):
    """An aggregate that can be applied to its own partial results: `F.sum`, `F.min` or `F.max`."""

    function: Callable[[ColumnOrName], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
    descending: bool = False,
    stretch: Column | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and ordered by `order_cols`.

    The first order column must be a timestamp in microseconds. For any other ordering, pass a
    bucket expression as `stretch`: it must be non-decreasing in that order and keep buckets small.
    """
    direction = F.desc if descending else F.asc
    values = {name: agg.value for name, agg in aggregates.items()}
    agg_exprs = {name: agg.function(name) for name, agg in aggregates.items()}
    stretch = (
        time_bucket_start(order_cols[0], TIME_BUCKET_MICROS)
        if stretch is None
        else stretch
    )
    bucketed = df.withColumns({"_stretch": stretch, "_own": F.lit(True), **values})

    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_buckets_window) for name, expr in agg_exprs.items()}
        )
        .where(any_of(map(F.isnotnull, aggregates)))
    )

    running_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(F.asc_nulls_first("_own"), *map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        union_by_name(bucketed, prefix_aggregates)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where("_own")
        .drop("_stretch", "_own")
    )


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return `keys` and `order_cols` plus `next`, a struct of the following row's `order_cols`.

    `next` is null on a key's last row. The first order column must be a timestamp in microseconds.
    """
    sort_key = F.struct(*order_cols)
    bucketed = df.select(
        *keys,
        *order_cols,
        time_bucket_start(order_cols[0], TIME_BUCKET_MICROS).alias("_stretch"),
    )
    # Both branches below reuse this shuffle.
    bucketed = bucketed.repartition(*keys, "_stretch")

    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_cols)
    intra_bucket_rows = bucketed.select(
        *keys, *order_cols, F.lead(sort_key).over(bucket_window).alias("next")
    )

    cross_bucket_window = Window.partitionBy(*keys).orderBy("_stretch")
    boundary_rows = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .select(
            *keys, "last.*", F.lead("first").over(cross_bucket_window).alias("next")
        )
    )
    return intra_bucket_rows.where(F.isnotnull("next")).unionByName(boundary_rows)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str,
    mark_time: str,
    direction: Literal["backward", "forward"],
    within: int,
    allow_exact: bool = True,
) -> DataFrame:
    """Left join each `left` row to the `right` row with the same keys that is nearest in time.

    The right row's `mark_time` must be at most `within` microseconds before (backward) or after
    (forward) the left row's `probe_time`. Null keys never match. The two sides are unioned into one
    timeline rather than joined pairwise, so the work stays linear even for skewed keys.
    """
    is_forward = direction == "forward"
    payload_cols = [
        mark_time,
        *(name for name in right.columns if name not in (*keys, mark_time)),
    ]
    # On equal timestamps, right rows are scanned first only if exact matches are allowed.
    right_sorts_last = is_forward == allow_exact
    timeline = union_by_name(
        left.withColumns({"_time": F.col(probe_time), "_turn": F.lit(0)}),
        right.dropna(subset=list(keys)).select(
            *keys,
            F.col(mark_time).alias("_time"),
            F.lit(1 if right_sorts_last else -1).alias("_turn"),
            F.struct(*payload_cols).alias("_mark"),
        ),
    )
    aggregates = {
        "_nearest": RunningAggregate(F.min if is_forward else F.max, F.col("_mark"))
    }
    nearest = F.col("_nearest")
    within_tolerance = F.abs(nearest[mark_time] - F.col("_time")) <= within
    return (
        with_running_aggregates(
            timeline, keys, ["_time", "_turn"], aggregates, descending=is_forward
        )
        .where(F.col("_turn") == 0)
        .select(
            *left.columns,
            *(
                F.when(within_tolerance, nearest[name]).alias(name)
                for name in payload_cols
            ),
        )
    )


def compute_peak_rate(
    df: DataFrame, keys: Sequence[str], time_col: str, window_micros: int
) -> DataFrame:
    """Return each key's `total` row count and `peak` count in a sliding window of `window_micros`.

    Rows near the end of a bucket are replicated into the next one, so that the window ending at any
    row can be counted within that row's bucket.
    """
    bucket_micros = max(TIME_BUCKET_MICROS, window_micros)
    row_bucket = time_bucket_start(time_col, bucket_micros)
    end_bucket = time_bucket_start(F.col(time_col) + window_micros, bucket_micros)
    buckets = F.when(row_bucket == end_bucket, F.array(row_bucket)).otherwise(
        F.array(row_bucket, end_bucket)
    )
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(time_col)

    def count_rows_up_to(offset: int) -> Column:
        return F.count("*").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    # Two cumulative frames cost one pass each, whereas Spark recomputes a sliding frame per row.
    return (
        df.select(*keys, time_col, F.explode(buckets).alias("_stretch"))
        .withColumn("_recent", count_rows_up_to(0) - count_rows_up_to(-window_micros))
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("_stretch") == row_bucket).alias("total"),
            F.max("_recent").alias("peak"),
        )
    )
