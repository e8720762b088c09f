"""Subtotals, unions, full outer joins, top-N per group and date spines."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_with_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    subtotal_labels: Mapping[str, str],
    *measures: Column
) -> DataFrame:
    """Aggregate by `keys` combined with every subset of the columns in `subtotal_labels`.

    `subtotal_labels` maps each of those columns to the label shown on its subtotal rows. The
    columns must not contain nulls.
    """
    grouping_sets = [
        [*keys, *subset]
        for size in range(len(subtotal_labels) + 1)
        for subset in combinations(subtotal_labels, size)
    ]
    return (
        df.groupingSets(grouping_sets, *keys, *subtotal_labels)
        .agg(*measures)
        .fillna(dict(subtotal_labels))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join in one shuffle. Each input must be unique on `keys`."""
    combined = union_by_name(*dfs)
    aggregations = [
        F.max(name).alias(name) for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*aggregations)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with a 1-based rank in `place`.

    Spark limits each input partition to `n` rows per group before the shuffle, so no task has to
    process a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def build_date_spine(events: DataFrame, output_col: str) -> DataFrame:
    """Return every date from the earliest to the latest `event_date` in `output_col`."""
    start = F.to_date(F.min("event_date"))
    end = F.to_date(F.max("event_date"))
    return events.agg(F.sequence(start, end).alias("days")).select(
        F.explode("days").alias(output_col)
    )
