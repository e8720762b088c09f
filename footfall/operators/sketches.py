"""Tree aggregation of sketches, so no task has to merge one from every input partition."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName

# 2^14 registers or entries give a standard error below 1%.
PRECISION_BITS = 14

# Number of input partitions whose sketches are merged in one task.
FAN_IN = 512


def group_by_merge_branch(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and input partition range for the first level of a tree aggregation.

    The caller then merges each key's branches, so a row's branch assignment does not matter.
    """
    branch = F.floor(F.spark_partition_id() / FAN_IN)
    return df.withColumn("_branch", branch).groupBy(*keys, "_branch")


def sketch_key(id_col: ColumnOrName) -> Column:
    """Hash non-null IDs for sketches, which would otherwise skip empty strings like nulls."""
    return F.when(F.isnotnull(id_col), F.xxhash64(id_col))


def build_hll_sketches(
    df: DataFrame, keys: list[str], id_cols: dict[str, Column]
) -> DataFrame:
    """Build a HyperLogLog sketch per key from the non-null values of each column in `id_cols`."""
    hashed = df.withColumns(
        {name: sketch_key(id_col) for name, id_col in id_cols.items()}
    )
    return (
        group_by_merge_branch(hashed, *keys)
        .agg(*(F.hll_sketch_agg(name, PRECISION_BITS).alias(name) for name in id_cols))
        .groupBy(*keys)
        .agg(*(F.hll_union_agg(name).alias(name) for name in id_cols))
    )
