"""A skew-tolerant lookup join for enriching rows with session, device or item attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a lookup `table` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise both sides are shuffled, and
    adaptive query execution (AQE) splits skewed partitions across tasks. AQE only does so when the
    join reads directly from two shuffles that nothing else depends on, which is not the case when
    the table was just aggregated by the join key or the result is next grouped by it. Adding the
    key hash to the condition gives the join its own partitioning, so skew handling still applies.

    Equal values of different types hash differently, so join key types must match on both sides.
    """
    for key in keys:
        dtypes = [df.schema[key].dataType.simpleString() for df in (rows, table)]
        if dtypes[0] != dtypes[1]:
            raise TypeError(
                f"cannot look up {key} of type {dtypes[0]} among keys of type {dtypes[1]}"
            )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.equal_null(key, alias) if nulls_match else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
