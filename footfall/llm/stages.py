"""Materialized intermediate stages for operators with corpus-sized shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import configured
from footfall.sources.scratch import Scratch

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StageStore(Scratch):
    """Scratch storage that cleans up a stage's shuffle files as soon as it is materialized."""

    def keep(self, df: DataFrame, stage: str) -> DataFrame:
        with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().keep(df, stage)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most `max_rows` rows.

    This avoids shuffling the other side of a join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
