"""History of the account each device was signed in to (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, TIME_COL
from footfall.functions.text import is_filled
from footfall.operators.lookup import lookup
from footfall.operators.timeline import (
    RunningAggregate,
    with_running_aggregates,
    with_next_row,
)
from footfall.sources.schemas import dataframe_ddl, empty_dataframe
from footfall.sources.scratch import Scratch
from footfall.sources.table import Bucket, Table

_NUM_BUCKETS = 16
_OBSERVATION_SCHEMA = f"{DEVICE_COL} string, {TIME_COL} bigint, user_id string"


def build_account_versions(observations: DataFrame) -> DataFrame:
    """Collapse a device's consecutive observations of the same account into a numbered `version`.

    Timestamp ties resolve to the maximum `user_id`. A version is valid until the next one begins.
    """
    deduplicated = observations.groupBy(DEVICE_COL, TIME_COL).agg(
        F.max("user_id").alias("user_id")
    )
    version_ends = with_next_row(deduplicated, [DEVICE_COL], [TIME_COL, "user_id"])
    version_ends = version_ends.where(
        ~F.col("next.user_id").eqNullSafe(F.col("user_id"))
    )
    valid_to = F.col("next")[TIME_COL]
    aggregates = {
        "earlier": RunningAggregate(F.sum, F.lit(1)),
        "since": RunningAggregate(F.max, valid_to),
    }
    versions = with_running_aggregates(
        version_ends, [DEVICE_COL], [TIME_COL], aggregates, include_current=False
    )
    first_seen = observations.groupBy(DEVICE_COL).agg(F.min(TIME_COL).alias("first"))
    return lookup(versions, first_seen, [DEVICE_COL]).select(
        DEVICE_COL,
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version"),
        "user_id",
        F.coalesce("since", "first").alias("valid_from_micros"),
        F.col(TIME_COL).alias("last_seen_micros"),
        valid_to.alias("valid_to_micros"),
    )


class AccountHistory:
    """Persisted account versions, plus the observations needed to split a version on late data."""

    def __init__(self, spark: SparkSession, base_path: str):
        bucket = Bucket.by_hash(DEVICE_COL, _NUM_BUCKETS)
        schema = dataframe_ddl(
            build_account_versions(empty_dataframe(spark, _OBSERVATION_SCHEMA))
        )
        self.versions = Table(spark, f"{base_path}/versions", None, schema, bucket)
        self._sightings = Table(
            spark, f"{base_path}/sightings", None, _OBSERVATION_SCHEMA, bucket
        )

    def add(self, events: DataFrame) -> None:
        """Rebuild and upsert the versions of devices that have new observations in `events`.

        Observations are written last, so a retry still sees them as new and rebuilds their devices.
        """
        is_signed_in = F.isnotnull(DEVICE_COL) & is_filled("user_id")
        incoming = events.where(is_signed_in).select(DEVICE_COL, TIME_COL, "user_id")
        with Scratch(events.sparkSession) as scratch:
            existing = self._sightings.read_partitions(
                self._sightings.partitions_of(incoming)
            )
            new_observations = scratch.keep(
                incoming.distinct().join(existing, incoming.columns, "left_anti"),
                "sightings",
            )
            timelines = new_observations.union(
                self._sightings.matching(new_observations, [DEVICE_COL])
            )
            self.versions.upsert(
                scratch.keep(build_account_versions(timelines), "versions"),
                [DEVICE_COL],
            )
            self._sightings.append(new_observations)
