"""Write a stream to tables with exactly-once semantics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.session import configured
from footfall.sources.files import HadoopFileSystem
from footfall.sources.inputs import stream_events
from footfall.sources.scratch import Scratch
from footfall.sources.table import Bucket, Table, listing_settings

logger = logging.getLogger(__name__)

# State is unbounded without watermarks, so keep it in RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and bucketing options for a stream.

    By default a stream processes the available files and then stops. Set `every` to a trigger
    interval, such as "5 minutes", to keep polling for new files. `files_per_batch` limits the size
    of a micro-batch; remaining files are deferred to the next one. Date partitions are hashed by
    key into `buckets` buckets, and a batch only touches those containing its keys. The bucket count
    is fixed on the stream's first run.
    """

    every: str | None = None
    files_per_batch: int = 10_000
    buckets: int = 4


class MicroBatch(NamedTuple):
    """A micro-batch with scratch space scoped to its lifetime.

    After a restart, Spark replays the unfinished batch with the same rows and `number`. Passing
    that number as a table's `progress` ensures the batch is applied only once.
    """

    rows: DataFrame
    number: int
    scratch: Scratch

    def kept(self) -> DataFrame:
        """Materialize the batch for a sink that reads it several times."""
        return self.scratch.keep(self.rows, "batch")


class EventStream:
    """A stream of the event files at `source_path`, with its checkpoint and tables in `output_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        pace: Pace = Pace(),
    ):
        self.events = stream_events(spark, source_path, pace.files_per_batch)
        self._spark = spark
        self._folder = output_dir
        self._pace = pace
        fs = HadoopFileSystem(spark, output_dir)
        bucket_count_path = f"{output_dir}/buckets"
        if not (fs.exists(bucket_count_path) and fs.read_text(bucket_count_path)):
            fs.write_text(bucket_count_path, str(pace.buckets))
        self._buckets = int(fs.read_text(bucket_count_path))

    def bucket(self, key: str) -> Bucket:
        return Bucket.by_hash(key, self._buckets)

    def table(
        self,
        name: str,
        day_column: str | None,
        schema: str,
        bucket: Bucket | str | None = None,
    ) -> Table:
        """Open one of the stream's tables. Pass a column name as `bucket` to bucket by its hash."""
        bucket = self.bucket(bucket) if isinstance(bucket, str) else bucket
        return Table(self._spark, f"{self._folder}/{name}", day_column, schema, bucket)

    def run(self, stream_df: DataFrame, sink: Callable[[MicroBatch], None]) -> None:
        """Pass each batch's new or updated rows of `stream_df` to `sink` until the query ends."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self._spark) as scratch:
                sink(MicroBatch(batch_df, batch_id, scratch))
            logger.info("batch %d is in %s", batch_id, self._folder)

        interval = self._pace.every
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with configured(self._spark, STATE_SETTINGS | listing_settings(self._spark)):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
