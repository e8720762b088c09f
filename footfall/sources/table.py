"""Date-partitioned tables stored as plain Parquet, which any tool can read directly:

    <table>/<day column>=<yyyy-MM-dd>/[<bucket>=<number>/]part-*.parquet

Spark's dynamic partition overwrite stages new files and swaps them in on commit, so the directory
holds one copy of the current rows. A job interrupted during the commit can be rerun. That is unsafe
for rows derived from the files they replace, so those are first staged next to the table, and an
interrupted commit is completed the next time the table is opened. Concurrent writers are not
supported.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.lookup import lookup
from footfall.session import configured
from footfall.sources.files import HadoopFileSystem
from footfall.sources.schemas import dataframe_ddl, empty_dataframe
from footfall.window import DateLike, ExtractWindow

logger = logging.getLogger(__name__)

# The partition values in a directory path: date, bucket, or both.
Partition = tuple[str, ...]

# Each file has a fixed write overhead, so avoid coalescing many small partitions into one task.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
_CLEAR_PARALLELISM = 8


class Bucket(NamedTuple):
    """An additional partition column whose integer value, `number`, is derived from a row's key."""

    name: str
    number: Column

    @classmethod
    def by_hash(cls, key: str, num_buckets: int) -> "Bucket":
        return cls(
            f"bucket_of_{num_buckets}", F.pmod(F.xxhash64(key), F.lit(num_buckets))
        )

    @classmethod
    def by_month(cls, date_col: Column | str) -> "Bucket":
        return cls("month", F.year(date_col) * 100 + F.month(date_col))


def repartition_by_day(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance so a low-volume day gets one file and a high-volume day is split across tasks.

    The initial partition count is high enough that large days rarely collide. Adaptive query
    execution then evens out the partition sizes.
    """
    return df.hint("rebalance", 256, *columns)


class Table:
    """A Parquet table, optionally partitioned by `day_column` (never null) and `bucket`.

    `schema` is only needed to read a table that has no files. Writers may record an increasing
    `progress` number (a batch or run ID) with each write. A write whose number the table has
    already reached is skipped, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        schema: str | None = None,
        bucket: Bucket | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.day_column = day_column
        self._schema = schema
        self._bucket = bucket
        self._levels = [name for name in (day_column, bucket and bucket.name) if name]
        self._files = HadoopFileSystem(spark, self.path)
        self._progress_file = f"{self.path}/_progress"
        for plan_file in self._files.glob(f"{self.path}.pending", "*/plan.json"):
            self._swap_in(f"{self.path}.pending/{plan_file.partition('/')[0]}")

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._files.exists(self._progress_file)

    def progress(self) -> int | None:
        progress_text = self.exists() and self._files.read_text(self._progress_file)
        return int(progress_text) if progress_text else None

    def has_reached(self, progress: int | None) -> bool:
        last_committed = self.progress()
        return (
            progress is not None
            and last_committed is not None
            and last_committed >= progress
        )

    def partitions(self, days: Iterable[DateLike] | None = None) -> set[Partition]:
        """Return the existing partitions, optionally limited to `days`."""
        return set(map(_parse_partition, self._data_files(days)))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of `df`, bounded by the date and bucket counts."""
        values_df = self._placed(df).select(*self._levels).distinct()
        return (
            {tuple(map(str, row)) for row in values_df.collect()}
            if self._levels
            else {()}
        )

    def days_of(self, df: DataFrame) -> list[str]:
        return [str(day) for (day,) in df.select(self.day_column).distinct().collect()]

    def read(self, days: Iterable[DateLike] | None = None) -> DataFrame:
        """Read all days or only `days`. The result is valid until those partitions are rewritten."""
        return self._read(self.partitions(days))

    def read_partitions(self, partitions: set[Partition]) -> DataFrame:
        return self._read(partitions & self.partitions(self._days_in(partitions)))

    def matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows matching `keys_df` on `keys` (null-safe), reading only its partitions."""
        existing_df = self.read_partitions(self.partitions_of(keys_df))
        return lookup(
            existing_df,
            keys_df.select(*keys).distinct(),
            keys,
            "left_semi",
            nulls_match=True,
        )

    def replace(
        self,
        df: DataFrame,
        days: Iterable[DateLike] | None = None,
        progress: int | None = None,
        *,
        balanced: bool = False,
    ) -> None:
        """Overwrite `days`, or the whole table, with `df`, which must not read from this table.

        Set `balanced` to skip the rebalance when `df` is already partitioned for writing.
        """
        if not self.has_reached(progress):
            self._overwrite(df, self._data_files(days), balanced)
            self._record(progress)

    def rewrite(
        self, df: DataFrame, partitions: set[Partition], progress: int | None = None
    ) -> None:
        """Stage `df`, then overwrite the partitions it was derived from."""
        if self.has_reached(progress):
            return
        staging_dir = f"{self.path}.pending/{uuid4().hex}"
        try:
            df.write.parquet(f"{staging_dir}/rows")
        except Exception:
            self._files.remove_folder(staging_dir)
            raise
        plan = {
            "schema": dataframe_ddl(df),
            "partitions": sorted(partitions),
            "progress": progress,
        }
        self._files.write_text(f"{staging_dir}/plan.json", json.dumps(plan))
        self._swap_in(staging_dir)
        self._files.remove_folder(staging_dir)

    def append(
        self, df: DataFrame, progress: int | None = None, balanced: bool = False
    ) -> None:
        """Append `df`. Retrying an interrupted write may create duplicates; see `insert_missing`."""
        if not self.has_reached(progress):
            self._write(df, "append", balanced)
            self._record(progress)

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], progress: int | None = None
    ) -> None:
        """Append rows whose key is not already in their partition, using null-safe matching."""
        if self._files.exists(self.path):
            self._schema = self._schema or dataframe_ddl(df)
            existing_df = self.read_partitions(self.partitions_of(df))
            df = lookup(df, existing_df, keys, "left_anti", nulls_match=True)
        self.append(df, progress)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        progress: int | None = None,
        superseded_df: DataFrame | None = None,
    ) -> None:
        """Upsert `df` on `keys`, using null-safe matching.

        Only the affected partitions are rewritten. If rows can be deleted or change their key or
        partition, pass their existing versions as `superseded_df`.
        """
        if not self.exists():
            self.replace(df, progress=progress)
        elif not self.has_reached(progress):
            affected_partitions = self.partitions_of(df)
            keys_df = df.select(*keys)
            if superseded_df is not None:
                affected_partitions |= self.partitions_of(superseded_df)
                keys_df = keys_df.union(superseded_df.select(*keys))
            self._schema = self._schema or dataframe_ddl(df)
            existing_df = self.read_partitions(affected_partitions)
            unchanged_df = lookup(
                existing_df, keys_df.distinct(), keys, "left_anti", nulls_match=True
            )
            self.rewrite(df.unionByName(unchanged_df), affected_partitions, progress)

    def _swap_in(self, staging_dir: str) -> None:
        """Commit a staged rewrite, unless its plan is incomplete or already marked done."""
        try:
            plan = json.loads(self._files.read_text(f"{staging_dir}/plan.json"))
        except json.JSONDecodeError:
            return
        partitions = set(map(tuple, plan["partitions"]))
        files = self._data_files(self._days_in(partitions))
        stale_files = {file for file in files if _parse_partition(file) in partitions}
        self._overwrite(
            self.spark.read.schema(plan["schema"]).parquet(f"{staging_dir}/rows"),
            stale_files,
        )
        self._record(plan["progress"])
        self._files.write_text(f"{staging_dir}/plan.json", "done")

    def _overwrite(
        self, df: DataFrame, stale_files: set[str], balanced: bool = False
    ) -> None:
        if not self._levels:
            raise ValueError(f"{self.path} has no partitions that could be replaced")
        self._write(df, "overwrite", balanced)
        # Dynamic overwrite skips partitions that receive no rows, so clear those individually.
        remaining_files = stale_files & self._data_files(
            self._days_in(map(_parse_partition, stale_files))
        )
        if remaining_files:
            empty_df = empty_dataframe(self.spark, dataframe_ddl(df)).drop(
                *self._levels
            )

            @inheritable_thread_target(self.spark)
            def clear_partition(partition: Partition) -> None:
                empty_df.write.parquet(self._folder(partition), mode="overwrite")

            with ThreadPoolExecutor(_CLEAR_PARALLELISM) as pool:
                list(
                    pool.map(
                        clear_partition, set(map(_parse_partition, remaining_files))
                    )
                )

    def _write(self, df: DataFrame, mode: str, balanced: bool = False) -> None:
        self._schema = self._schema or dataframe_ddl(df)
        df = self._placed(df)
        if self._levels and not balanced:
            df = repartition_by_day(df, *self._levels)
        with configured(df.sparkSession, _WRITE_SETTINGS):
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode, self._levels)

    def _record(self, progress: int | None) -> None:
        if progress is not None or not self.exists():
            self._files.write_text(
                self._progress_file, "" if progress is None else str(progress)
            )
        logger.info("wrote to %s", self.path)

    def _read(self, partitions: set[Partition]) -> DataFrame:
        if not partitions:
            if self._schema is None:
                raise FileNotFoundError(f"{self.path} holds no such rows")
            return empty_dataframe(self.spark, self._schema)
        reader = self.spark.read.option("basePath", self.path)
        with configured(self.spark, listing_settings(self.spark)):
            df = reader.load(
                sorted(map(self._folder, partitions)), "parquet", self._schema
            )
        if self._schema:
            return df.selectExpr(*StructType.fromDDL(self._schema).names)
        return df.withColumns(
            {name: F.col(name).cast("string") for name in self._levels}
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        # Dates produce the same partition paths as strings and sort much faster.
        date_exprs = (
            {self.day_column: F.to_date(self.day_column)} if self.day_column else {}
        )
        return df.withColumns(date_exprs | dict([self._bucket] if self._bucket else []))

    def _folder(self, partition: Partition) -> str:
        return "/".join([self.path, *map("{}={}".format, self._levels, partition)])

    def _days_in(self, partitions: Iterable[Partition]) -> set[str] | None:
        return {partition[0] for partition in partitions} if self.day_column else None

    def _data_files(self, days: Iterable[DateLike] | None) -> set[str]:
        partition_globs = [f"{name}=*" for name in self._levels]
        if days is not None:
            if not (days := sorted(set(map(str, days)))):
                return set()
            partition_globs[0] = f"{self.day_column}={{{','.join(days)}}}"
        return set(
            self._files.glob(self.path, "/".join([*partition_globs, "part-*.parquet"]))
        )


def get_incremental_window(since: DateLike, table: Table) -> ExtractWindow:
    """Return the date window for an incremental run. The table must already cover earlier dates."""
    window = ExtractWindow.of(since, date.max)
    if window.start > date.min and not table.exists():
        raise ValueError(
            f"{table.path} has nothing for the days before {since}; run it in full first"
        )
    return window


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism to avoid one task per small directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


def _parse_partition(file: str) -> Partition:
    return tuple(segment.partition("=")[2] for segment in file.split("/")[:-1])
