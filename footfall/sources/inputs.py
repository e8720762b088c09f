"""Readers for a data directory that stores each input as a `<table>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.grouping import union_by_name
from footfall.session import configured
from footfall.sources.files import HadoopFileSystem
from footfall.sources.schemas import (
    EVENT_COLUMNS,
    INPUT_TABLES,
    check_columns,
    to_ddl,
    empty_dataframe,
)
from footfall.sources.table import listing_settings
from footfall.window import ExtractWindow


def input_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the `INPUT_TABLES` with its declared schema."""
    path = input_path(data_dir, table_name)
    columns = INPUT_TABLES[table_name]
    with configured(spark, listing_settings(spark)):
        df = spark.read.schema(to_ddl(columns)).parquet(path)
    # Partition discovery puts partition columns last and may add a bucket column.
    return df if df.columns == list(columns) else df.selectExpr(*columns)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "app_events")


def check_event_files(spark: SparkSession, data_dir: str) -> None:
    """Validate the event files' schema, since a missing column would otherwise be read as nulls."""
    path = input_path(data_dir, "app_events")
    events_df = spark.read.parquet(path, mergeSchema=True)
    expected_types = dict(EVENT_COLUMNS)
    if any(
        name.startswith("event_date=")
        for name in HadoopFileSystem(spark, path).names(path)
    ):
        # A partition column comes from the directory name, so it has no stored type to validate.
        del expected_types["event_date"]
    check_columns(events_df.schema, expected_types, path)


def read_daily_files(
    spark: SparkSession, pattern: str, window: ExtractWindow
) -> DataFrame:
    """Read the window's events from files matching a glob with date placeholders.

    With `exports/*_%Y%m%d.parquet`, only the window's files are opened. Days without a file are
    skipped, and a file that matches several days is read once.
    """
    directory, _, name_pattern = pattern.rpartition("/")
    directory = directory or "."
    fs = HadoopFileSystem(spark, directory)
    globs = {day.strftime(name_pattern) for day in window.days}
    paths = sorted(
        {f"{directory}/{name}" for glob in globs for name in fs.glob(directory, glob)}
    )
    # A directory may be partitioned by date, and partition discovery only works if it is read alone.
    file_paths = [path for path in paths if fs.is_file(path)]
    path_groups = [file_paths, *([path] for path in paths if path not in file_paths)]
    reader = spark.read.schema(to_ddl(EVENT_COLUMNS))
    dfs = (
        reader.parquet(*group).select(*EVENT_COLUMNS) for group in path_groups if group
    )
    return window.rows_of(
        union_by_name(empty_dataframe(spark, to_ddl(EVENT_COLUMNS)), *dfs)
    )


def stream_events(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream events from a directory as files arrive, or from a single file."""
    reader = spark.readStream.schema(to_ddl(EVENT_COLUMNS))
    # By default, Spark skips files modified more than a week before the newest one.
    reader = reader.option("maxFileAge", "36500d")
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use braces to make the name a glob.
        directory, _, file_name = path.rpartition("/")
        path = f"{directory}/{{{file_name}}}"
    return reader.parquet(path).select(*EVENT_COLUMNS)
