"""Helpers for running NumPy and Arrow code on bounded-size batches in Spark tasks."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.files import HadoopFileSystem
from footfall.sources.scratch import new_scratch_path

# Arrays derived from a text chunk of this size fit in the CPU cache.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 * CHUNK_BYTES

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 256
_SUM_SHARDS = 32
_TASKS_PER_MERGE_GROUP = 500

_prepared_sessions = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size.

    A user-configured batch size is left unchanged.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_sessions:
        return
    package = Path(__file__).parents[1]
    # If the package is not a directory, it is an archive already submitted with the job.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        path = new_scratch_path(spark, package.name) + ".zip"
        HadoopFileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _prepared_sessions.add(spark.sparkContext)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `limit` bytes of `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + np.int64(
            _ROW_BYTES
        )
        target_bytes = sizes.sum() // max(round(sizes.sum() / limit), 1) + 1
        for start, stop in pairwise(
            find_run_offsets((np.cumsum(sizes) - sizes) // target_bytes)
        ):
            yield batch.slice(start, stop - start)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run sizes into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` with a function that yields lists of columns (arrays or sequences)."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                arrays = [
                    _to_arrow_array(column, field.type)
                    for column, field in zip(columns, arrow_schema)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable,
    schema: str,
    column: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows and build a DataFrame from the columns it returns."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, column, limit)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func`, which yields lists of columns, to bounded-size groups with numeric keys.

    `func` receives a batch of complete groups and their offsets. For millions of small groups, this
    is much cheaper than the per-group data transfer of `applyInArrow`.
    """

    def process_partition(batches):
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            bounds = find_run_offsets(
                *(
                    part
                    for key in keys
                    for part in _split_values_and_null_mask(batch[key])
                )
            )[:-1]
            if len(bounds) > 1:
                yield from func(batch.slice(0, bounds[-1]), bounds)
            pending = batch.slice(bounds[-1])
        if pending is not None:
            yield from func(pending, np.array([0, len(pending)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Build a UDF that applies `func` to chunks of texts, passed as Arrow arrays."""
    prepare_session(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            yield pa.concat_arrays([func(chunk["text"]) for chunk in chunks])
        _release_memory()

    return F.arrow_udf(run, return_type)


def sum_over_texts(
    docs: DataFrame, accumulate: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Aggregate all texts into one array by calling `accumulate(total, texts)` on every chunk.

    Each task keeps one partial sum. These are merged by shard, first within groups of tasks and
    then globally, so only the final result is collected to the driver.
    """

    def compute_partial_sums(batches):
        total = np.zeros(shape)
        merge_group = TaskContext.get().partitionId() // _TASKS_PER_MERGE_GROUP
        for chunk in iter_chunks(batches):
            accumulate(total, chunk["text"])
        if total.any():
            shards = [
                shard.tobytes() for shard in np.array_split(total.ravel(), _SUM_SHARDS)
            ]
            yield [range(_SUM_SHARDS), shards, [merge_group] * _SUM_SHARDS]

    def merge_sums(batches):
        totals = {}
        for batch in batches:
            for shard, values in zip(batch["shard"].to_pylist(), batch["values"]):
                totals[shard] = totals.get(shard, 0) + np.frombuffer(values.as_py())
        yield [list(totals), [total.tobytes() for total in totals.values()]]

    schema = "shard int, values binary"
    partial_sums = map_batches(
        docs.select("text"), compute_partial_sums, f"{schema}, lot int"
    )
    partial_sums = map_batches(
        partial_sums.repartition("shard", "lot"), merge_sums, schema
    )
    shards = sorted(
        map_batches(partial_sums.repartition("shard"), merge_sums, schema).collect()
    )
    if not shards:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(values) for _, values in shards]).reshape(
        shape
    )


def _release_memory() -> None:
    """Return unused memory to the OS, as reused Python workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _split_values_and_null_mask(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return values.fill_null(0).to_numpy(), values.is_null().to_numpy(
        zero_copy_only=False
    )


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
