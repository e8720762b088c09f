"""Sum the weights of long key lists using a lookup table that is too large to broadcast."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.tasks import (
    sizes_to_offsets,
    map_batches,
    map_groups,
    find_run_offsets,
)

WEIGHTS_PER_SHARD = 500_000

_WEIGHT_SHARD_SCHEMA = "shard long, keys array<long>, weights array<double>"
_LOOKUP_REQUEST_SCHEMA = (
    "shard long, keys array<long>, lot long, rows array<long>, sizes array<int>"
)
_PARTIAL_SUM_SCHEMA = "shard long, lot long, rows array<long>, sums array<double>"


def sum_key_weights(
    key_lists: DataFrame, weights: DataFrame, weights_per_shard: int = WEIGHTS_PER_SHARD
) -> DataFrame:
    """Return the `total` weight for each `row` with non-empty `keys`. Row ids must be unique.

    `weights` is a materialised table with one `weight` per hashed `key`. Repeated keys count once
    per occurrence, and keys missing from the table contribute zero.

    A join would shuffle and sort one row per key occurrence. Instead, the table is split into
    shards of at most about `weights_per_shard` keys. Each batch of lists, identified by `lot`,
    produces one lookup request row and one row of partial sums per shard. A task keeps one shard
    in memory while streaming its requests.
    """
    num_partitions = int(
        key_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(num_partitions, weights.count() // weights_per_shard + 1)

    def sort_by_shard(keys):
        shard_ids = (keys % num_shards).astype(np.min_scalar_type(num_shards))
        order = np.argsort(shard_ids, kind="stable")
        return order, shard_ids[order], find_run_offsets(shard_ids[order])

    def build_weight_shards(batches):
        for batch in batches:
            order, shard_ids, shard_offsets = sort_by_shard(batch["key"].to_numpy())
            columns = (
                pa.ListArray.from_arrays(shard_offsets, column.take(order))
                for column in batch.columns
            )
            yield [shard_ids[shard_offsets[:-1]], *columns]

    def build_lookup_requests(batches):
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy()
            row_ids = batch["row"].to_numpy().repeat(_get_list_lengths(batch["keys"]))
            order, shard_ids, shard_offsets = sort_by_shard(keys)
            run_offsets = find_run_offsets(shard_ids, row_ids[order])
            shard_run_offsets = np.searchsorted(run_offsets, shard_offsets)
            yield [
                shard_ids[shard_offsets[:-1]],
                pa.ListArray.from_arrays(shard_offsets, keys[order]),
                row_ids[:1].repeat(len(shard_offsets) - 1),
                pa.ListArray.from_arrays(
                    shard_run_offsets, row_ids[order[run_offsets[:-1]]]
                ),
                pa.ListArray.from_arrays(shard_run_offsets, np.diff(run_offsets)),
            ]

    weight_shards = map_batches(
        weights.select("key", "weight"), build_weight_shards, _WEIGHT_SHARD_SCHEMA
    )
    requests = map_batches(
        key_lists.select("row", "keys"), build_lookup_requests, _LOOKUP_REQUEST_SCHEMA
    )
    combined = weight_shards.unionByName(
        requests, allowMissingColumns=True
    ).repartition("shard")
    # Weight rows have a null `lot`, so they sort before the requests in their shard.
    partial_sums = map_batches(
        combined.sortWithinPartitions("shard", "lot"), _answers, _PARTIAL_SUM_SCHEMA
    )
    return map_groups(
        partial_sums,
        ["lot"],
        _merge_partial_sums,
        "row long, total double",
        order=["shard"],
    )


def _get_list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield `(shard_id, is_request, rows)` for each run of a shard's weight or request rows."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_request = batch["lot"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(find_run_offsets(shard_ids, is_request)):
            yield shard_ids[start], is_request[start], batch.slice(start, stop - start)


def _answers(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for _, shard_runs in groupby(_parts(batches), itemgetter(0)):
        # Missing keys resolve to index -1, which holds a zero weight.
        key_index = pd.Index([], np.int64)
        weights = np.zeros(1)
        for is_request, runs in groupby(shard_runs, itemgetter(1)):
            if not is_request:
                weight_shard = pa.concat_batches([batch for *_, batch in runs])
                key_index = pd.Index(weight_shard["keys"].flatten().to_numpy())
                weights = np.append(weight_shard["weights"].flatten().to_numpy(), 0.0)
                continue
            for *_, batch in runs:
                key_weights = weights[
                    key_index.get_indexer(batch["keys"].flatten().to_numpy())
                ]
                sums = np.add.reduceat(
                    key_weights,
                    sizes_to_offsets(batch["sizes"].flatten().to_numpy())[:-1],
                )
                sums = pa.ListArray.from_arrays(
                    sizes_to_offsets(_get_list_lengths(batch["rows"])), sums
                )
                yield [batch["shard"], batch["lot"], batch["rows"], sums]


def _merge_partial_sums(answers: pa.RecordBatch, _: np.ndarray) -> Iterator[list]:
    row_indices, row_ids = pd.factorize(answers["rows"].flatten().to_numpy())
    yield [row_ids, np.bincount(row_indices, answers["sums"].flatten().to_numpy())]
