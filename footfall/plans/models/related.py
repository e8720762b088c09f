"""Top-N sparse matrix multiplication of device views by item affinities.

The full product has one term per view and related item, far too many to shuffle. Devices are
therefore packed into blocks and items into shards, both of bounded size. Each task multiplies a
block by a shard and emits only each device's top items for that shard.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL
from footfall.llm.tasks import (
    sizes_to_offsets,
    map_batches,
    expand_run_indices,
    find_run_offsets,
)
from footfall.sources.scratch import Scratch

VIEWS_PER_BLOCK = 250_000
LINKS_PER_SHARD = 1_000_000

_TERMS_PER_BATCH = 100_000


def get_top_related_items(
    devices: DataFrame, items: DataFrame, top_n: int, scratch: Scratch
) -> DataFrame:
    """Return each device's `top_n` unviewed related items per shard, by `score` and then name.

    `items` has a unique `rank`, a `popularity`, and `affinities` with the ranks in `sources`.
    `devices` has the `viewed` item ranks and `floor`, the minimum score to return.
    """
    parallelism = devices.sparkSession.sparkContext.defaultParallelism
    blocks = _pack_blocks(
        devices, DEVICE_COL, "viewed", VIEWS_PER_BLOCK, scratch, least=parallelism
    )
    shards = _pack_blocks(items, "item", "sources", LINKS_PER_SHARD, scratch)
    tiles = (
        shards.toDF("shard")
        .hint("shuffle_replicate_nl")
        .crossJoin(blocks.toDF("block"))
    )

    def multiply_tiles(batches):
        for batch in batches:
            for block, shard in zip(batch["block"], batch["shard"]):
                yield from _top_items_in_tile(block.values, shard.values, top_n)

    return map_batches(
        tiles, multiply_tiles, f"{DEVICE_COL} string, item string, score double"
    )


def _pack_blocks(
    df: DataFrame,
    key: str,
    array_col: str,
    limit: int,
    scratch: Scratch,
    least: int = 1,
) -> DataFrame:
    """Pack rows into materialized arrays, each with up to roughly `limit` `array_col` elements."""
    df = scratch.keep(df, array_col)
    num_blocks = max(
        (df.agg(F.sum(F.size(array_col))).first()[0] or 0) // limit + 1, least
    )
    partitioned = df.withColumn(
        "lot", F.pmod(F.hash(key), F.lit(num_blocks))
    ).repartitionById(num_blocks, "lot")
    packed = partitioned.groupBy("lot").agg(
        F.collect_list(F.struct(*df.columns)).alias("rows")
    )
    return scratch.keep(packed.select("rows"), "packed")


def _top_items_in_tile(
    devices: pa.StructArray, items: pa.StructArray, top_n: int
) -> Iterator[list]:
    items = items.take(pc.sort_indices(items.field("item")))
    popularity = items.field("popularity").to_numpy()
    min_scores = devices.field("floor").to_numpy()
    target_idx, source_ranks = _flatten_lists(items.field("sources"))
    order = np.argsort(source_ranks, kind="stable")
    target_idx = target_idx[order]
    source_ranks = source_ranks[order]
    affinities = items.field("affinities").flatten().to_numpy()[order]

    viewer_idx, viewed_ranks = _flatten_lists(devices.field("viewed"))
    starts = np.searchsorted(source_ranks, viewed_ranks)
    counts = np.searchsorted(source_ranks, viewed_ranks, "right") - starts
    viewed_item_idx = (
        pc.index_in(viewed_ranks, items.field("rank")).fill_null(-1).to_numpy()
    )
    device_term_offsets = sizes_to_offsets(counts)[
        np.searchsorted(viewer_idx, viewer_idx)
    ]
    for lo, hi in pairwise(find_run_offsets(device_term_offsets // _TERMS_PER_BATCH)):
        row_offsets = (viewer_idx[lo:hi] - viewer_idx[lo]) * len(items)
        sizes = counts[lo:hi]
        link_idx = np.repeat(
            starts[lo:hi] - sizes_to_offsets(sizes)[:-1], sizes
        ) + np.arange(sizes.sum())
        cells, sums = _sum_by_cell(
            np.repeat(row_offsets, sizes) + target_idx[link_idx], affinities[link_idx]
        )
        device_idx, item_idx = np.divmod(
            cells + viewer_idx[lo] * len(items), len(items)
        )
        scores = sums + popularity[item_idx]
        top_idx = np.flatnonzero(scores >= min_scores[device_idx])
        top_idx = top_idx[
            ~np.isin(
                cells[top_idx],
                (row_offsets + viewed_item_idx[lo:hi])[viewed_item_idx[lo:hi] >= 0],
            )
        ]
        top_idx = top_idx[np.lexsort((-scores[top_idx], device_idx[top_idx]))]
        top_idx = top_idx[
            expand_run_indices(np.diff(find_run_offsets(device_idx[top_idx])))[1]
            < top_n
        ]
        ids = devices.field(DEVICE_COL).take(device_idx[top_idx]), items.field(
            "item"
        ).take(item_idx[top_idx])
        yield [*ids, scores[top_idx]]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index and the value of every element."""
    return (
        expand_run_indices(lists.value_lengths().to_numpy())[0],
        lists.flatten().to_numpy(),
    )


def _sum_by_cell(cells: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and the sums of their terms, which must be positive."""
    if cells.max(initial=0) < 16 * len(cells):
        sums = np.bincount(cells, terms)
        unique_cells = np.flatnonzero(sums > 0)
        return unique_cells, sums[unique_cells]
    unique_cells, inverse_idx = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse_idx, terms)
