"""Link similar documents within groups of any size and compute the connected components."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.stages import StageStore
from footfall.llm.tasks import map_batches, map_groups
from footfall.llm.words import mix64
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup

LINKS_PER_TASK = 250_000


def spanning_links(
    members: DataFrame,
    with_content: Callable[[DataFrame], DataFrame],
    similar: Callable[[pa.RecordBatch], np.ndarray],
    stages: StageStore,
    subgroups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all within-group similar pairs.

    `members` has a `group`, a `doc_id` and the group's number of `slices`, chosen so that two
    slices (a tile) fit in one task. `with_content` adds the columns that `similar` needs to compute
    a tile's square adjacency matrix. Each tile yields fewer edges than it has rows.

    Every slice is first compared with the group's slice 0. Members connected to the largest
    component of slice 0 need not be compared with each other, so a huge group of near-duplicates
    takes linear work. The unmatched members, flagged as `stray`, are then compared with all slices.

    In a long chain of edits nearly all members are unmatched, which would take quadratic work.
    `subgroups` receives the `doc_id` and parent group (`whole`) of such members, and assigns
    smaller groups and their slice counts so that every similar pair shares a subgroup. Subgroups
    are used only where they shuffle fewer rows.
    """

    def compute_edges(tiled_members: DataFrame) -> DataFrame:
        def compare_tiles(batch, offsets):
            tile_edges = [
                _link_tile(batch.slice(start, stop - start), similar)
                for start, stop in pairwise(offsets)
            ]
            yield [np.concatenate(column) for column in zip(*tile_edges)]

        schema = "group long, a long, b long, stray boolean"
        edges = map_groups(
            tiled_members,
            ["group", "tile"],
            compare_tiles,
            schema,
            order=["slice", "doc_id"],
        )
        return stages.keep(edges, "links")

    last_slice = F.col("slices") - 1
    members = members.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    tile_ids = F.when(
        F.col("slice") == 0, F.sequence(F.least(F.lit(1), last_slice), last_slice)
    )
    tile_id = F.explode(tile_ids.otherwise(F.array("slice")))
    edges = compute_edges(with_content(members).withColumn("tile", tile_id))
    unmatched = edges.where("stray").select(
        "group", F.col("a").alias("doc_id"), "stray"
    )
    edge_dfs = [edges]
    if not unmatched.isEmpty():
        pending_members = stages.keep(
            _with_unmatched_tiles(members, unmatched.distinct()), "unsettled"
        )
        split_candidates = pending_members.where("stray_slices > 1")
        if subgroups and not split_candidates.isEmpty():
            subgroup_members = stages.keep(
                _select_cheaper_subgroups(members, split_candidates, subgroups, stages),
                "parts",
            )
            edge_dfs.append(
                spanning_links(
                    subgroup_members.drop("whole"), with_content, similar, stages
                )
            )
            split_groups = subgroup_members.select(
                F.col("whole").alias("group")
            ).distinct()
            pending_members = stages.keep(
                lookup(pending_members, split_groups, ["group"], "anti"), "unsettled"
            )
        edge_dfs.append(
            compute_edges(
                with_content(pending_members).withColumn(
                    "tile", F.explode(_assign_unmatched_tiles())
                )
            )
        )
    return union_by_name(*edge_dfs).where(F.col("a") != F.col("b")).select("a", "b")


def components(
    edges: DataFrame, stages: StageStore, per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `doc_id` with the smallest id in its connected component, as `component`.

    `edges` is a materialised table with columns `a` and `b`. Each task contracts about `per_task`
    edges into star graphs. Stars that share a document are then linked, giving a smaller graph for
    the next iteration. Centres are re-randomised in each iteration so that chains shrink as fast as
    other graphs.
    """
    label_history = []
    while (num_edges := edges.count()) or not label_history:
        seed = len(label_history)
        partitioned_edges = edges.repartition(num_edges // per_task + 1)
        stars = map_batches(
            partitioned_edges, _make_contraction_fn(seed), "doc_id long, centre long"
        )
        # A document has at most one centre per task.
        centres = stars.groupBy("doc_id").agg(F.collect_set("centre").alias("centres"))
        centres = stages.keep(
            centres.withColumn("centre", F.array_min("centres")), "centres"
        )
        label_history.append(centres.select("doc_id", "centre"))
        edges = centres.select(
            F.explode("centres").alias("a"), F.col("centre").alias("b")
        )
        edges = edges.where(F.col("a") != F.col("b")).distinct()

    labels = label_history.pop()
    for prev_labels in reversed(label_history):
        joined_labels = lookup(prev_labels, labels.toDF("centre", "later"), ["centre"])
        labels = joined_labels.select(
            "doc_id", F.coalesce("later", "centre").alias("centre")
        )
        labels = stages.keep(labels, "labels")
    component_ids = labels.groupBy("centre").agg(F.min("doc_id").alias("component"))
    return lookup(labels, component_ids, ["centre"], "inner").select(
        "doc_id", "component"
    )


def _with_unmatched_tiles(members: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Return the members outside slice 0 of groups that have unmatched documents.

    `stray_slices` is the number of slices needed to hold the group's unmatched documents.
    """
    flagged_members = lookup(
        members.where("slice > 0 AND slices > 2"), unmatched, ["group", "doc_id"]
    )
    unmatched_fraction = F.count("stray") / F.count("*")
    slice_counts = flagged_members.groupBy("group").agg(
        F.ceil(unmatched_fraction * F.max("slices")).alias("stray_slices")
    )
    return lookup(
        flagged_members, slice_counts.where("stray_slices > 0"), ["group"], "inner"
    )


def _select_cheaper_subgroups(
    members: DataFrame,
    split_candidates: DataFrame,
    subgroups: Callable,
    stages: StageStore,
) -> DataFrame:
    """Return subgroups for candidates where splitting shuffles fewer rows in the worst case."""
    unsplit_costs = split_candidates.groupBy(F.col("group").alias("whole")).agg(
        F.sum("stray_slices").alias("trips")
    )
    members = members.select(F.col("group").alias("whole"), "doc_id")
    subgroup_members = stages.keep(
        subgroups(lookup(members, unsplit_costs, ["whole"], "semi")), "subgroups"
    )
    max_split_costs = subgroup_members.groupBy("whole").agg(
        F.sum("slices").alias("worst")
    )
    return lookup(
        subgroup_members,
        max_split_costs.join(unsplit_costs, "whole").where("worst < trips"),
        ["whole"],
        "semi",
    )


def _assign_unmatched_tiles():
    """Return each row's tile ids. Tile `i * slices + j` pairs unmatched slice `i` and slice `j`."""
    num_slices = F.col("slices")
    num_unmatched_slices = F.col("stray_slices")
    member_tiles = F.sequence(
        F.col("slice"), num_unmatched_slices * num_slices - 1, num_slices
    )
    tile_offset = (
        F.pmod(F.xxhash64("doc_id", "group"), num_unmatched_slices) * num_slices
    )
    unmatched_tiles = F.sequence(tile_offset + 1, tile_offset + num_slices - 1)
    return F.when(
        F.col("stray"), F.array_union(member_tiles, unmatched_tiles)
    ).otherwise(member_tiles)


def _link_tile(tile: pa.RecordBatch, similar: Callable) -> list[np.ndarray]:
    doc_ids = tile["doc_id"].to_numpy()
    adjacency = similar(tile)
    roots = _find_component_roots(len(doc_ids), *np.nonzero(adjacency))
    is_unmatched = np.zeros(len(doc_ids), bool)
    if tile["slices"][0].as_py() > 2:
        first_slice_size = np.count_nonzero(tile["slice"].to_numpy() == 0)
        is_unmatched[first_slice_size:] = True
        if first_slice_size:
            pivot = np.bincount(
                _find_component_roots(
                    first_slice_size,
                    *np.nonzero(adjacency[:first_slice_size, :first_slice_size]),
                )
            ).argmax()
            is_unmatched &= roots != roots[pivot]
    output_mask = is_unmatched | (doc_ids != doc_ids[roots])
    return [
        tile["group"].to_numpy()[output_mask],
        doc_ids[output_mask],
        doc_ids[roots][output_mask],
        is_unmatched[output_mask],
    ]


def _make_contraction_fn(seed: int) -> Callable:
    def contract_edges(batches):
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if endpoints:
            doc_ids = np.hstack(endpoints).ravel()
            hashes = mix64(mix64(doc_ids.view(np.uint64)) + seed)
            _, first_indices, nodes = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            yield [
                doc_ids[first_indices],
                doc_ids[first_indices][
                    _find_component_roots(len(first_indices), *nodes.reshape(2, -1))
                ],
            ]

    return contract_edges


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges `src`, `dst`."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
