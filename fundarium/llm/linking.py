"""Connected components of links within groups, without materializing all pairs or collecting a group in one task.

Members are compared in *tiles* of bounded size, and each tile emits at most one edge per member.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.components import connected_components
from fundarium.operators.joins import broadcast_if_few
from fundarium.sources.scratch import Scratch

# Maps an array of member payloads to a boolean adjacency matrix of the linked pairs.
LinkPredicate = Callable[[pa.Array], np.ndarray]
# Reassigns members, each labeled with its current component ``root``, to new groups without losing any link.
Regroup = Callable[[DataFrame], DataFrame]

_BLOCK_BYTES = 4 << 20
# Comparing up to this many outlier blocks against their whole group costs no more than regrouping it.
_MAX_OUTLIER_BLOCKS = 2
_LINKS_PER_TASK = 1_000_000
_LINK_SCHEMA = "node long, root long"


def _build_star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Reduce edges, given as indices into the sorted ``nodes``, to one edge from each node to its component minimum."""
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return np.stack((nodes, nodes[roots]))[:, nodes != nodes[roots]]


def _to_record_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.hstack([np.zeros((2, 0), np.int64), *edges])), names=["node", "root"]
    )


def _filled_tiles(
    members: DataFrame, tiles: Column, *fields: Column | str
) -> DataFrame:
    """Collect members' ``fields`` into one row per group and tile in ``tiles``, dropping single-member tiles."""
    exploded = members.select(
        "group", F.explode(tiles).alias("tile"), F.struct(*fields).alias("member")
    )
    grouped = exploded.repartition("group", "tile").groupBy("group", "tile")
    return grouped.agg(F.sort_array(F.collect_list("member")).alias("members")).filter(
        F.size("members") > 1
    )


def _find_links_in_tiles(
    members: DataFrame, tiles: Column, start: Callable[[], LinkPredicate]
) -> DataFrame:
    """Return star edges that connect the linked members of each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        are_linked = start()
        for batch in batches:
            tile_columns = (tile.values.flatten() for tile in batch["members"])
            edges = [
                _build_star_edges(nodes.to_numpy(), *np.nonzero(are_linked(payloads)))
                for nodes, payloads in tile_columns
            ]
            yield _to_record_batch(edges)

    return (
        _filled_tiles(members, tiles, "node", "payload")
        .select("members")
        .mapInArrow(find_edges, _LINK_SCHEMA)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connected components."""
    if edges := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, indices = np.unique(np.hstack(edges), return_inverse=True)
        yield _to_record_batch([_build_star_edges(nodes, *indices.reshape(2, -1))])


def _connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute connected components by contracting edges within bounded partitions, then merging across partitions."""
    edges = scratch.keep(edges)
    num_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    star_edges = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, _LINK_SCHEMA
    )
    return (
        connected_components(star_edges, scratch)
        if num_partitions > 1
        else scratch.keep(star_edges)
    )


def _with_block_loads(
    members: DataFrame, block_rows: int, id_col: str = "node"
) -> DataFrame:
    """Add ``load``, the fraction of a block that each member occupies, and ``member``, a hash that identifies it."""
    load = F.least(
        F.greatest(F.lit(1 / block_rows), F.col("bytes") / _BLOCK_BYTES), F.lit(0.5)
    )
    return members.withColumns({"load": load, "member": F.xxhash64(id_col, "payload")})


def _find_large_groups(
    members: DataFrame, scratch: Scratch, *agg_exprs: Column
) -> DataFrame:
    """Return the groups that span multiple ``blocks``, with ``agg_exprs`` computed over their members."""
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.round(F.sum("load"), 6)).alias("blocks"), *agg_exprs
    )
    return scratch.keep(group_sizes.filter("blocks > 1"))


def _block(count: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("member", F.lit(seed)), F.col(count))


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups with multiple components. The largest is the ``core``; all other members are outliers."""
    components = members.groupBy("group", "root").agg(F.sum("load").alias("load"))
    group_stats = components.groupBy("group").agg(
        F.max(F.struct("load", "root")).alias("largest"),
        F.sum("load").alias("load"),
        F.count("*").alias("parts"),
    )
    return group_stats.filter("parts > 1").select(
        "group",
        F.col("largest.root").alias("core"),
        F.ceil("largest.load").alias("core_blocks"),
        F.ceil(F.col("load") - F.col("largest.load")).alias("stray_blocks"),
    )


def _assign_block_pairs(is_outlier: Column) -> tuple[Column, Column]:
    """Return a member's block and the blocks to compare it with. Core blocks come last and skip each other."""
    outlier_blocks = F.col("stray_blocks")
    own_block = F.when(is_outlier, _block("stray_blocks", 0)).otherwise(
        outlier_blocks + _block("core_blocks", 0)
    )
    return own_block, F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_blocks + F.col("core_blocks")).otherwise(
            outlier_blocks
        )
        - 1,
    )


def _build_outlier_tiles() -> Column:
    """Build the tiles that pair each outlier block with every other block."""
    own_block, paired_blocks = _assign_block_pairs(F.col("root") != F.col("core"))
    other_blocks = F.array_remove(paired_blocks, own_block)
    return F.transform(
        other_blocks,
        lambda other: F.struct(F.least(own_block, other), F.greatest(own_block, other)),
    )


def link_within_groups(
    members: DataFrame,
    start: Callable[[], LinkPredicate],
    scratch: Scratch,
    block_rows: int,
    known_links: DataFrame | None = None,
    regroup: Regroup | None = None,
) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node in its component, as if all pairs in every group were compared.

    ``members`` is a materialized DataFrame of group, node, payload and the payload size in ``bytes``.
    ``start`` is a predicate factory, called once per task. Root nodes are omitted from the result.

    A group of up to ``block_rows`` members and a few megabytes forms a single tile. A larger group is
    hash-partitioned into blocks of that size twice, independently, and its smallest member is
    replicated to every block. In linear time, this connects any large cluster of members that are
    mutually similar or that all contain the smallest member. Outliers (members outside the group's
    largest component) are then compared against the whole group, block by block. This is exact and
    costs O(outliers * group size). If there are many outliers, ``regroup``, when given, is applied
    first to try to split most of them into separate groups.
    """
    members = _with_block_loads(members, block_rows)
    large_groups = _find_large_groups(
        members, scratch, F.min_by("member", "bytes").alias("smallest")
    )
    all_small = large_groups.isEmpty()
    large_groups = broadcast_if_few(large_groups)

    tiles = (
        F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
        .when(
            F.col("member") == F.col("smallest"),
            F.sequence(F.lit(0), F.col("blocks") - 1),
        )
        .otherwise(F.array(_block("blocks", 1), F.col("blocks") + _block("blocks", 2)))
    )
    edges = _find_links_in_tiles(
        members.join(large_groups, "group", "left"), tiles, start
    )
    components = _connected_components(
        edges if known_links is None else edges.union(known_links), scratch
    )
    if all_small:
        return components

    labeled = members.join(large_groups, "group", "left_semi").join(
        broadcast_if_few(components), "node", "left"
    )
    labeled = labeled.withColumn("root", F.coalesce("root", "node"))
    unresolved = scratch.keep(_find_unresolved_groups(labeled))
    needs_regroup = (
        F.col("stray_blocks") > _MAX_OUTLIER_BLOCKS if regroup else F.lit(False)
    )
    if not (to_compare := unresolved.filter(~needs_regroup)).isEmpty():
        outlier_edges = _find_links_in_tiles(
            labeled.join(broadcast_if_few(to_compare), "group"),
            _build_outlier_tiles(),
            start,
        )
        components = _connected_components(components.union(outlier_edges), scratch)
    if not (to_regroup := unresolved.filter(needs_regroup)).isEmpty():
        regrouped = scratch.keep(
            regroup(labeled.join(broadcast_if_few(to_regroup), "group", "left_semi"))
        )
        components = link_within_groups(
            regrouped, start, scratch, block_rows, known_links=components
        )
    return components


def prefilter_within_groups(
    members: DataFrame,
    start: Callable[[], LinkPredicate],
    scratch: Scratch,
    block_rows: int,
) -> DataFrame:
    """Like ``link_within_groups``, but for candidate links: groups larger than one tile are linked whole, untested."""
    members = _with_block_loads(members, block_rows)
    large_groups = broadcast_if_few(
        _find_large_groups(members, scratch, F.min("node").alias("root"))
    )
    small_group_edges = _find_links_in_tiles(
        members.join(large_groups, "group", "left_anti"), F.array(F.lit(0)), start
    )
    return _connected_components(
        small_group_edges.union(
            members.join(large_groups, "group").select("node", "root")
        ),
        scratch,
    )


def count_links_within_groups(
    members: DataFrame,
    start: Callable[[], LinkPredicate],
    scratch: Scratch,
    block_rows: int,
) -> DataFrame:
    """Return each member's binary ``key``, ``weight``, and ``links``: the total weight of its neighbors in its group.

    Members flagged ``in_core`` are known to be linked to each other, so those pairs are never compared.
    The rest are outliers, and each outlier block is paired in a tile with every block of its group.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        are_linked = start()
        for batch in batches:
            for tile, is_cross_block in zip(
                batch["members"], batch["across"].to_pylist()
            ):
                keys, blocks, weights, payloads = tile.values.flatten()
                sides = blocks.to_numpy() if is_cross_block else np.arange(len(keys))
                links = (
                    are_linked(payloads) & (sides[:, None] != sides)
                ) @ weights.to_numpy()
                yield pa.record_batch([keys, links], names=["key", "links"])

    members = _with_block_loads(members, block_rows, "key")
    in_core = F.col("in_core")
    group_stats = members.groupBy("group").agg(
        F.expr("ceil(sum(IF(in_core, 0, load))) AS stray_blocks"),
        F.expr("ceil(sum(IF(in_core, load, 0))) AS core_blocks"),
        F.expr("sum(IF(in_core, weight, 0)) AS core_weight"),
    )
    members = members.join(broadcast_if_few(scratch.keep(group_stats)), "group")

    own_block, paired_blocks = _assign_block_pairs(~in_core)
    tiles = F.transform(
        paired_blocks,
        lambda other: F.array(F.least(own_block, other), F.greatest(own_block, other)),
    )
    tiles_df = _filled_tiles(
        members.filter("stray_blocks > 0"),
        tiles,
        "key",
        own_block.alias("block"),
        "weight",
        "payload",
    )
    link_counts = tiles_df.selectExpr(
        "members", "tile[0] < tile[1] AS across"
    ).mapInArrow(count_links, "key binary, links long")
    link_counts = members.join(
        link_counts.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
    )
    return link_counts.selectExpr(
        "key",
        "weight",
        "coalesce(links, 0) + IF(in_core, core_weight - weight, 0) AS links",
    )
