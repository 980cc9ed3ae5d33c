"""Exact search for the edges that connect components within candidate buckets, without enumerating all pairs.

A small bucket (the ``crowd`` column) is compared as a single tile. In a large one, each member is encoded by its
deviations from a centroid, the shingles that most members have. The symmetric difference of two members is the
deviations that only one of them has, so they meet the similarity threshold if

    excess(a) + excess(b) <= 2 * (number of shared deviations)

where a member's excess is its deviation count minus the allowance for its size. Any member that can match without a
shared deviation therefore matches the member with the minimum excess, which takes one pass. All other matches need a
shared deviation, and by prefix filtering (Chaudhuri et al., 2006) one is among the rarest few of both members. The
members with each such deviation form a sub-bucket, which is processed in the same way. If splitting would shuffle
more rows than it saves, the rest of the bucket is compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import Batches, rebatch_by_key, map_batches
from shelfcast.llm.frames import join_side, store
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.operators.sizes import broadcast_if_small

TILE_NODES = 100
# Members sampled to compute a centroid. Any centroid gives the same result, but a representative one is fastest.
CENTRE_SAMPLE_SIZE = 15
SHINGLES_PER_MATMUL = 4_096


@dataclass(frozen=True)
class LargeBucketSearch:
    """Jaccard similarity search over ``sets``, which has columns ``node``, ``n_shingles`` and hashed ``shingles``."""

    sets: DataFrame
    threshold: Fraction
    tile_nodes: int = TILE_NODES

    def links(self, members: DataFrame) -> DataFrame:
        """Return enough ``node``-``other`` edges to give the same components as an all-pairs search of each bucket.

        ``members`` has distinct rows of ``crowd``, ``node`` and ``root``. Nodes sharing a root are already connected.
        """
        edge_dfs = []
        dfs_to_tile = []
        members = store(find_multi_root_groups(members, "crowd"))
        is_large = F.col("size") > self.tile_nodes
        while not members.filter(is_large).isEmpty():
            central_edges, deviations = self._join_to_centre(
                self._deviations(members.filter(is_large))
            )
            sub_buckets, unsplit = self._split(self._rare_deviations(deviations))
            edge_dfs.append(central_edges)
            dfs_to_tile += [members.filter(~is_large), unsplit]
            members = sub_buckets
        tiles = self._tiles(reduce(DataFrame.unionByName, dfs_to_tile, members))
        # Tiles have from two to hundreds of rows. Range partitioning balances rows per task; hashing balances tiles.
        partitioned = tiles.repartitionByRange("tile").sortWithinPartitions("tile")
        tile_edges = map_batches(
            partitioned,
            "node long, other long",
            partial(_search_tiles, threshold=self.threshold),
        )
        return reduce(DataFrame.unionByName, edge_dfs, tile_edges).distinct()

    def _deviations(self, members: DataFrame) -> DataFrame:
        """Compute each member's ``extra`` and ``lacking`` shingles versus the centroid, and its scaled ``excess``."""
        sample = top_n_per_group(
            members, ["crowd"], [F.xxhash64("node"), "node"], CENTRE_SAMPLE_SIZE
        )
        shingles = sample.join(self.sets, "node").select(
            "crowd", "size", F.explode("shingles").alias("shingle")
        )
        centroids = store(
            shingles.groupBy("crowd", "size", "shingle")
            .count()
            .filter(2 * F.col("count") > F.least("size", F.lit(CENTRE_SAMPLE_SIZE)))
            .groupBy("crowd")
            .agg(F.collect_list("shingle").alias("centre"))
        )
        (num_centroid_shingles,) = centroids.agg(F.sum(F.size("centre"))).first()
        centroid = F.coalesce("centre", F.lit([]).cast("array<long>"))
        numer, denom = self.threshold.as_integer_ratio()
        num_deviations = (F.size("extra") + F.size("lacking")).cast("long")
        return store(
            members.join(self.sets, "node")
            .join(
                broadcast_if_small(centroids, num_centroid_shingles or 0),
                "crowd",
                "left",
            )
            .withColumns(
                {
                    "extra": F.array_except("shingles", centroid),
                    "lacking": F.array_except(centroid, "shingles"),
                }
            )
            .withColumn(
                "excess",
                (denom + numer) * num_deviations
                - (denom - numer) * F.col("n_shingles"),
            )
            .select("crowd", "node", "root", "n_shingles", "extra", "lacking", "excess")
        )

    def _join_to_centre(self, deviations: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return an edge per component matching its bucket's minimum-excess member, and the members with new roots."""
        aggs = F.min(F.struct("excess", "node", "root")).alias("central"), F.min(
            "n_shingles"
        ).alias("smallest")
        with_central = deviations.join(
            join_side(store(deviations.groupBy("crowd").agg(*aggs))), "crowd"
        )
        is_match = (F.col("excess") + F.col("central.excess") <= 0) & (
            F.col("root") != F.col("central.root")
        )
        endpoints = F.min("node").alias("joiner"), F.min("central.node").alias("other")
        edges = store(
            with_central.filter(is_match).groupBy("crowd", "root").agg(*endpoints)
        )
        merged = with_central.join(join_side(edges), ["crowd", "root"], "left")
        new_root = F.when(F.col("joiner").isNull(), F.col("root")).otherwise(
            F.col("central.root")
        )
        return edges.select(F.col("joiner").alias("node"), "other"), merged.withColumn(
            "root", new_root
        )

    def _rare_deviations(self, deviations: DataFrame) -> DataFrame:
        """Apply prefix filtering: emit a ``shingle`` row per deviation that could be the rarest shared with a match.

        Deviations found in only one component are dropped, as are members with too many such extra shingles to match.
        """
        numer, denom = self.threshold.as_integer_ratio()
        min_shared = F.greatest(
            F.ceil((F.col("excess") + F.col("central.excess")) / (2 * (denom + numer))),
            F.lit(1),
        )
        member_cols = (
            "crowd",
            "node",
            "root",
            "n_shingles",
            "smallest",
            "n_extra",
            "needed",
        )
        exploded = deviations.withColumns(
            {"n_extra": F.size("extra"), "needed": min_shared}
        ).select(
            *member_cols,
            F.posexplode(F.concat("extra", "lacking")).alias("place", "shingle"),
        )
        aggs = F.count("*").alias("holders"), (F.min("root") < F.max("root")).alias(
            "is_shared"
        )
        shared = store(
            exploded.groupBy("crowd", "shingle").agg(*aggs).filter("is_shared")
        )
        size = F.col("n_shingles")
        max_overlap = F.col("n_shingles") - F.col("n_extra") + F.col("shared_extra")
        prefix = F.slice(
            "by_rarity",
            1,
            F.greatest(F.size("by_rarity") - F.col("needed") + 1, F.lit(0)).cast("int"),
        )
        return (
            exploded.join(join_side(shared), ["crowd", "shingle"])
            .groupBy(*member_cols)
            .agg(
                F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
                    "shingle"
                ].alias("by_rarity"),
                F.count_if(F.col("place") < F.col("n_extra")).alias("shared_extra"),
            )
            .filter(
                (max_overlap * denom >= numer * size)
                & (max_overlap * (denom + numer) >= numer * (size + F.col("smallest")))
            )
            .select("crowd", "node", "root", F.explode(prefix).alias("shingle"))
        )

    def _split(self, prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split buckets where that reduces tile rows. Return the sub-buckets and the remaining unsplit members."""
        parent = F.col("crowd").alias("parent")
        rekeyed = store(
            prefixes.select(
                F.xxhash64("crowd", "shingle").alias("crowd"), "node", "root", parent
            )
        )
        sub_buckets = store(find_multi_root_groups(rekeyed, "crowd"))
        remaining = find_multi_root_groups(
            store(
                sub_buckets.select(
                    F.col("parent").alias("crowd"), "node", "root"
                ).distinct()
            ),
            "crowd",
        )
        num_rows, num_cols = self._grid()
        num_copies = num_rows + F.when(_is_outside_main_root(), num_cols - 1).otherwise(
            0
        )
        row_deltas = remaining.select(parent, num_copies.alias("saved")).union(
            sub_buckets.select("parent", -num_copies)
        )
        savings = store(
            row_deltas.groupBy("parent")
            .agg(F.sum("saved").alias("saved"))
            .filter(F.col("saved") > 0)
        )
        to_split = join_side(savings.select("parent"))
        return sub_buckets.join(to_split, "parent", "semi").drop(
            "parent"
        ), remaining.join(to_split.toDF("crowd"), "crowd", "anti")

    def _grid(self) -> tuple[Column, Column]:
        return F.ceil(F.col("strays") / self.tile_nodes), F.ceil(
            F.col("size") / self.tile_nodes
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash members outside the main root to grid rows and all members to grid columns. Each cell is one tile."""
        num_rows, num_cols = self._grid()
        row_idx = F.pmod(F.xxhash64("node"), num_rows)
        col_idx = F.pmod(F.xxhash64("node"), num_cols)
        col_cells = F.transform(
            F.sequence(F.lit(0), num_rows - 1), lambda i: F.array(i, col_idx)
        )
        row_cells = F.transform(
            F.sequence(F.lit(0), num_cols - 1), lambda i: F.array(row_idx, i)
        )
        cells = F.when(
            _is_outside_main_root(), F.array_union(col_cells, row_cells)
        ).otherwise(col_cells)
        replicated = members.withColumn("cell", F.explode(cells)).withColumn(
            "tile", F.xxhash64("crowd", "cell")
        )
        return replicated.join(self.sets, "node").select(
            "tile", "node", "root", "shingles"
        )


def find_multi_root_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Filter ``members`` to groups with multiple roots, adding the group's ``size``, ``main_root`` and ``strays``.

    The main root has the most members, with ties going to the lowest root. ``strays`` counts the members outside it.
    """
    largest = F.min(F.struct((-F.col("count")).alias("rank"), "root"))
    aggs = largest["root"].alias("main_root"), (F.sum("count") + largest["rank"]).alias(
        "strays"
    )
    stats = (
        members.groupBy(group_col, "root")
        .count()
        .groupBy(group_col)
        .agg(F.sum("count").alias("size"), *aggs)
    )
    return members.join(join_side(store(stats.filter(F.col("strays") > 0))), group_col)


def _is_outside_main_root() -> Column:
    return F.col("root") != F.col("main_root")


def _search_tiles(batches: Batches, threshold: Fraction) -> Iterator[Sequence]:
    """Yield a spanning forest of each tile, with one edge per merge of two components."""
    numer, denom = threshold.as_integer_ratio()
    for batch in rebatch_by_key(batches, "tile"):
        edges = []
        for start, end in pairwise(
            arrays.run_offsets(batch["tile"].to_numpy()).tolist()
        ):
            tile = batch.slice(start, end - start)
            nodes = tile["node"].to_numpy()
            roots = tile["root"].to_numpy().copy()
            sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
            overlaps = _intersection_sizes(tile["shingles"].flatten().to_numpy(), sizes)
            adjacency = (
                overlaps * (denom + numer) >= numer * (sizes + sizes[:, None])
            ) & (roots != roots[:, None])
            for i in np.flatnonzero(adjacency.any(axis=1)):
                while (unmerged := adjacency[i] & (roots != roots[i])).any():
                    edges.append((nodes[i], nodes[unmerged.argmax()]))
                    roots[roots == roots[unmerged.argmax()]] = roots[i]
        if edges:
            yield np.array(edges).T.copy()


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes. Shingles found in only one set are skipped, so the diagonal is not valid."""
    order = np.argsort(shingles)
    frequencies = np.diff(arrays.run_offsets(shingles[order]))
    rows = arrays.owners(arrays.lengths_to_offsets(sizes))[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    columns = arrays.owners(arrays.lengths_to_offsets(frequencies[frequencies > 1]))
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(arrays.run_offsets(columns // SHINGLES_PER_MATMUL)):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
