"""Near-duplicate detection using MinHash LSH banding, pair verification and connected components.

Each distinct text is a node, and nodes that share an LSH bucket are candidates. Only the components matter, so the
pairs in a bucket are never enumerated. Each node's signature is compared with the leaders (lowest node ids) of its
buckets, and the best match is verified on the full shingle sets, which connects groups of any size. Overlapping
buckets that still span several components are merged into candidate groups (``crowd``), so that nodes are not compared
again for every band they share. The ``crowds`` module finds the missing edges there, and these are verified too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import Batches, add_columns, split_by_size, map_batches
from shelfcast.llm.components import connected_components
from shelfcast.llm.crowds import TILE_NODES, LargeBucketSearch, find_multi_root_groups
from shelfcast.llm.frames import digest, join_side, row_key, store, sanitize_text
from shelfcast.llm.minhash import SKETCH_SCHEMA, MinHash


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept``.

    A text that is null or has no words never matches, and long texts are not truncated. Every row is returned
    and grouped by its own text, including duplicate rows and rows that share an id. ``kept`` is true where
    ``doc_id`` equals ``component_id``; a null id counts as equal only if all ids in its group are null. Empty
    input returns no rows, and other columns are ignored.
    """
    assigned_df = _place(docs, minhash, tile_nodes)
    return assigned_df.select(
        "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs`` to the row with the lowest id in each near-duplicate group, preserving all columns.

    Ties from duplicate rows or shared or null ids are broken arbitrarily but deterministically. Rows without
    words belong to no group and are all retained.
    """
    assigned_df = _place(docs, minhash, TILE_NODES).filter(F.col("group").isNotNull())
    # Rows missing from the lookup have no duplicates. Rows in the lookup with a null group are dropped.
    candidate_group = F.when(_is_representative(), F.col("group")).alias("group")
    lookup_df = join_side(
        store(
            assigned_df.select(
                "row_key", candidate_group, F.lit(True).alias("listed")
            ).distinct()
        )
    )
    rows_df = docs.select(F.struct("*").alias("row"), row_key().alias("row_key")).join(
        lookup_df, "row_key", "left"
    )
    tie_breaker = F.struct("row_key", F.xxhash64(F.col("row").cast("string")))
    deduped_df = (
        rows_df.filter(F.col("group").isNotNull())
        .groupBy("group")
        .agg(F.min_by("row", tie_breaker).alias("row"))
    )
    return (
        rows_df.filter(F.col("listed").isNull())
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _is_representative() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("component_id"))


def _place(docs: DataFrame, minhash: MinHash, tile_nodes: int) -> DataFrame:
    """Assign each row a ``component_id`` and a ``group`` id, which is null for rows with no duplicates."""
    keys = digest(sanitize_text()).alias("digest"), row_key().alias("row_key")
    texts_df = docs.select("doc_id", sanitize_text().alias("text"), *keys)
    sketches_df = store(
        add_columns(
            texts_df,
            SKETCH_SCHEMA,
            minhash.sketch,
            keep=["doc_id", "digest", "row_key"],
        )
    )
    nodes_df = store(
        sketches_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("lowest_id"),
            F.count("*").alias("copies"),
            *(
                F.any_value(name).alias(name)
                for name in ("n_shingles", "bands", "sketch")
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots_df = _CandidateSearch.over(
        nodes_df, texts_df, minhash, tile_nodes
    ).components()

    node_groups_df = nodes_df.join(join_side(roots_df), "node", "left").withColumn(
        "group", F.coalesce("other", "node")
    )
    duplicate_groups_df = store(
        node_groups_df.groupBy("group")
        .agg(F.min("lowest_id").alias("component_id"), F.sum("copies").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    lookup_df = store(
        node_groups_df.join(join_side(duplicate_groups_df), "group").select(
            "digest", "group", "component_id"
        )
    )
    assigned_df = sketches_df.join(join_side(lookup_df), "digest", "left")
    return assigned_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


@dataclass(frozen=True)
class _CandidateSearch:
    """Near-duplicate search over the LSH buckets that contain more than one node.

    ``members`` holds the bucket memberships, and ``suspects`` holds each candidate node's sketch and text.
    """

    members: DataFrame
    suspects: DataFrame
    minhash: MinHash
    tile_nodes: int

    @classmethod
    def over(
        cls, nodes_df: DataFrame, texts_df: DataFrame, minhash: MinHash, tile_nodes: int
    ) -> _CandidateSearch:
        buckets_df = nodes_df.select("node", F.explode("bands").alias("bucket"))
        leaders_df = buckets_df.groupBy("bucket").agg(
            F.min("node").alias("leader"), F.count("*").alias("size")
        )
        members_df = store(
            buckets_df.join(
                join_side(store(leaders_df.filter(F.col("size") > 1).drop("size"))),
                "bucket",
            )
        )
        colliding_df = nodes_df.join(members_df.select("node").distinct(), "node")
        sketches_df = store(
            colliding_df.select("digest", "node", "n_shingles", "sketch")
        )
        candidate_texts_df = texts_df.select("digest", "text").join(
            join_side(sketches_df.select("digest")), "digest", "semi"
        )
        candidates_df = store(
            sketches_df.join(candidate_texts_df.distinct(), "digest").drop("digest")
        )
        return cls(members_df, candidates_df, minhash, tile_nodes)

    def components(self) -> DataFrame:
        """Map each connected ``node`` to the lowest node in its component, as ``other``."""
        roots_df = connected_components(self._confirm(self._best_leaders()))
        edges_df = self._confirm(self._crowd_links(roots_df))
        return (
            roots_df
            if edges_df.isEmpty()
            else connected_components(roots_df.unionByName(edges_df))
        )

    def _both_sides(self, pairs_df: DataFrame, *columns: str) -> DataFrame:
        """Join ``columns`` onto both nodes of each pair. These are plain shuffle joins, so skewed keys get split."""
        other_df = self.suspects.select(
            F.col("node").alias("other"),
            *(F.col(c).alias(f"other_{c}") for c in columns),
        )
        return (
            pairs_df.select("node", "other")
            .join(self.suspects.select("node", *columns), "node")
            .join(other_df, "other")
        )

    def _best_leaders(self) -> DataFrame:
        pairs_df = self.members.filter(F.col("node") != F.col("leader")).select(
            "node", F.col("leader").alias("other")
        )
        pair_sketches_df = self._both_sides(pairs_df.distinct(), "n_shingles", "sketch")
        verify = partial(_verify_pairs_by_sketch, minhash=self.minhash)
        verified_df = map_batches(
            pair_sketches_df, "node long, other long, agreements int", verify
        )
        best_leader = F.min(F.struct((-F.col("agreements")).alias("rank"), "other"))[
            "other"
        ]
        return store(verified_df.groupBy("node").agg(best_leader.alias("other")))

    def _crowds(self, roots_df: DataFrame) -> DataFrame:
        """Merge overlapping buckets that span several components into candidate groups.

        A node's ``home`` is the lowest leader among those buckets. Each whole bucket is assigned to the most
        frequent ``home`` of its nodes.
        """
        members_df = self.members.join(join_side(roots_df), "node", "left").withColumn(
            "root", F.coalesce("other", "node")
        )
        multi_root_df = find_multi_root_groups(members_df, "bucket").withColumn(
            "home", F.min("leader").over(Window.partitionBy("node"))
        )
        labelled_df = store(multi_root_df.select("bucket", "node", "root", "home"))
        most_frequent = F.min(F.struct((-F.col("count")).alias("rank"), "home"))[
            "home"
        ].alias("crowd")
        bucket_groups_df = store(
            labelled_df.groupBy("bucket", "home")
            .count()
            .groupBy("bucket")
            .agg(most_frequent)
        )
        return store(
            labelled_df.join(join_side(bucket_groups_df), "bucket")
            .select("crowd", "node", "root")
            .distinct()
        )

    def _crowd_links(self, roots_df: DataFrame) -> DataFrame:
        groups_df = self._crowds(roots_df)
        texts_df = self.suspects.drop("sketch").join(
            join_side(groups_df.select("node")), "node", "semi"
        )
        compute_shingles = partial(_compute_shingles, minhash=self.minhash)
        shingles_df = store(
            map_batches(
                texts_df,
                "node long, n_shingles long, shingles array<long>",
                compute_shingles,
            )
        )
        return store(
            LargeBucketSearch(shingles_df, self.minhash.ratio, self.tile_nodes).links(
                groups_df
            )
        )

    def _confirm(self, pairs_df: DataFrame) -> DataFrame:
        verify = partial(_verify_pairs_by_text, minhash=self.minhash)
        return store(
            map_batches(
                self._both_sides(pairs_df, "text"), "node long, other long", verify
            )
        )


def _compute_shingles(batches: Batches, minhash: MinHash) -> Iterator[Sequence]:
    for batch in split_by_size(batches, "text"):
        shingle_sets = list(minhash.hashed_sets(batch["text"]))
        offsets = arrays.lengths_to_offsets([len(s) for s in shingle_sets])
        shingles = np.concatenate(shingle_sets).view(np.int64)
        yield batch["node"], batch["n_shingles"], pa.LargeListArray.from_arrays(
            offsets, shingles
        )


def _verify_pairs_by_sketch(batches: Batches, minhash: MinHash) -> Iterator[Sequence]:
    for batch in batches:
        total_sizes = (
            batch["n_shingles"].to_numpy() + batch["other_n_shingles"].to_numpy()
        )
        agreements = minhash.verify(
            minhash.unpack(batch["sketch"]),
            minhash.unpack(batch["other_sketch"]),
            total_sizes,
        )
        passed = agreements >= 0
        yield batch["node"].filter(passed), batch["other"].filter(passed), agreements[
            passed
        ]


def _verify_pairs_by_text(batches: Batches, minhash: MinHash) -> Iterator[Sequence]:
    for batch in split_by_size(batches, "text"):
        texts = (
            arrays.as_bytes(batch[name]).to_pylist() for name in ("text", "other_text")
        )
        yield batch.select(["node", "other"]).filter(
            list(map(minhash.confirm, *texts))
        ).columns
