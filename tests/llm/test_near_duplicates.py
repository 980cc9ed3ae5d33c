"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from shelfcast.llm.components import connected_components
from shelfcast.llm.crowds import LargeBucketSearch
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from shelfcast.operators.sizes import BROADCAST_ROWS_SETTING
from shelfcast.sources.inputs import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.made_up import documents, mutate_text, sort_rows, generate_text, words_of


def shingles(text, width):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged:
            components[node] = merged
    return components


def brute_force(rows, width, threshold_pct):
    """Return each row's shingle set and near-duplicate group."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return shingle_sets, find_connected_components(len(rows), edges)


def lowest_id(rows, group):
    return min(
        (rows[index][0] for index in group if rows[index][0] is not None), default=None
    )


def expected_rows(rows, width, threshold_pct):
    grouped_rows = zip(rows, *brute_force(rows, width, threshold_pct), strict=True)
    return sort_rows(
        (doc_id, len(shingle_set), min_id := lowest_id(rows, group), doc_id == min_id)
        for (doc_id, _), shingle_set, group in grouped_rows
    )


@pytest.fixture
def tiled(monkeypatch):
    """Record the shingle set size of every row assigned to a tile, with one list per search."""
    original_tiles = LargeBucketSearch._tiles
    sizes_per_search = []

    def record_tiles(search, members_df):
        tiles_df = original_tiles(search, members_df)
        sizes_per_search.append(
            [size for (size,) in tiles_df.selectExpr("size(shingles)").collect()]
        )
        return tiles_df

    monkeypatch.setattr(LargeBucketSearch, "_tiles", record_tiles)
    return sizes_per_search


@pytest.mark.parametrize("tile_nodes", [4, 25])
def test_finds_all_edges_in_borderline_clusters_and_chains(spark, tile_nodes):
    """Most pairs in the cluster are candidates just below the threshold. Small tiles make it worth splitting."""
    original = generate_text(1, 120)
    words = words_of(generate_text(2, 400))
    cluster = [mutate_text(original, 2 + seed % 2, seed) for seed in range(120)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    at_threshold = [" ".join(f"w{n}" for n in range(length)) for length in (19, 22)]
    below_threshold = [" ".join(f"v{n}" for n in range(length)) for length in (18, 21)]
    texts = [*cluster, *chain, *at_threshold, *below_threshold]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    grouped_df = group_near_duplicates(
        documents(spark, rows), MinHash(3, 0.85), tile_nodes
    )
    assert to_sorted_tuples(grouped_df) == expected_rows(rows, 3, 85)


def test_prunes_boilerplate_from_large_buckets_without_losing_edges(spark, tiled):
    """Texts with 40 non-boilerplate words cannot match. Those with 4 to 15 can, some just reaching the threshold."""
    boilerplate = generate_text(4, 120)
    rows = [
        (n, f"{boilerplate} {generate_text(n + 10, 40 if n < 60 else 4 + n % 12)}")
        for n in range(84)
    ]
    grouped_df = group_near_duplicates(
        documents(spark, rows), MinHash(3, 0.85), tile_nodes=1
    )
    assert to_sorted_tuples(grouped_df) == expected_rows(rows, 3, 85)
    assert all(size < 140 for size in tiled[0])


def test_tiled_row_count_scales_linearly_with_borderline_texts(spark, tiled):
    original = generate_text(5, 120)
    for num_docs in (400, 1_600):
        rows = [
            (seed, mutate_text(original, 2 + seed % 2, seed))
            for seed in range(num_docs)
        ]
        grouped_df = group_near_duplicates(documents(spark, rows), MinHash(3, 0.85))
        assert to_sorted_tuples(grouped_df) == expected_rows(rows, 3, 85)
    assert len(tiled[1]) <= 5 * len(tiled[0])


def test_keeps_exactly_one_row_per_group(docs, rows):
    _, groups = brute_force(rows, 5, 80)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = to_sorted_tuples(deduplicated_df, "doc_id", "text")
    assert [row[:1] for row in actual] == sort_rows(
        (lowest_id(rows, group),) for group in set(map(frozenset, groups))
    )
    assert set(actual) <= set(rows)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_connected_components_match_reference(
    spark, request, scratch_tables, broadcast_rows
):
    spark.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_ROWS_SETTING))
    rng = random.Random(broadcast_rows)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(40, 200), rng.randrange(40, 200)) for _ in range(90)),
    ]
    edges += [
        *((299, leaf) for leaf in range(200, 299)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(303, edges))
        if node != min(component)
    ]
    assert (
        to_sorted_tuples(
            connected_components(
                create_local_df(spark, [*edges, (1, None)], "node long, other long")
            )
        )
        == expected
    )
    assert scratch_tables() == 1


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(3, 0.3)
    original = generate_text(3, 500)
    texts = [
        mutate_text(original, num_edits, num_edits) for num_edits in range(0, 60, 5)
    ]
    sizes, _, sketches = minhash.sketch(pa.array(texts))
    sketches = minhash.unpack(sketches)
    shingle_sets = [shingles(text, 3) for text in texts]
    estimates = minhash.verify(sketches[0], sketches, sizes[0] + sizes) / minhash.hashes
    assert list(estimates) == pytest.approx(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ],
        abs=0.11,
    )
