"""Test SimHash grouping against reference hashing, all-pairs comparison and connected components."""

import random
from itertools import combinations, pairwise
from pathlib import Path

import pytest
import xxhash

from regulars.llm import queries
from regulars.llm import simhash as grid
from regulars.llm.components import find_connected_components
from regulars.llm.simhash import (
    SimHashConfig,
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from regulars.sources.folders import get_shared_folder
from regulars.sources.tables import read_table, create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    lower,
    generate_prose,
    words,
)


def simhash(text):
    tokens = words(lower(text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_simhash_groups(rows):
    fingerprints = [simhash(text) for _, text in rows]
    pairs = combinations(set(fingerprints), 2)
    groups = connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= 2]
    )
    id_fingerprint_pairs = [
        (row[0], bits)
        for row, bits in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ]
    return [
        (
            doc_id,
            bits,
            min(
                (i for i, other in id_fingerprint_pairs if other in groups[bits]),
                default=None,
            ),
        )
        for (doc_id, _), bits in zip(rows, fingerprints, strict=True)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return edge cases, a large duplicate group, and sliding windows over one text."""
    tokens = words(generate_prose(1, 900))
    return [
        *EDGE_CASE_ROWS,
        *(
            (100 + i, generate_prose(2).replace("the", "THE" if i % 2 else "the"))
            for i in range(60)
        ),
        *((300 - i, " ".join(tokens[i : i + 800])) for i in range(60)),
        (None, generate_prose(2)),
    ]


def test_groups_match_brute_force(spark, rows, as_if_large):
    expected = [
        (doc_id, signed(bits), group)
        for doc_id, bits, group in brute_force_simhash_groups(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert sort_null_safe(
        group_near_duplicates(documents(spark, rows)).collect()
    ) == sort_null_safe(expected)


def test_dedup_keeps_one_complete_row_per_group(spark):
    rows = [
        (3, generate_prose(1)),
        (2, generate_prose(1)),
        (2, generate_prose(1)),
        (None, generate_prose(1)),
        (None, generate_prose(2)),
    ]
    docs = documents(spark, [*rows, (5, None), (6, " "), (2, generate_prose(3))])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sort_null_safe(
        deduped.filter("root = 'extra'").select("doc_id", "text").collect()
    ) == sort_null_safe(
        [
            (2, generate_prose(1)),
            (None, generate_prose(2)),
            (5, None),
            (2, generate_prose(3)),
        ]
    )


@pytest.mark.parametrize(
    "distance, segments", [(0, 32), (1, 16), (2, 32), (2, 4), (3, 8)]
)
def test_grid_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    bit_positions = [0, 1, 2, 3, 17, 31, 32, 61, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(4)))
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(70)
    }
    fingerprints_df = create_small_table(
        spark, zip(map(signed, fingerprints)), "fingerprint long"
    )
    result = find_similar_fingerprint_pairs(
        fingerprints_df, SimHashConfig(max_distance=distance, segments=segments)
    )
    assert set(map(tuple, result.select("low", "high").collect())) == {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }


@pytest.mark.parametrize("segments", [16, 32])
def test_cell_size_is_bounded_for_large_near_duplicate_cluster(
    spark, monkeypatch, segments
):
    rng = random.Random(5)
    max_cell_sizes = []
    original_join = grid._meetings
    # Swapping a segment's two bits preserves its popcount, so these variants all map to one cell.
    swap_masks = (
        sum(3 << 2 * bit for bit in range(10) if n >> bit & 1) for n in range(2**10)
    )
    fingerprints = {0x5555555555555555 ^ mask for mask in swap_masks}
    fingerprints |= {rng.getrandbits(64) for _ in range(100)}
    fingerprints |= {
        bits ^ 1 << rng.randrange(64) ^ 1 << 63
        for bits in rng.sample(sorted(fingerprints), 300)
    }

    def join_spy(highs, lows, distance):
        max_cell_sizes.append(
            highs.groupBy("cell").count().selectExpr("max(count)").first()[0] or 0
        )
        return original_join(highs, lows, distance)

    monkeypatch.setattr(grid, "_meetings", join_spy)
    fingerprints_df = create_small_table(
        spark, zip(map(signed, fingerprints)), "fingerprint long"
    )
    result = find_similar_fingerprint_pairs(
        fingerprints_df, SimHashConfig(segments=segments, crowd=32)
    )
    assert set(map(tuple, result.select("low", "high").collect())) == {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    }
    assert max(max_cell_sizes) <= 65


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(499, leaf) for leaf in range(400, 499)]
    edges += [rng.sample(range(500, 800), 2) for _ in range(200)]
    edges_df = create_small_table(
        spark, ((max(edge), min(edge)) for edge in edges), "high long, low long"
    )
    roots = {
        node: min(group)
        for node, group in connected_components(range(800), edges).items()
    }
    existing_markers = set(Path(get_shared_folder(spark)).rglob("_SUCCESS"))
    assert sorted(find_connected_components(edges_df).collect()) == [
        (n, r) for n, r in roots.items() if n != r
    ]
    assert (
        len(set(Path(get_shared_folder(spark)).rglob("_SUCCESS")) - existing_markers)
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits:016x}", group)
        for doc_id, bits, group in brute_force_simhash_groups(rows)
    ]
    assert sort_null_safe(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == sort_null_safe(expected)
