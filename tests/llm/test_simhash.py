import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cratewise.errors import ConfigurationError
from cratewise.llm import bk_tree
from cratewise.llm.bk_tree import BKForest, hamming
from cratewise.llm.components import STAR_SCHEMA, connected_components
from cratewise.llm.simhash import (
    SimHashSettings,
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
    compute_fingerprints,
)
from cratewise.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{prose(n % 6, 400)} ending {n}") for n in range(40)),
    *((100 + n, "The  same\nshort TEXT again") for n in range(30)),
    (200, "the same short text again"),
    (201, "ÉCOLE"),
    (202, "École"),
    (203, "école"),
]


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_counts = (
        np.unpackbits(np.array(shingle_hashes, "<u8").view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0)
    )
    return sum(
        1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingle_hashes)
    )


def reference_groups(fingerprints: set[int], radius: int = 4) -> dict[int, frozenset]:
    groups, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for fingerprint in component:
            neighbors = {
                other
                for other in unvisited
                if ((fingerprint ^ other) & (2**64 - 1)).bit_count() <= radius
            }
            component.extend(neighbors)
            unvisited -= neighbors
        groups |= dict.fromkeys(component, frozenset(component))
    return groups


def reference_components(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], plain_fingerprint(row[1])) for row in rows]
    groups = reference_groups({fingerprint for _, fingerprint in doc_fingerprints})
    rows_with_id = [row for row in doc_fingerprints if row[0] is not None]
    min_id_by_group = {
        groups[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(rows_with_id, reverse=True)
    }
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", min_id_by_group.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def make_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate distinct fingerprints, mostly by flipping a few bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def test_fingerprints_match_reference():
    texts = [row[1] or "" for row in ROWS] + [
        "a b",
        "a b c d",
        "a b c d e",
        "x x x x x x y",
    ]
    fingerprints = compute_fingerprints(pa.array(texts), SimHashSettings())
    assert fingerprints.view(np.uint64).tolist() == list(map(plain_fingerprint, texts))
    assert compute_fingerprints(pa.array([" "]), SimHashSettings()).tolist() == [0]


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(radius, 600)
    buckets = fingerprints % 3
    forest = BKForest.of(buckets[buckets > 0], fingerprints[buckets > 0])
    batches = forest.within(buckets, fingerprints, radius)
    matches = [
        pair for probes, nodes in batches for pair in zip(probes, forest.values[nodes])
    ]
    expected_mask = (
        (hamming(fingerprints[:, None], fingerprints) <= radius)
        & (buckets[:, None] == buckets)
        & (buckets > 0)
    )
    assert sorted(matches) == sorted(
        (probe, fingerprints[node]) for probe, node in zip(*np.nonzero(expected_mask))
    )


def test_bk_tree_search_prunes_edges_outside_radius(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    comparison_counts = []
    forest = BKForest.of(np.zeros_like(fingerprints), fingerprints)
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda left, right: comparison_counts.append(len(left)) or hamming(left, right),
    )
    list(forest.within(np.zeros(50, np.int64), fingerprints[-50:], 2))
    assert sum(comparison_counts) < 0.1 * 50 * len(fingerprints)


@pytest.mark.parametrize(("count", "tables"), [(10, 5), (10**8, 15), (10**11, 35)])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(count, tables):
    masks = bucket_masks(count, SimHashSettings())
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)


def test_sharding_buckets_preserves_clusters(spark):
    fingerprints = make_clustered_fingerprints(1, 1_200).tolist()
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    clusters_df = cluster_fingerprints(fingerprints_df, SimHashSettings(shard_size=40))
    groups = reference_groups(set(fingerprints))
    assert collect_sorted_rows(clusters_df) == sort_rows(
        (fingerprint, min(group))
        for fingerprint, group in groups.items()
        if len(group) > 1
    )


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, without_broadcasts
):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(n, 500) for n in range(100, 160)]
        + [(700, 701)]
    )
    memberships_df = create_literal_df(
        spark, [(node, edge[0]) for edge in edges for node in edge], STAR_SCHEMA
    )
    expected = (
        [(n, 0) for n in range(41)]
        + [(n, 100) for n in (*range(100, 160), 500)]
        + [(700, 700), (701, 700)]
    )
    assert collect_sorted_rows(connected_components(memberships_df)) == sort_rows(
        expected
    )


def test_components_match_all_pairs_reference(spark, either_join):
    expected = reference_components(ROWS)
    result_df = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, ROWS))
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    input_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduplicated_df = drop_near_duplicates(input_df)
    groups = reference_groups({plain_fingerprint(row[1]) for row in ROWS})
    deduplicated_rows = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(
        groups[plain_fingerprint(text)] for _, text in deduplicated_rows
    ) == dict.fromkeys(groups.values(), 1)
    assert {doc_id for doc_id, _ in deduplicated_rows} == {
        row[2] for row in reference_components(ROWS)
    }


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        find_near_duplicates(
            create_documents_df(spark, []), SimHashSettings(max_distance=-1)
        )
