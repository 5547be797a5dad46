import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cratewise.errors import ConfigurationError
from cratewise.llm.packing import (
    BINS_PER_SHARD,
    Item,
    PackingRules,
    pack_best_fit,
    pack,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

ROWS = [
    (n, prose(n, 3 + n * 7 % 60), "en", f"source{max(n % 9 - 3, 0)}")
    for n in range(900)
]
RULES = PackingRules(
    capacity=128,
    max_sources=3,
    rival_sources=[("source1", "source2")],
    shard_documents=300,
)


def reference_best_fit(
    items: list[Item], capacity: int, max_sources: int
) -> list[tuple[int, int]]:
    bins, placements = [], []
    for item in items:
        candidate_bins = [
            (-sum(other.length for other in bin_items), bin_index)
            for bin_index, bin_items in enumerate(bins)
            if sum(other.length for other in bin_items) + item.length <= capacity
            and len({other.source for other in (*bin_items, item)}) <= max_sources
            and not any(
                other.cluster == item.cluster or other.source & item.rivals
                for other in bin_items
            )
        ]
        negated_offset, bin_index = min(candidate_bins, default=(0, len(bins)))
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append(item)
        placements.append((bin_index, -negated_offset))
    return placements


def group_by_bin(chunks) -> list[list]:
    bins = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in chunks if chunk.length), key=lambda chunk: chunk.bin_offset
    ):
        bins[chunk.bin_id].append(chunk)
    return list(bins.values())


@pytest.mark.parametrize("seed", range(8))
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(seed):
    rng = random.Random(seed)
    source_bits = [1 << rng.randrange(5) for _ in range(300)]
    conflict_masks = {1: 2, 2: 1}
    items = [
        Item(
            rng.randint(1, 20),
            1 << rng.randrange(3 + 9 * seed),
            bit,
            conflict_masks.get(bit, 0),
        )
        for bit in source_bits
    ]
    items = sorted(items, reverse=True) if seed % 2 else items
    assert list(pack_best_fit(items, 32, 3)) == reference_best_fit(items, 32, 3)


def test_packs_every_word_once_and_satisfies_all_constraints(spark):
    rows = [
        *ROWS,
        *EDGE_CASE_ROWS,
        *[(1_000, "a hot row", "en", "web")] * 400,
        (1_001, "a hot\nrow ", "en", "web"),
    ]
    chunks = pack(
        with_conflicting_columns(create_documents_df(spark, rows)), RULES
    ).collect()

    packed_lengths = Counter()
    expected_lengths = Counter()
    for chunk in chunks:
        packed_lengths[chunk.doc_id] += chunk.length
    for doc_id, text, *_ in rows:
        expected_lengths[doc_id] += len(split_words(text))
    assert dict(packed_lengths) == dict(expected_lengths)
    assert sorted(chunk.start for chunk in chunks if chunk.doc_id == 905) == list(
        range(0, 30_000, 128)
    )
    assert [
        (chunk.length, chunk.bin_id) for chunk in chunks if chunk.doc_id == 900
    ] == [(0, None)]

    hot_key_chunks = [chunk for chunk in chunks if chunk.doc_id == 1_000]
    assert sorted(chunk.copy for chunk in hot_key_chunks) == list(range(400))
    assert len({chunk.bin_id // BINS_PER_SHARD for chunk in hot_key_chunks}) == 5
    for bin_chunks in group_by_bin(chunks):
        end_offsets = [chunk.bin_offset + chunk.length for chunk in bin_chunks]
        sources = {chunk.source for chunk in bin_chunks}
        assert [chunk.bin_offset for chunk in bin_chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 128
        assert len(sources) <= 3 and not {"source1", "source2"} <= sources
        assert len({chunk.cluster for chunk in bin_chunks}) == len(bin_chunks)
        assert sum(chunk.doc_id in (1_000, 1_001) for chunk in bin_chunks) <= 1


def test_bins_are_nearly_full_and_independent_of_partitioning(spark):
    packed_df = pack(create_documents_df(spark, ROWS, 1), RULES)
    chunks = packed_df.collect()
    assert sum(chunk.length for chunk in chunks) > 0.97 * 128 * len(
        group_by_bin(chunks)
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(create_documents_df(spark, ROWS[::-1], 7), RULES)
    )


def test_accepts_custom_size_and_cluster_columns(spark):
    cluster_col = F.when(F.col("doc_id") < 3, "near copies")
    input_df = create_documents_df(spark, ROWS[:4]).withColumns(
        {"tokens": F.lit(5), "family": cluster_col}
    )
    bins = group_by_bin(pack(input_df, size="tokens", cluster="family").collect())
    assert sorted([chunk.length for chunk in bin_chunks] for bin_chunks in bins) == [
        [5],
        [5],
        [5, 5],
    ]


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert pack(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        pack(create_documents_df(spark, []), PackingRules(capacity=0))
