import random
from collections import Counter
from itertools import product

import pytest

from cratewise.errors import ConfigurationError
from cratewise.llm.flow import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from cratewise.llm.joins import staged
from cratewise.llm.mixing import MixSettings, mix_sources, plan_mix, cyclic_weights
from cratewise.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

RECIPE = MixSettings(cyclic_weights(3, 1, 2), volume=1.5, max_repeats=2)
ROWS = [
    (
        n,
        prose(n, 5 + n % 20),
        "en",
        ["hot", "hot", "hot", "Z", "é", None, "b", "b"][n % 8],
    )
    for n in range(800)
]


def allocation_cost(size: int, allocated: int) -> int:
    """Return the total cost, where each unit costs the index of the step in which it becomes available."""
    return sum(
        -(-unit * COST_STEPS_PER_PASS // size) for unit in range(1, allocated + 1)
    )


def test_excess_from_capped_sources_is_redistributed():
    targets = compute_capped_targets(
        {"a": 3, "b": 1, "c": 2, "d": 0}, {"a": 10, "b": 500, "c": 50, "d": 9}, 120
    )
    assert targets == {"a": 10, "b": 60, "c": 50, "d": 0}
    assert compute_capped_targets({"a": 1}, {"a": 4}, 100) == {"a": 4}


@pytest.mark.parametrize("seed", range(25))
def test_solver_maximizes_flow_then_minimizes_cost(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def compute_objective(amounts) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        feasible = inflow <= Counter(quotas) and all(
            outflow[pattern] <= 2 * size for pattern, size in sizes.items()
        )
        return (
            (
                inflow.total(),
                -sum(
                    allocation_cost(sizes[pattern], outflow[pattern])
                    for pattern in sizes
                ),
            )
            if feasible
            else (-1, 0)
        )

    flow = solve_min_cost_flow(sizes, quotas, 2)
    optimum = max(
        map(
            compute_objective,
            product(*(range(quotas[source] + 1) for _, source in arcs)),
        )
    )
    assert (
        compute_objective([flow[pattern][source] for pattern, source in arcs])
        == optimum
    )


def test_source_totals_are_within_one_document_of_targets(spark, many_partitions):
    mix = plan_mix(create_documents_df(spark, ROWS), RECIPE)
    sources = mix.sources.collect()
    picks = mix.picks.collect()
    assert [row.source for row in sources] == ["Z", "b", "hot", "é", None]
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in ROWS)
    )
    for source in sources:
        source_picks = [pick for pick in picks if pick.sources == [source.source]]
        assert source.source_size == sum(pick.size for pick in source_picks)
        assert (
            abs(
                sum(pick.size * len(pick.taken_for) for pick in source_picks)
                - source.target
            )
            <= 13
        )
        copy_counts = {len(pick.taken_for) for pick in source_picks}
        assert max(copy_counts) <= 2 and max(copy_counts) - min(copy_counts) <= 1


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_documents(num_partitions: int, seed: int) -> list[tuple]:
        settings = MixSettings({"hot": 1, "b": 1}, volume=0.3, seed=seed)
        return collect_sorted_rows(
            plan_mix(create_documents_df(spark, ROWS, num_partitions), settings).picks,
            "doc_id",
            "taken_for",
        )

    assert (
        sample_documents(1, seed=1)
        == sample_documents(7, seed=1)
        != sample_documents(7, seed=2)
    )


def test_shared_documents_are_allocated_to_minimize_repeats(spark):
    memberships = (
        [["code"]] * 100 + [["maths", "code", "code"]] * 100 + [["maths"]] * 20
    )
    rows = [(n, "", tags, 10) for n, tags in enumerate(memberships)] + [
        (300, "", [], None),
        (301, "", None, -5),
    ]
    tagged_df = create_literal_df(
        spark, rows, "doc_id long, text string, tags array<string>, tokens int"
    )
    picks = plan_mix(
        tagged_df, MixSettings({"code": 1, "maths": 1}), sources="tags", size="tokens"
    ).picks.collect()
    assert Counter((*pick.sources, *pick.taken_for) for pick in picks) == {
        ("code", "code"): 100,
        ("code", "maths", "code"): 10,
        ("code", "maths", "maths"): 90,
        ("maths", "maths"): 20,
        (None,): 2,
    }


def test_mix_preserves_schema_and_matches_planned_row_counts(spark, either_join):
    input_df = with_conflicting_columns(
        create_documents_df(spark, ROWS[:100] + EDGE_CASE_ROWS)
    )
    planned_counts = Counter()
    for pick in plan_mix(input_df, RECIPE).picks.collect():
        planned_counts[pick.doc_id] += pick.rows * len(pick.taken_for)
    mixed_df = mix_sources(input_df, RECIPE)
    assert mixed_df.dtypes == input_df.dtypes
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == planned_counts
    )
    assert planned_counts[900] == planned_counts[901] == 0 < planned_counts[906]


@pytest.mark.parametrize("volume", [0.0, 0.4, 1.0, 1.7, 9.0])
def test_cutoff_sampling_matches_plan_for_overlapping_sources(
    spark, many_partitions, volume
):
    rng = random.Random(7)
    rows = [
        (
            n,
            "",
            rng.sample("abcd", rng.randrange(3)),
            rng.choice([None, -1, 0, 1, 2, 90]),
        )
        for n in range(300)
    ]
    tagged_df = create_literal_df(
        spark,
        rows + rows[:20],
        "doc_id long, text string, tags array<string>, tokens int",
    )
    mix_args = (
        tagged_df.repartition(3),
        MixSettings({"a": 5, "b": 1, "c": 2, None: 1}, volume, 3),
        "tags",
        "tokens",
    )
    planned_counts = Counter(
        {
            pick.doc_id: pick.rows * len(pick.taken_for)
            for pick in plan_mix(*mix_args).picks.collect()
        }
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(mix_sources(*mix_args), "doc_id")
        )
        == planned_counts
    )


def test_texts_are_not_shuffled_regardless_of_corpus_size(spark, without_broadcasts):
    plan = get_executed_plan(
        mix_sources(staged(create_documents_df(spark, ROWS)), RECIPE)
    )
    assert plan.count("FileScan") == 1 and "ShuffleQueryStage" not in plan


def test_handles_empty_input_and_rejects_too_many_patterns(spark):
    assert mix_sources(create_documents_df(spark, []), RECIPE).collect() == []
    with pytest.raises(ConfigurationError, match="max_patterns"):
        plan_mix(create_documents_df(spark, ROWS), MixSettings({}, max_patterns=4))
