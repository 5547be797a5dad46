"""Mix sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by pattern, the set of sources a document belongs to. A min-cost flow over these few
totals determines how much each pattern contributes to each source. Each pattern's documents are then sorted by a seeded
hash and allocated to its sources in consecutive ranges, wrapping around at the end. One cutoff per pattern therefore
determines how many times each document is sampled, so the text never needs to be shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cratewise.errors import ConfigurationError
from cratewise.llm.flow import Source, compute_capped_targets, solve_min_cost_flow
from cratewise.llm.joins import row_key
from cratewise.llm.words import WORD_PATTERN, document_size, sanitize_text
from cratewise.operators.ordering import with_running_weight
from cratewise.runtime import create_literal_df, materialize

Weighting = Callable[[Sequence[Source]], Mapping[Source, float]]


def cyclic_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` to the sources in order, cycling as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix ``volume`` times the corpus size that samples each document at most ``max_repeats`` times.

    ``weights`` maps sources to weights, defaulting to 0. It may also be a function of all sources, sorted by code point
    with null last. The flow is solved on the driver, so inputs with more than ``max_patterns`` patterns are rejected.
    """

    weights: Mapping[Source, float] | Weighting
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 42
    max_patterns: int = 50_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sources`` has one row per ``source``: its ``source_size``, ``target`` and allocated (``routed``) size, which falls
    short only if sources compete for the same documents. ``picks`` has one row per distinct document: ``row_key``,
    ``doc_id``, ``sources``, ``size``, its input row count (``rows``), and ``taken_for``, which lists the source of each
    copy sampled from each of those rows. ``cutoffs`` summarizes this in one row per ``pattern``: documents up to and
    including sort key ``last`` in the seeded order are sampled ``copies`` times, and the rest ``copies - 1`` times.
    """

    sources: DataFrame
    picks: DataFrame
    cutoffs: DataFrame


def _source_pattern(documents: DataFrame, sources: str) -> Column:
    """Encode a row's sorted, distinct sources as JSON. Rows without a source are assigned to the null source."""
    is_array = isinstance(documents.schema[sources].dataType, ArrayType)
    names = F.array_sort(
        F.array_distinct(
            (F.col(sources) if is_array else F.array(sources)).cast("array<string>")
        )
    )
    return F.when(F.size(names) > 0, F.to_json(names)).otherwise(json.dumps([None]))


def _mix_row_key(documents: DataFrame, sources: str, size: str | None) -> Column:
    return row_key(
        _source_pattern(documents, sources), *([F.col(size)] if size else [])
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "row_key").alias("draw")


def plan_mix(
    documents: DataFrame,
    settings: MixSettings,
    sources: str = "source",
    size: str | None = None,
) -> MixPlan:
    """Compute how many times each document is sampled and which source each copy counts towards.

    The ``sources`` column holds a name or an array of names; null is treated as a regular source. ``size`` names a
    token count column, where null and negative values count as 0; it defaults to the word count. Documents are sampled
    whole, so a source's allocation from a pattern is off by less than one document. Documents of size 0, such as null
    or empty texts, are never sampled. Duplicate rows all count and are sampled together. The plan is deterministic for
    a given seed, regardless of partitioning. Other columns are ignored, and empty input produces an empty plan.
    """
    spark = documents.sparkSession
    keyed_df = documents.select(
        _mix_row_key(documents, sources, size),
        _source_pattern(documents, sources).alias("pattern"),
        document_size(size),
    )
    distinct_df = materialize(
        keyed_df.groupBy(*keyed_df.columns).agg(F.count("*").alias("rows"))
    )
    weight = F.col("size") * F.col("rows")

    totals = (
        distinct_df.groupBy("pattern")
        .agg(F.sum(weight))
        .orderBy("pattern")
        .take(settings.max_patterns + 1)
    )
    if len(totals) > settings.max_patterns:
        raise ConfigurationError(
            f"the sources overlap in more than max_patterns={settings.max_patterns} ways"
        )
    pattern_sizes = {tuple(json.loads(pattern)): total for pattern, total in totals}
    source_sizes = Counter()
    for pattern, total in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, total))

    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = (
        settings.weights(source_names)
        if callable(settings.weights)
        else settings.weights
    )
    targets = compute_capped_targets(
        {name: weights.get(name, 0) for name in source_names},
        {name: settings.max_repeats * source_sizes[name] for name in source_names},
        settings.volume * sum(pattern_sizes.values()),
    )
    flows = solve_min_cost_flow(
        pattern_sizes,
        {name: round(targets[name]) for name in source_names},
        settings.max_repeats,
    )
    allocated_sizes = Counter()
    for flow in flows.values():
        allocated_sizes.update(flow)

    ranges_df = create_literal_df(
        spark,
        [
            (*row, list(flow), list(accumulate(flow.values())))
            for row, flow in zip(totals, flows.values())
        ],
        "pattern string, pattern_size long, sources array<string>, ends array<long>",
    )
    cumulative_df = with_running_weight(
        distinct_df.select("*", _sampling_hash(settings.seed)),
        ["draw", "row_key"],
        weight,
        ["pattern"],
    )
    joined_df = cumulative_df.join(F.broadcast(ranges_df), "pattern")
    # Assign each copy to the source whose range contains its midpoint.
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(settings.max_repeats)),
        lambda epoch: epoch * F.col("pattern_size")
        + F.col("weight_before")
        + F.shiftright(weight, 1),
    )
    sampled_midpoints = F.filter(
        midpoints, lambda mid: (weight > 0) & (mid < F.array_max("ends"))
    )
    assigned_sources = F.transform(
        sampled_midpoints,
        lambda mid: F.get("sources", F.size(F.filter("ends", lambda end: end <= mid))),
    )
    cutoff = F.max(
        F.struct(
            F.size(sampled_midpoints).alias("copies"),
            F.struct("draw", "row_key").alias("last"),
        )
    )
    return MixPlan(
        create_literal_df(
            spark,
            [
                (name, source_sizes[name], targets[name], allocated_sizes[name])
                for name in source_names
            ],
            "source string, source_size long, target double, routed long",
        ),
        joined_df.select(
            "row_key",
            "row_key.doc_id",
            "sources",
            "size",
            "rows",
            assigned_sources.alias("taken_for"),
        ),
        joined_df.filter(weight > 0)
        .groupBy("pattern")
        .agg(cutoff.alias("cutoff"))
        .select("pattern", "cutoff.*"),
    )


def mix_sources(
    documents: DataFrame,
    settings: MixSettings,
    sources: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` samples it, preserving all columns.

    Text is never shuffled, regardless of input size: only the cutoffs (at most ``max_patterns`` rows) are broadcast.
    """
    cutoffs_df = F.broadcast(
        materialize(plan_mix(documents, settings, sources, size).cutoffs)
    )
    nonempty_df = documents.filter(
        document_size(size) > 0 if size else sanitize_text().rlike(WORD_PATTERN)
    )
    keyed_df = nonempty_df.select(
        _mix_row_key(nonempty_df, sources, size),
        _source_pattern(nonempty_df, sources).alias("pattern"),
        F.struct("*").alias("document"),
    )
    num_copies = F.col("copies") - (
        F.struct(_sampling_hash(settings.seed), "row_key") > F.col("last")
    ).cast("int")
    return keyed_df.join(cutoffs_df, "pattern").select(
        F.inline(F.array_repeat("document", num_copies))
    )
