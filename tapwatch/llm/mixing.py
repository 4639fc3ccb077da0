"""Mix sources according to target weights, where a document may belong to several sources.

Documents are aggregated by *source set* (the ``pattern`` column), the set of sources they belong to.
A minimum-cost flow allocates the words of each source set to the source quotas. Each additional epoch
over a source set costs more, so shared documents go to the source that would otherwise be oversampled.

The documents of a source set are then cycled through in order of a seeded hash (the ``draw`` column),
and its sources sample consecutive ranges. Only the hashes at the range boundaries are computed. Each
document's sample count can be derived locally from those, so the text is never shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tapwatch.functions.expressions import with_columns, aliased_columns, evaluate_once
from tapwatch.llm.batches import temp_column_name
from tapwatch.llm.flow import Arc, min_cost_flow
from tapwatch.llm.words import WORD_PATTERN
from tapwatch.operators.ordered import with_running_aggregates
from tapwatch.operators.relational import collect_bounded, create_local_df
from tapwatch.session import short_lived_staging, stage

Source = str | None
SourceSet = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
_STEPS_PER_EPOCH = 4
_STEPS_PER_QUOTA = 8
_ROWS_PER_CHUNK = 256
_MAX_CHUNKS = 1 << 16
_SAMPLING_RANGES_SCHEMA = (
    "array<struct<source: string, epochs: long, last_draw: long, filler: long>>"
)


@dataclass(frozen=True)
class Mix:
    """Documents with their sampling assignments, plus the size and target of each source, in words."""

    documents: DataFrame
    source_sizes: dict[Source, int]
    targets: dict[Source, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    max_source_sets: int = 100_000,
) -> Mix:
    """Add each document's ``size`` in words, and ``taken_for``, which lists one source per time it is sampled.

    ``source`` is a name or an array of names. ``weights`` maps sources to weights, or is a callable that
    builds that mapping from the sorted sources. The total budget is ``budget_share`` times the corpus
    word count. No document is sampled more than ``max_epochs`` times; any resulting shortfall is
    redistributed to the other sources by weight. If the quotas of overlapping sources cannot all be met,
    they fall short in roughly equal proportion. Documents are sampled whole, so a source can miss its
    quota by up to one document per source set. Planning runs in driver memory and raises an error if
    there are more than ``max_source_sets`` source sets.

    A null source or empty array is treated as a separate source that sorts last. Null or blank text has
    size 0 and is never sampled; long text is never truncated. The sampling order is a hash of ``doc_id``
    (nullable) and ``text``, so reruns are deterministic and duplicate rows are sampled or skipped together.
    Empty input gives empty output. Other columns pass through; existing columns with the output names
    are overwritten.
    """
    spark = docs.sparkSession
    text = col("text").cast("string")
    size = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
    source_set = _source_set_column(docs)
    sample_hash = xxhash64(lit(seed), "doc_id", text)
    with short_lived_staging(spark):
        hashed_docs = stage(
            docs.select(
                *aliased_columns(pattern=source_set, draw=sample_hash, size=size)
            )
        )
        totals = hashed_docs.groupBy("pattern").agg(
            *aliased_columns(words="sum(size)", rows="count(*)")
        )
        source_set_stats = collect_bounded(
            totals, max_source_sets, "combinations of sources"
        )
        capacities = {tuple(row.pattern): row.words for row in source_set_stats}
        sizes = Counter()
        for sources, words in capacities.items():
            sizes.update(dict.fromkeys(sources, words))
        sizes = {source: sizes[source] for source in sorted(sizes, key=_nulls_last_key)}
        resolved_weights = weights(list(sizes)) if callable(weights) else weights
        targets = compute_capped_targets(
            sizes,
            resolved_weights,
            Fraction(budget_share) * sum(capacities.values()),
            max_epochs,
        )
        allocations = allocate_words(
            capacities,
            {source: round(target) for source, target in targets.items()},
            max_epochs,
        )
        sampling_ranges = _stretches(
            hashed_docs,
            allocations,
            capacities,
            {tuple(row.pattern): row.rows for row in source_set_stats},
        )

    key_col = temp_column_name()
    plan_col = temp_column_name()
    stats_col = temp_column_name()
    plans = create_local_df(
        spark,
        sampling_ranges.items(),
        {key_col: "array<string>", plan_col: _SAMPLING_RANGES_SCHEMA},
    )
    with_plans = docs.join(broadcast(plans), source_set == col(key_col), "left")
    with_stats = with_plans.withColumn(
        stats_col, evaluate_once(struct(*aliased_columns(size=size, draw=sample_hash)))
    )
    sampled_sources = when(
        col(stats_col)["size"] > 0,
        _sampled_sources(col(plan_col), col(stats_col)["draw"]),
    )
    result = with_stats.withColumns(
        {
            "size": col(stats_col)["size"],
            "taken_for": coalesce(sampled_sources, array()),
        }
    )
    return Mix(result.drop(key_col, plan_col, stats_col), sizes, targets)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: int,
) -> dict[Source, float]:
    """Split a budget by weight, capping each source at ``max_epochs`` times its size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            budget * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def allocate_words(
    capacities: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourceSet, dict[Source, int]]:
    """Return the number of words each source set allocates to each of its sources."""
    allocations = defaultdict(dict)
    for source_sets in _group_overlapping_source_sets(capacities):
        edges = [
            (source_set, source) for source_set in source_sets for source in source_set
        ]
        arcs = [
            (source_set, source, max_epochs * capacities[source_set], 0)
            for source_set, source in edges
        ]
        for source_set in source_sets:
            arcs += _convex_arcs(
                0,
                source_set,
                max_epochs * capacities[source_set],
                max_epochs * _STEPS_PER_EPOCH,
            )
        for source in dict.fromkeys(source for _, source in edges):
            arcs += _convex_arcs(source, 1, quotas[source], _STEPS_PER_QUOTA)
        for (source_set, source), words in zip(
            edges, min_cost_flow(arcs, origin=0, sink=1)
        ):
            if words:
                allocations[source_set][source] = words
    return dict(allocations)


def _convex_arcs(tail: object, head: object, capacity: int, steps: int) -> list[Arc]:
    """Build parallel arcs whose total cost grows quadratically with utilisation."""
    breakpoints = (capacity * step // steps for step in range(steps + 1))
    return [
        (tail, head, high - low, 2 * step + 1)
        for step, (low, high) in enumerate(pairwise(breakpoints))
    ]


def _group_overlapping_source_sets(
    source_sets: Sequence[SourceSet],
) -> Iterator[list[SourceSet]]:
    """Yield connected components of source sets. Components share no source, so each can be solved independently."""
    sets_by_source = defaultdict(list)
    for source_set in sorted(
        source_sets, key=lambda sources: [*map(_nulls_last_key, sources)]
    ):
        for source in source_set:
            sets_by_source[source].append(source_set)
    for start_source in list(sets_by_source):
        component, stack = {}, [start_source]
        while stack:
            for source_set in sets_by_source.pop(stack.pop(), ()):
                component[source_set] = None
                stack += source_set
        if component:
            yield list(component)


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _source_set_column(docs: DataFrame) -> Column:
    if not isinstance(docs.select("source").schema[0].dataType, ArrayType):
        return expr("array(string(source))")
    sources_expr = "array_sort(array_distinct(CAST(source AS array<string>)))"
    return expr(f"IF(size(source) > 0, {sources_expr}, array(string(NULL)))")


def _stretches(
    hashed_docs: DataFrame,
    allocations: Mapping[SourceSet, Mapping[Source, int]],
    capacities: Mapping[SourceSet, int],
    row_counts: Mapping[SourceSet, int],
) -> dict[SourceSet, list[tuple]]:
    """Compute where each source's sampling range in a source set ends, as full epochs plus a cutoff hash in the next.

    Documents up to the cutoff fit whole. The later document that best fills the remaining gap is also sampled.
    """
    range_ends, plan_rows = {}, []
    for set_id, (source_set, allocation) in enumerate(allocations.items()):
        cumulative_words = 0
        for source, words in allocation.items():
            cumulative_words += words
            range_ends[set_id, source] = divmod(
                cumulative_words, capacities[source_set]
            )
        n_chunks = min(row_counts[source_set] // _ROWS_PER_CHUNK + 1, _MAX_CHUNKS)
        plan_rows.append(
            (
                source_set,
                set_id,
                n_chunks,
                [range_ends[set_id, source][1] for source in allocation],
            )
        )

    schema = {
        "pattern": "array<string>",
        "number": "int",
        "chunks": "int",
        "offsets": "array<long>",
    }
    plans = broadcast(create_local_df(hashed_docs.sparkSession, plan_rows, schema))
    sizes_by_hash = (
        hashed_docs.join(plans, "pattern")
        .groupBy("number", "chunks", "draw")
        .agg(*aliased_columns(size="sum(size)"))
    )
    running_totals = with_running_aggregates(
        sizes_by_hash,
        ["number"],
        "floor((draw / pow(2, 64) + 0.5) * chunks)",
        ["draw"],
        end=("sum", "size"),
    )
    with_offsets = with_columns(
        running_totals.join(plans.select("number", "offsets"), "number"),
        cut="explode(offsets)",
    )
    boundary_rows = with_offsets.filter("`end` - size <= cut AND cut < `end`")
    cutoffs = boundary_rows.selectExpr(
        "number", "cut", "try_subtract(draw, 1)", "cut - `end` + size"
    ).collect()
    gaps = create_local_df(
        hashed_docs.sparkSession,
        cutoffs,
        {"number": "int", "cut": "long", "last_draw": "long", "gap": "long"},
    )
    filler_candidates = sizes_by_hash.join(broadcast(gaps), "number").filter(
        "draw > last_draw AND size > 0 AND size < 2 * gap"
    )
    best_fillers = filler_candidates.groupBy("number", "cut").agg(
        expr("min(struct(abs(size - gap), draw)).draw")
    )

    cutoff_hashes, filler_hashes = (
        {tuple(row[:2]): row[2] for row in rows}
        for rows in (cutoffs, best_fillers.collect())
    )
    sampling_ranges = defaultdict(list)
    source_sets = list(allocations)
    for (set_id, source), (epochs, offset) in range_ends.items():
        sampling_ranges[source_sets[set_id]].append(
            (
                source,
                epochs,
                cutoff_hashes[set_id, offset],
                filler_hashes.get((set_id, offset)),
            )
        )
    return sampling_ranges


def _sampled_sources(sampling_ranges: Column, sample_hash: Column) -> Column:
    def append_samples(acc: Column, sampling_range: Column) -> Column:
        in_last_epoch = (sample_hash <= sampling_range["last_draw"]) | (
            sample_hash == sampling_range["filler"]
        )
        cumulative_count = sampling_range["epochs"] + when(in_last_epoch, 1).otherwise(
            0
        )
        return concat(
            acc,
            array_repeat(
                sampling_range["source"], (cumulative_count - F.size(acc)).cast("int")
            ),
        )

    return aggregate(sampling_ranges, array().cast("array<string>"), append_samples)
