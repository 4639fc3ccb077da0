import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from tapwatch.llm import queries
from tapwatch.llm.flow import min_cost_flow
from tapwatch.llm.mixing import compute_capped_targets, mix_sources, allocate_words
from tapwatch.operators.relational import create_local_df
from tests.compare import read_table, records, values
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.builders import documents


def test_min_cost_flow_solves_assignment_problem():
    costs = [random.Random(row).choices(range(20), k=5) for row in range(5)]
    assignment_arcs = [
        (f"r{row}", f"c{column}", 1, costs[row][column])
        for row in range(5)
        for column in range(5)
    ]
    arcs = assignment_arcs + [
        arc for n in range(5) for arc in (("in", f"r{n}", 1, 0), (f"c{n}", "out", 1, 0))
    ]
    min_cost = min(
        sum(costs[row][column] for row, column in enumerate(order))
        for order in itertools.permutations(range(5))
    )
    assert (
        sum(flow * arc[3] for flow, arc in zip(min_cost_flow(arcs, "in", "out"), arcs))
        == min_cost
    )


@pytest.mark.parametrize("seed", range(30))
def test_finds_min_cost_max_flow_in_small_random_networks(seed):
    rng = random.Random(seed)
    arcs = [
        (*rng.sample(range(4), 2), rng.randrange(3), rng.randrange(4)) for _ in range(9)
    ]

    def net_inflow(flows, node):
        return sum(
            flow * ((head == node) - (tail == node))
            for flow, (tail, head, _, _) in zip(flows, arcs)
        )

    def objective(flows):
        return net_inflow(flows, 3), -sum(
            flow * arc[3] for flow, arc in zip(flows, arcs)
        )

    candidates = itertools.product(*(range(arc[2] + 1) for arc in arcs))
    feasible = [
        flows
        for flows in candidates
        if net_inflow(flows, 1) == net_inflow(flows, 2) == 0
    ]
    actual = tuple(min_cost_flow(arcs, 0, 3))
    assert actual in feasible and objective(actual) == max(map(objective, feasible))


def test_allocation_meets_quotas_with_thousands_of_overlapping_patterns():
    rng, sources = random.Random(0), "abcdefghijkl"
    patterns = [
        pattern
        for size in range(1, 13)
        for pattern in itertools.combinations(sources, size)
    ]
    capacities = {pattern: rng.randrange(1, 10**9) for pattern in patterns}
    quotas = {
        source: sum(capacities.values()) * (1 + i % 3) // 16
        for i, source in enumerate(sources)
    }
    allocations = allocate_words(capacities, quotas, 2)
    words_by_source = Counter()
    for pattern, allocation in allocations.items():
        assert (
            set(allocation) <= set(pattern)
            and sum(allocation.values()) <= 2 * capacities[pattern]
        )
        words_by_source.update(allocation)
    assert words_by_source == quotas


def test_excess_from_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 100, "c": 1_000, None: 0, "e": 5}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert compute_capped_targets(sizes, weights, Fraction(1_000), 2) == {
        "a": 20,
        "b": 200,
        "c": 780,
        None: 0,
        "e": 0,
    }


def test_shared_documents_are_allocated_to_minimise_repeats():
    allocations = allocate_words(
        {("a",): 800, ("a", "b"): 400, ("b",): 80}, {"a": 800, "b": 480}, 2
    )
    assert allocations == {
        ("a",): {"a": 800},
        ("a", "b"): {"b": 400},
        ("b",): {"b": 80},
    }
    assert allocate_words({("a", "b"): 400}, {"a": 800, "b": 800}, 2) == {
        ("a", "b"): {"a": 400, "b": 400}
    }


def test_overlapping_sources_meet_quotas_regardless_of_partitioning(spark):
    rng = random.Random(0)
    memberships = [["web"]] * 5 + [
        ["web", "news"],
        ["news", "web", "web"],
        ["news"],
        ["books", None],
        [],
        None,
    ]
    rows = [
        (n, "word " * rng.randrange(1, 20), rng.choice(memberships))
        for n in range(3_000)
    ]
    input_df = create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string", "source": "array<string>"}
    )
    weights = {"web": 3, "news": 4, "books": 1, None: 2}
    mix, repartitioned_mix = (
        mix_sources(df, weights, budget_share=1.2)
        for df in (input_df, input_df.repartition(3))
    )
    actual = values(mix.documents, "doc_id", "size", "taken_for")
    assert actual == values(repartitioned_mix.documents, "doc_id", "size", "taken_for")
    words_by_source = Counter()
    for doc_id, size, sources in actual:
        assert len(sources) <= 2 and set(sources) <= set(rows[doc_id][2] or [None])
        words_by_source.update(sources * size)
    assert dict(words_by_source) == pytest.approx(mix.targets, abs=40)


def test_handles_null_blank_long_and_duplicate_documents(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \n", None, "b"),
        *[(None, "x y")] * 2,
        (3, "w " * 100_000, None, "b"),
    ]
    mix = mix_sources(
        documents(spark, rows), dict.fromkeys(["a", "b", None], 1), budget_share=2
    )
    assert list(mix.targets.items()) == [("a", 0), ("b", 200_000), (None, 8)]
    assert values(mix.documents, "size", "size(taken_for)", "draw") == [
        *[(0, 0, "extra")] * 2,
        *[(2, 2, "extra")] * 2,
        (100_000, 2, "extra"),
    ]
    assert mix_sources(documents(spark, []), {}).documents.collect() == []


def test_corpus_mix_meets_weighted_targets(spark, data_dir):
    sizes = {
        row["doc_id"]: len(WORD_PATTERN.findall(row["text"] or ""))
        for row in read_table(data_dir, "documents").to_pylist()
    }
    actual = records(queries.source_mix(spark, data_dir).orderBy("source"))
    assert {row["doc_id"]: row["size"] for row in actual} == sizes
    source_groups = [
        list(rows) for _, rows in itertools.groupby(actual, lambda row: row["source"])
    ]
    words_per_weight = max(
        rows[0]["target"] / weight
        for rows, weight in zip(source_groups, itertools.cycle([3, 1, 2]))
    )
    for rows, weight in zip(source_groups, itertools.cycle([3, 1, 2])):
        assert rows[0]["target"] == pytest.approx(
            min(words_per_weight * weight, 2 * sum(row["size"] for row in rows))
        )
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2 + 1
        )
    assert sum(rows[0]["target"] for rows in source_groups) == pytest.approx(
        1.5 * sum(sizes.values())
    )
