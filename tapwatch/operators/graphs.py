"""Host graph algorithms: connected components, temporal reachability and PageRank.

Each algorithm iterates joins until convergence. Iterations are staged as tables because a checkpoint
would inherit its plan's size estimate, and join estimates multiply without bound across iterations.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.traffic import HAS_ADDRESSES, in_subnet
from tapwatch.operators.ordered import assign_balanced_chunks
from tapwatch.operators.relational import null_safe_join
from tapwatch.schemas import HOST_PAIR
from tapwatch.session import checkpoint, stage
from tapwatch.settings import DEFAULTS, Settings

_HOST_KEYS = ["capture_id", "addr"]
CONTACTS_PER_CHUNK = 250_000
_PASSES_PER_SWEEP = 4
_STEPS_PER_SWEEP = 12


def host_components(packets: DataFrame) -> DataFrame:
    """Label each host in each capture with its connected component's lowest address and size.

    Each iteration orders the hosts pseudo-randomly and merges each host into the first one within
    two hops. The graph shrinks geometrically, so even a long chain converges in few iterations.
    """
    edges = checkpoint(
        packets.filter(HAS_ADDRESSES)
        .selectExpr(
            "capture_id",
            "least(src_addr, dst_addr) AS low",
            "greatest(src_addr, dst_addr) AS high",
        )
        .distinct()
    )
    group_mappings = []
    while not group_mappings or not edges.isEmpty():
        group_mappings.append(stage(_choose_groups(edges, seed=len(group_mappings))))
        edges = stage(_contract_graph(edges, group_mappings[-1]))

    groups = group_mappings.pop()
    for earlier_mapping in reversed(group_mappings):
        later_mapping = groups.selectExpr(
            "capture_id", "addr AS group", "group AS final"
        )
        joined = null_safe_join(
            earlier_mapping, later_mapping, ["capture_id", "group"], "left"
        )
        groups = joined.selectExpr(*_HOST_KEYS, "coalesce(final, group) AS group")
    groups = checkpoint(groups)
    components = groups.groupBy("capture_id", "group").agg(
        *aliased_columns(component="min(addr)", component_size="count(*)")
    )
    return null_safe_join(groups, components, ["capture_id", "group"]).drop("group")


def _choose_groups(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "capture_id", "stack(2, low, high, high, low) AS (addr, peer)"
    )
    host_priority, peer_priority = (
        f"struct(xxhash64({seed}, {host}) AS draw, {host} AS host)"
        for host in ("addr", "peer")
    )
    one_hop = neighbours.groupBy("capture_id", "peer").agg(
        *aliased_columns(best=f"min(least({host_priority}, {peer_priority}))")
    )
    return (
        null_safe_join(neighbours, one_hop, ["capture_id", "peer"])
        .groupBy(*_HOST_KEYS)
        .agg(*aliased_columns(group="min(best).host"))
    )


def _contract_graph(edges: DataFrame, groups: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = null_safe_join(
            edges,
            groups.selectExpr(
                "capture_id", f"addr AS {endpoint}", f"group AS {endpoint}_group"
            ),
            ["capture_id", endpoint],
        )
    return (
        edges.filter("low_group != high_group")
        .selectExpr(
            "capture_id",
            "least(low_group, high_group) AS low",
            "greatest(low_group, high_group) AS high",
        )
        .distinct()
    )


def scan_spread(
    packets: DataFrame,
    scans: DataFrame,
    settings: Settings = DEFAULTS,
    chunk_size: int = CONTACTS_PER_CHUNK,
) -> DataFrame:
    """Compute the earliest time each internal host could have been reached from a scanner in ``scans``.

    Contacts are staged once. Each iteration expands the frontier (hosts whose arrival time just
    improved) by two hops, until it is empty. Most inputs converge within a few iterations. Those that
    do not contain a long chain, which is resolved by a single sweep over the contacts in time order.
    """
    scanners = stage(
        scans.groupBy("capture_id", *aliased_columns(addr="src_addr")).agg(
            *aliased_columns(reached="unix_micros(min(first_ts))")
        )
    )
    start_times = scanners.groupBy("capture_id").agg(
        *aliased_columns(start="min(reached)")
    )
    internal_packets = packets.filter(
        in_subnet("src_addr", settings) & in_subnet("dst_addr", settings)
    )
    contacts = stage(
        null_safe_join(
            internal_packets.selectExpr(
                "capture_id", *HOST_PAIR, "unix_micros(ts) AS time"
            ),
            start_times,
            ["capture_id"],
        )
        .filter("time >= start")
        .selectExpr("capture_id", "src_addr AS addr", "dst_addr", "time")
        .distinct()
    )

    def expand_one_hop(hosts: DataFrame) -> DataFrame:
        valid_contacts = null_safe_join(contacts, hosts, _HOST_KEYS).filter(
            "time >= reached"
        )
        return valid_contacts.groupBy(
            "capture_id", *aliased_columns(addr="dst_addr")
        ).agg(*aliased_columns(reached="min(time)"))

    reached = frontier = scanners
    for iteration in itertools.count(1):
        if frontier.isEmpty():
            break
        one_hop = expand_one_hop(frontier)
        arrivals = one_hop.union(expand_one_hop(one_hop))
        if iteration % _PASSES_PER_SWEEP == 0:
            arrivals = arrivals.union(
                _find_temporally_reachable_hosts(contacts, frontier, chunk_size)
            )
        merged = stage(
            with_columns(reached, before="reached")
            .unionByName(arrivals, allowMissingColumns=True)
            .groupBy(*_HOST_KEYS)
            .agg(*aliased_columns(reached="min(reached)", before="min(before)"))
        )
        reached = merged.drop("before")
        frontier = merged.filter("NOT reached <=> before").drop("before")
    flagged = reached.join(
        scanners.selectExpr(*_HOST_KEYS, "true AS is_scanner"), _HOST_KEYS, "left"
    )
    return flagged.selectExpr(
        *_HOST_KEYS,
        "timestamp_micros(reached) AS reached_at",
        "is_scanner <=> true AS is_scanner",
    )


def _find_temporally_reachable_hosts(
    contacts: DataFrame, frontier: DataFrame, chunk_size: int
) -> DataFrame:
    """Find hosts reachable from the frontier, processing each capture's contacts once in bounded, time-ordered chunks."""
    start_times = frontier.groupBy("capture_id").agg(
        *aliased_columns(start="min(reached)")
    )
    remaining_contacts = (
        null_safe_join(contacts, start_times, ["capture_id"])
        .filter("time >= start")
        .drop("start")
    )
    chunked = assign_balanced_chunks(
        remaining_contacts,
        ("capture_id", "time", "addr", "dst_addr"),
        remaining_contacts.count() // chunk_size + 1,
    )
    first_chunks = chunked.groupBy("capture_id").agg(
        *aliased_columns(first_chunk="min(chunk)")
    )
    contacts_by_step = stage(
        with_columns(
            null_safe_join(chunked, first_chunks, ["capture_id"]),
            step="chunk - first_chunk",
        ),
        "step",
    )

    def process_steps(start: int, end: int, known_arrivals: DataFrame) -> DataFrame:
        """Recurse over steps [start, end). The second half gets only its own senders, so no step sees all hosts."""
        if end - start == 1:
            seeded = (
                contacts_by_step.filter(f"step = {start}")
                .join(known_arrivals, _HOST_KEYS, "left")
                .groupBy("capture_id")
            )
            return stage(
                seeded.applyInArrow(
                    _earliest_arrivals, "capture_id long, addr string, reached long"
                )
            )
        middle = (start + end) // 2
        first_half_arrivals = process_steps(start, middle, known_arrivals)
        senders = known_arrivals.union(first_half_arrivals).join(
            contacts_by_step.filter(f"step >= {middle} AND step < {end}"),
            _HOST_KEYS,
            "left_semi",
        )
        return first_half_arrivals.union(
            process_steps(
                middle,
                end,
                stage(
                    senders.groupBy(*_HOST_KEYS).agg(
                        *aliased_columns(reached="min(reached)")
                    )
                ),
            )
        )

    return process_steps(
        0,
        contacts_by_step.selectExpr("coalesce(max(step), 0) + 1").first()[0],
        frontier,
    )


def _earliest_arrivals(contacts: pa.Table) -> pa.Table:
    """Compute earliest arrival times in one chunk of a capture by repeatedly relaxing the frontier's outgoing edges."""
    contacts = contacts.sort_by("addr")
    unreachable = np.iinfo(np.int64).max
    hosts = pa.concat_arrays(
        [*contacts["addr"].chunks, *contacts["dst_addr"].chunks]
    ).dictionary_encode()
    senders, receivers = hosts.indices.to_numpy().reshape(2, -1)
    times = contacts["time"].to_numpy()
    offsets = np.searchsorted(senders, np.arange(len(hosts.dictionary) + 1))
    arrival_times = np.full(len(hosts.dictionary), unreachable)
    arrival_times[senders] = contacts["reached"].fill_null(unreachable).to_numpy()
    frontier = np.flatnonzero(arrival_times < unreachable)
    while len(frontier):
        out_degrees = offsets[frontier + 1] - offsets[frontier]
        edge_ids = np.arange(out_degrees.sum()) + np.repeat(
            offsets[frontier + 1] - out_degrees.cumsum(), out_degrees
        )
        edge_ids = edge_ids[
            (arrival_times[senders[edge_ids]] <= times[edge_ids])
            & (times[edge_ids] < arrival_times[receivers[edge_ids]])
        ]
        np.minimum.at(arrival_times, receivers[edge_ids], times[edge_ids])
        frontier = np.unique(receivers[edge_ids])
    reached_ids = np.flatnonzero(arrival_times < unreachable)
    capture_ids = pa.repeat(contacts["capture_id"][0], len(reached_ids))
    return pa.table(
        {
            "capture_id": capture_ids,
            "addr": hosts.dictionary.take(reached_ids),
            "reached": arrival_times[reached_ids],
        }
    )


def host_pagerank(
    packets: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute each address's PageRank, weighted by packet count, with a relative error below ``tolerance``.

    Solves ``score = 1 + damping * received`` and normalises at the end, which is equivalent to redistributing
    the rank of dangling nodes uniformly. Spoofed sources have no incoming edges and score 1, and unresponsive
    scan targets have no outgoing edges, so only hosts that both send and receive are iterated.
    """
    edges = checkpoint(
        packets.filter(HAS_ADDRESSES)
        .groupBy(*HOST_PAIR)
        .agg(*aliased_columns(weight="count(*)"))
    )
    hosts = stage(
        edges.selectExpr(
            "stack(2, src_addr, weight, 0L, dst_addr, 0L, weight) AS (addr, sent, received)"
        )
        .groupBy("addr")
        .agg(
            *aliased_columns(packets_sent="sum(sent)", packets_received="sum(received)")
        )
    )
    transitions = edges.join(
        hosts.withColumnRenamed("addr", "src_addr"), "src_addr"
    ).selectExpr(
        *HOST_PAIR,
        f"{damping!r}D * weight / packets_sent AS share",
        "packets_received > 0 AS is_relayed",
    )
    relays = hosts.filter("packets_sent > 0 AND packets_received > 0").selectExpr(
        "addr AS dst_addr"
    )
    incoming_edges = transitions.join(relays, "dst_addr", "left_semi")
    base_scores = incoming_edges.groupBy("dst_addr").agg(
        *aliased_columns(base="1 + sum(IF(is_relayed, 0D, share))")
    )
    relay_edges = with_columns(base_scores, src_addr="dst_addr").unionByName(
        incoming_edges.filter("is_relayed"), allowMissingColumns=True
    )
    relay_scores = _solve_pagerank(
        stage(relay_edges), damping, tolerance / (2 + tolerance)
    )

    inflows = (
        null_safe_join(transitions, relay_scores, ["src_addr"], "left")
        .groupBy(*aliased_columns(addr="dst_addr"))
        .agg(*aliased_columns(inflow="sum(share * coalesce(score, 1D))"))
    )
    scores = checkpoint(
        with_columns(
            hosts.join(inflows, "addr", "left"), score="1 + coalesce(inflow, 0D)"
        )
    )
    centrality = col("score") / scores.select(F.sum("score")).scalar()
    return scores.select(
        "addr", centrality.alias("centrality"), "packets_sent", "packets_received"
    )


def _solve_pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve for each ``src_addr``'s ``score``: its ``base`` plus the weighted scores of its incoming edges.

    If no score changes by more than ``tolerance`` in a unit step, each is within that relative error of the
    solution. Traffic is mostly bidirectional, so Chebyshev step sizes converge two to three times as fast
    as unit steps. If they do worse on a graph, that batch of iterations is discarded and unit steps are used.
    """
    unit_steps = [1.0] * _STEPS_PER_SWEEP
    step_sizes = [
        1 / (1 - damping * math.cos(math.pi * (step + 0.5) / len(unit_steps)))
        for step in range(len(unit_steps))
    ]
    scores, residual = _run_iterations(
        edges.filter("base IS NOT NULL").selectExpr("src_addr", "base AS score"),
        edges,
        [],
    )
    while residual > tolerance:
        trial_scores, trial_residual = _run_iterations(scores, edges, step_sizes)
        if step_sizes is unit_steps or trial_residual <= residual * damping ** len(
            unit_steps
        ):
            scores, residual = trial_scores, trial_residual
        else:
            step_sizes = unit_steps
    return scores


def _run_iterations(
    scores: DataFrame, edges: DataFrame, step_sizes: list[float]
) -> tuple[DataFrame, float]:
    """Run one iteration per step size, then a unit step. Return the scores and that step's maximum absolute change."""
    # A host's base is stored on a self-loop, which also supplies its previous score.
    score_aggs = aliased_columns(
        before="sum(IF(base IS NULL, 0D, score))",
        after="sum(coalesce(base, share * score))",
    )
    for step_size in (*step_sizes, 1.0):
        updated = (
            null_safe_join(edges, scores, ["src_addr"])
            .groupBy("dst_addr")
            .agg(*score_aggs)
        )
        scores = updated.select(
            *aliased_columns(
                src_addr="dst_addr",
                score=f"before + {step_size!r}D * (after - before)",
                change="after - before",
            )
        )
    scores = stage(scores)
    return scores, scores.selectExpr("coalesce(max(abs(change)), 0D)").first()[0]
