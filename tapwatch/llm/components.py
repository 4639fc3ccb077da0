"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation

from tapwatch.functions.expressions import aliased_columns
from tapwatch.operators.relational import null_safe_join
from tapwatch.session import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(id, peer)``, return the smallest id reachable from each ``id`` as ``component``.

    The smallest id of each component is omitted. Each step is a min aggregation and a join, so the
    neighbours of a high-degree node are never collected in one task, and the edge count never grows.
    A path graph converges in a logarithmic number of steps, each of which is staged in shared storage.
    """
    oriented = pairs.filter("id != peer").selectExpr(
        "greatest(id, peer) AS id", "least(id, peer) AS parent"
    )
    edges = stage(oriented.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` by pointer jumping, for staged edges with one smaller ``parent`` per ``id``."""
    while True:
        with_grandparents = null_safe_join(
            edges,
            edges.selectExpr("id AS parent", "parent AS above"),
            ["parent"],
            "left",
        )
        observation = Observation()
        edges = stage(
            with_grandparents.observe(
                observation, *aliased_columns(jumps="count(above)")
            ).selectExpr("id", "nvl(above, parent) parent")
        )
        if edges.isEmpty() or not observation.get["jumps"]:
            return edges.withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, id, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(is_inner="bool_or(has_parent) AND count(*) > 1")
    )
    return nodes.filter("is_inner").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(*aliased_columns(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    min_grandparents = _min_parents(edges).withColumnRenamed("id", "parent")
    return null_safe_join(edges, min_grandparents, ["parent"], "left").selectExpr(
        "id", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = null_safe_join(edges, _min_parents(edges), ["id"])
    return joined.selectExpr(
        "IF(parent = lowest, id, parent) AS id", "lowest AS parent"
    ).distinct()
