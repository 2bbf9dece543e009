"""Graph algorithms that converge in a logarithmic number of passes, each materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.operators.skew import HotKeys, skew_join, with_group_totals
from changewatch.sources.folders import materialize

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, hops)`` for each node in the ``(node, parent)`` edges that reaches a root.

    A root is a node whose parent is null or not in the graph. Uses pointer jumping: each pass replaces a
    node's ancestor pointer with that ancestor's own pointer, so the distance covered grows geometrically.
    If a pass resolves no new nodes, the remaining ones are in a cycle or lead into one.
    """
    edges = edges.toDF("node", "parent")
    parent_lookup = edges.select(
        F.col("node").alias("parent"), F.col("node").alias("known_parent")
    )
    pointers = skew_join(edges, parent_lookup, ["parent"]).select(
        "node",
        F.coalesce("known_parent", "node").alias("ancestor"),
        F.col("known_parent").isNotNull().cast("bigint").alias("hops"),
        F.col("known_parent").isNull().alias("settled"),
    )
    previous_count = None
    while True:
        pointers = materialize(pointers, "chain-pointers")
        resolved = pointers.filter("settled")
        unresolved = pointers.filter(~F.col("settled"))
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return resolved.select("node", F.col("ancestor").alias("root"), "hops")
        hot_ancestors = HotKeys.find(unresolved, ["ancestor"], unresolved_count)
        previous_count = unresolved_count
        for _ in range(_JUMPS_PER_PASS):
            pointers = _jump_pointers(unresolved, pointers, hot_ancestors).union(
                resolved
            )


def _jump_pointers(
    pointers: DataFrame, all_pointers: DataFrame, hot_ancestors: HotKeys
) -> DataFrame:
    """Advance each pointer to its ancestor's target. A root points to itself with zero hops."""
    ancestor_pointers = all_pointers.toDF(
        "ancestor", "onward", "onward_hops", "onward_settled"
    )
    return skew_join(
        pointers, ancestor_pointers, ["ancestor"], "inner", hot_ancestors
    ).select(
        "node",
        F.col("onward").alias("ancestor"),
        (F.col("hops") + F.col("onward_hops")).alias("hops"),
        F.col("onward_settled").alias("settled"),
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, least)``, mapping each non-minimum node to the minimum node of its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count, until every component is a star.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        edge_count, converged = _check_convergence(edges)
        if converged:
            return edges.toDF("node", "least")
        edges = materialize(
            _small_star(_large_star(edges, edge_count), edge_count), "component-edges"
        )


def _with_min_neighbour(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return edges as ``(node, neighbour, lowest)``, where ``lowest`` is the node's minimum neighbour."""
    edges = edges.toDF("node", "neighbour")
    hot_nodes = HotKeys.find(edges, ["node"], edge_count)
    return with_group_totals(edges, ["node"], {"lowest": F.min("neighbour")}, hot_nodes)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(
        edges.union(edges.select("low", "high")), edge_count
    )
    larger_neighbours = symmetric_edges.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select(
        F.col("neighbour").alias("high"), F.least("lowest", "node").alias("low")
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_min_neighbour(edges, edge_count)
        .select(high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lower"), F.count("*").alias("degree")
    )
    is_unconverged = (F.col("lower") > 0) & (F.col("degree") > 1)
    edge_count, unconverged_count = degrees.agg(
        F.sum("lower"), F.count_if(is_unconverged)
    ).first()
    return edge_count or 0, unconverged_count == 0
