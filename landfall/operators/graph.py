"""Graph traversal to any depth using iterative joins.

In both algorithms, the number of iterations grows with the logarithm of the longest path. Each iteration is
materialized to shared storage, which truncates lineage and limits the cost of executor loss to part of one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup_join
from landfall.sources.storage import materialize, materialize_and_measure

# All hops in an iteration share one shuffle of the pointers and one write.
_HOPS_PER_PASS = 3


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Find each node's root by following ``parent_col``. The ids in ``node_col`` must be unique.

    Returns ``node_col``, ``depth`` (the distance to the root) and ``top``: the root's full row as a struct. The root
    is the first node whose parent is null or missing. ``depth`` and ``top`` are null for nodes in or below a cycle.

    Uses pointer jumping: in each hop, an unresolved node takes the pointer of the node it points to, so each
    iteration multiplies the distance covered. Depths are contiguous, so once an iteration resolves no node at the
    maximum reachable depth, no deeper node exists and all unresolved nodes lead to cycles.
    """
    edges = nodes.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("above"),
        F.struct("*").alias("row"),
    )
    node_ids = nodes.select(
        F.col(node_col).alias("above"), F.lit(True).alias("present")
    )
    has_parent = F.isnotnull("present")
    pending = lookup_join(edges, node_ids, ["above"]).select(
        "node",
        F.when(has_parent, F.col("above")).alias("above"),
        has_parent.cast("bigint").alias("depth"),
        F.when(~has_parent, F.col("row")).alias("top"),
    )

    resolved_depth = F.when(F.isnotnull("top"), F.col("depth"))
    metric_exprs = F.max(resolved_depth).alias("deepest"), F.count("above").alias(
        "climbing"
    )
    resolved, depth_limit = [], 1
    while True:
        state, metrics = materialize_and_measure(pending, "climb", *metric_exprs)
        resolved.append(state.filter(F.isnull("above")))
        pending = state.filter(F.isnotnull("above"))
        all_nodes = reduce(DataFrame.union, resolved[:-1], state)
        if not metrics["climbing"] or metrics["deepest"] != depth_limit - 1:
            return all_nodes.select(
                F.col("node").alias(node_col), resolved_depth.alias("depth"), "top"
            )
        for _ in range(_HOPS_PER_PASS):
            pending = _jump_pointers(pending, all_nodes)
        depth_limit *= _HOPS_PER_PASS + 1


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node of an undirected graph, given as a two-column edge list, with its component's minimum node.

    Returns ``node`` and ``component`` for every node except the minimum of each component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. Neither step adds edges or collects adjacency lists.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).filter("high != low")
    edges = materialize(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.toDF("node", "component")


def _jump_pointers(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    pointers = all_nodes.toDF("above", "further", "further_depth", "further_top")
    return lookup_join(pending, pointers, ["above"]).select(
        "node",
        F.col("further").alias("above"),
        (F.col("depth") + F.zeroifnull("further_depth")).alias("depth"),
        F.coalesce("top", "further_top").alias("top"),
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), ["high"], "inner")
    return joined.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter("has_lower = 1 AND degree > 1").isEmpty()
