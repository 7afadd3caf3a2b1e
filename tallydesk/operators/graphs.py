"""Graph algorithms using iterative joins. Lineage is truncated via the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.operators.spines import single_row
from tallydesk.sources.scratch import materialize

_JUMPS_PER_PASS = 3
_ITERATIONS_PER_PASS = 5


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each incomplete path by the known path of its ancestor."""
    ancestor_paths = known_paths.select(
        F.col("node").alias("via"),
        F.struct("ancestor", "depth", "settled").alias("onward"),
    )
    # Completed paths join on their own node, so the root of a large tree does not become a hot key.
    join_key = F.when(F.col("settled"), F.col("node")).otherwise(F.col("ancestor"))
    reached_root = F.col("settled") | F.col("onward").isNull()
    return (
        paths.withColumn("via", join_key)
        .join(ancestor_paths, "via", "left")
        .select(
            "node",
            "parent",
            F.coalesce(
                F.when(~reached_root, F.col("onward.ancestor")), "ancestor"
            ).alias("ancestor"),
            (
                F.col("depth")
                + F.when(reached_root, 0).otherwise(F.col("onward.depth"))
            ).alias("depth"),
            (reached_root | F.col("onward.settled")).alias("settled"),
        )
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to every (``node``, ``parent``) edge of a forest.

    Pointer jumping multiplies the distance covered in every pass, so the number of passes is
    logarithmic in the depth. A path that has reached its root is not materialized again.
    """
    pending = materialize(edges).select(
        "node",
        "parent",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("settled"),
    )
    completed = pending.limit(0)
    while not pending.isEmpty():
        known_paths = completed.unionByName(pending)
        paths = pending
        for _ in range(_JUMPS_PER_PASS):
            paths = _jump_pointers(paths, known_paths)
        paths = materialize(paths)
        completed = completed.unionByName(paths.filter("settled"))
        pending = paths.filter(~F.col("settled"))
    return completed.select("node", "parent", F.col("ancestor").alias("root"), "depth")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(F.col("node").alias(column), "root")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, with the greater node as ``a``."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected (``a``, ``b``) edges with its component's minimum node.

    Each node with a smaller neighbour takes the smallest as its parent, and the resulting trees
    are contracted until no edges remain. Every two passes at least halve the number of nodes that
    still have an edge.
    """
    edges = materialize(edges.distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parent_edges = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parent_edges)
        labels = _replace_with_roots(labels, "component", roots)
        edges = materialize(
            _canonicalize_edges(
                _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
            )
        )
    return labels.select("node", "component")


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Compute ``source`` to ``target`` transition probabilities; null is the teleport node."""
    out_weights = nodes.select(F.col("node").alias("source"), "weight_out")
    edge_transitions = edges.join(out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("chance"),
    )
    to_teleport = out_weights.select(
        "source",
        F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0).alias("chance"),
    )
    from_nodes = edge_transitions.unionByName(to_teleport, allowMissingColumns=True)
    from_teleport = from_nodes.groupBy("target").agg(
        (F.sum("chance") / node_count).alias("chance")
    )
    return from_nodes.unionByName(from_teleport, allowMissingColumns=True)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank on (``source``, ``target``, ``weight``) edges from uniform scores.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Uniformly distributed mass
    (the teleport share and all mass on dangling nodes) is held in one virtual teleport node,
    shared equally by all real nodes. Each iteration is then one join and one sum, with no total
    to collect in between. Both sides of the join are freshly shuffled, which lets adaptive query
    execution split the skewed partition of a high-degree source.
    """
    edges = materialize(edges)
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    is_target = F.col("end") == "target"
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum(F.when(is_target, F.col("weight")).otherwise(0)).alias("weight_in"),
            F.sum(F.when(is_target, 0).otherwise(F.col("weight"))).alias("weight_out"),
        )
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))

    transitions = materialize(
        _transition_probabilities(edges, nodes, node_count, damping)
    )
    teleport_node = F.lit(None).cast(nodes.schema["node"].dataType)
    ranks = single_row(edges.sparkSession).select(
        teleport_node.alias("node"), F.lit(1.0).alias("mass")
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            transitions.join(ranks, F.col("source").eqNullSafe(F.col("node")))
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("chance") * F.col("mass")).alias("mass"))
        )
        if iteration % _ITERATIONS_PER_PASS == 0 or iteration == iterations:
            ranks = materialize(ranks)

    teleport_mass = ranks.filter(F.col("node").isNull()).first()["mass"]
    score = F.coalesce("mass", F.lit(0.0)) + teleport_mass / node_count
    return nodes.join(ranks, "node", "left").withColumn("score", score).drop("mass")
