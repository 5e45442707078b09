"""Graph algorithms built from joins and aggregations. A graph is an edge DataFrame of non-null ``src`` and ``dst`` ids.

No step collects a node's neighbours into a single row or window, so even a supernode on a third of all edges is not a
bottleneck. The algorithms read the edges repeatedly, so pass a materialized DataFrame.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger.operators.frames import union_all
from partledger.operators.iteration import expand_levels, iterate_until_converged
from partledger.operators.joins import join_summary
from partledger.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)

DEFAULT_LABEL_COUNT = 16
_TRIM_STEPS = 3


def find_nearest_sources(edges: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest ``source`` nodes that reach each ``node``, with their ``distance`` in hops.

    A source reaches itself at distance 0, and ties go to the smaller id. The search runs from all sources at once, so
    the state has at most ``count`` rows per node.
    """
    initial_state = sources.selectExpr("source AS node", "source", "0 AS distance")
    distance_window = Window.partitionBy("node").orderBy("distance", "source")

    def relax_edges(state: DataFrame) -> DataFrame:
        reached = join_summary(edges, state.withColumnRenamed("node", "src"), "src")
        return (
            initial_state.unionByName(
                reached.selectExpr("dst AS node", "source", "distance + 1 AS distance")
            )
            .groupBy("node", "source")
            .agg(F.min("distance").alias("distance"))
            .withColumn("place", F.row_number().over(distance_window))
            .filter(F.col("place") <= count)
            .drop("place")
        )

    return iterate_until_converged(
        initial_state, relax_edges, lambda steps: F.col("distance") == steps
    )


def compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the length of the longest path to (``depth``) and from (``height``) each ``node`` of a DAG."""
    arcs = _to_bidirectional(edges).filter(
        "node IS NOT NULL AND neighbour IS NOT NULL AND forward IS NOT NULL"
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        reached = join_summary(arcs, frontier, ["node", "forward"])
        return reached.select(F.col("neighbour").alias("node"), "forward").distinct()

    levels = expand_levels(
        arcs.select(F.col("neighbour").alias("node"), "forward").distinct(),
        expand_frontier,
    )
    return levels.groupBy("node").agg(
        F.max(F.when(F.col("forward"), F.col("level")).otherwise(0)).alias("depth"),
        F.max(F.when(~F.col("forward"), F.col("level")).otherwise(0)).alias("height"),
    )


def find_strongly_connected_components(
    edges: DataFrame, relatives: int = DEFAULT_LABEL_COUNT
) -> DataFrame:
    """Label nodes so that two share a ``component`` if and only if they are mutually reachable.

    Every node on a cycle of two or more nodes is returned; other nodes may be omitted. Label propagation gives each
    node its lowest-ranked ancestors and descendants, up to ``relatives`` of each. All members of a component get the
    same two lists, and a node on both belongs to the component and serves as its id. Where the lists are disjoint,
    edges between nodes with different lists are dropped and the algorithm repeats on the remaining subgraph. Space
    stays linear even if one component spans the graph.
    """
    components = [
        edges.select(
            F.col("src").alias("node"), F.col("src").alias("component")
        ).filter(F.lit(False))
    ]
    remaining, edge_count = materialize_with_count(
        _trim_acyclic_links(
            edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
        )
    )
    while edge_count:
        assignments = materialize(
            _intersect_label_lists(_propagate_min_labels(remaining, relatives))
        )
        components.append(assignments.select("node", "component").dropna())
        remaining, edge_count = materialize_with_count(
            _get_unresolved_links(remaining, assignments)
        )
        if edge_count:
            remaining, edge_count = materialize_with_count(
                _trim_acyclic_links(remaining)
            )
    return union_all(components)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another with the smallest id in its ``component``, ignoring direction.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a chain of n nodes needs about log n passes.
    """
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    edges, _ = edge_checkpointer.store(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
        .distinct()
    )
    while True:
        arcs = _to_bidirectional(edges)
        nodes = arcs.groupBy("node").agg(
            F.least(F.min("neighbour"), F.col("node")).alias("component"),
            F.count("*").alias("degree"),
        )
        # In a converged component, only the smallest node has degree greater than 1.
        nodes, unconverged_count = node_checkpointer.store(
            nodes, (F.col("component") < F.col("node")) & (F.col("degree") > 1)
        )
        if not unconverged_count:
            return nodes.select("node", "component")
        large_star = edges.join(nodes, F.col("dst") == F.col("node")).select(
            "src", F.col("component").alias("dst")
        )
        edges, _ = edge_checkpointer.store(_small_star(large_star.distinct()))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. Edges point from larger to smaller ids."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("smallest"))
    new_src = F.when(F.col("dst") == F.col("smallest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return (
        join_summary(edges, min_neighbours, "src")
        .select(new_src.alias("src"), F.col("smallest").alias("dst"))
        .distinct()
    )


def _to_bidirectional(edges: DataFrame) -> DataFrame:
    """Expand each edge into two arcs from ``node`` to ``neighbour``: one ``forward`` and one reversed."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (node, neighbour, forward)"
    )


def _trim_acyclic_links(edges: DataFrame) -> DataFrame:
    """Keep edges preceded and followed by a walk of ``_TRIM_STEPS`` hops, which includes every edge on a cycle."""

    def find_walk_endpoints(from_col: str, to_col: str) -> DataFrame:
        nodes = edges.select(F.col(to_col).alias(from_col)).distinct()
        for _ in range(_TRIM_STEPS - 1):
            nodes = (
                join_summary(edges, nodes, from_col)
                .select(F.col(to_col).alias(from_col))
                .distinct()
            )
        return nodes

    return join_summary(
        join_summary(edges, find_walk_endpoints("src", "dst"), "src"),
        find_walk_endpoints("dst", "src"),
        "dst",
    )


def _propagate_min_labels(edges: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` lowest-ranked ancestors (``forward``) and descendants of each ``node`` as ``relative``.

    A node counts as its own ancestor and descendant. Labels propagate both from its neighbours and from the nodes it
    already holds as labels (pointer jumping), so the distance covered roughly doubles with each step. Nodes are ranked
    by hash, which spreads the lowest-ranked ones along a chain.
    """
    rank_window = Window.partitionBy("node", "forward").orderBy(
        F.xxhash64("relative"), "relative"
    )
    neighbours = _to_bidirectional(edges).toDF("relative", "node", "forward")

    def propagate_labels(labels: DataFrame) -> DataFrame:
        labels = labels.select(*neighbours.columns)
        pointers = labels.unionByName(neighbours).withColumnRenamed("relative", "via")
        candidates = pointers.join(
            labels.withColumnRenamed("node", "via"), ["via", "forward"]
        ).drop("via")
        return (
            union_all(
                [
                    labels.withColumn("is_new", F.lit(False)),
                    candidates.withColumn("is_new", F.lit(True)),
                ]
            )
            .groupBy(*neighbours.columns)
            .agg(F.every("is_new").alias("is_new"))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= count)
        )

    min_neighbours = neighbours.groupBy("node", "forward").agg(
        F.min("relative").alias("neighbour")
    )
    initial_labels = min_neighbours.withColumn(
        "relative", F.explode(F.array("node", "neighbour"))
    )
    return iterate_until_converged(
        initial_labels, propagate_labels, lambda _: F.col("is_new"), steps_per_pass=1
    )


def _intersect_label_lists(labels: DataFrame) -> DataFrame:
    """Collect each node's two ``lists`` from ``_propagate_min_labels``; ``component`` is the smallest id on both."""
    ancestors = F.collect_list(F.when(F.col("forward"), F.col("relative")))
    descendants = F.collect_list(F.when(~F.col("forward"), F.col("relative")))
    return labels.groupBy("node").agg(
        F.array_min(F.array_intersect(ancestors, descendants)).alias("component"),
        F.array(F.sort_array(ancestors), F.sort_array(descendants)).alias("lists"),
    )


def _get_unresolved_links(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the edges whose endpoints have identical label lists and no component yet."""
    unassigned = assignments.filter(F.isnull("component")).select("node", "lists")
    unresolved = edges.join(unassigned.toDF("src", "lists"), "src").join(
        unassigned.toDF("dst", "lists"), ["dst", "lists"]
    )
    return unresolved.select("src", "dst")
