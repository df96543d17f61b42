"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014).

The number of iterations is logarithmic in the component size. No step collects a node's adjacency
list, so the algorithm tolerates skew from giant components and high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulens.runtime import Lookup, materialize, compute_num_tasks

_LINKS_PER_TASK = 2_000_000


def connected_components(links: DataFrame) -> Lookup:
    """Map each linked `node` to its `component_id`, the smallest node reachable from it.

    `links` is an edge list with two id columns. The result omits each component's smallest node.
    """
    ordered = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS smaller"
    )
    edges = materialize(ordered.where("node != smaller"))
    num_edges = edges.count()
    num_tasks = compute_num_tasks(links.sparkSession, num_edges, _LINKS_PER_TASK)

    def find_min_neighbours(graph: DataFrame) -> Lookup:
        min_neighbours = graph.groupBy("node").agg(F.min("smaller").alias("least"))
        return Lookup.counted(min_neighbours.coalesce(num_tasks), num_edges)

    while num_edges and not _is_star_forest(edges.coalesce(num_tasks), num_tasks):
        # Small-star: connect a node and its smaller neighbours to the smallest of them.
        joined = find_min_neighbours(edges).attach(edges, ["node"])
        rewired = joined.selectExpr("if(smaller = least, node, smaller)", "least")
        edges = materialize(rewired.toDF("node", "smaller").coalesce(num_tasks))
        # Large-star: connect a node's larger neighbours to its smallest neighbour.
        parents = find_min_neighbours(edges).select(
            F.col("node").alias("smaller"), "least"
        )
        joined = parents.attach(edges, ["smaller"], "left")
        rewired = joined.selectExpr("node", "coalesce(least, smaller) AS smaller")
        edges = materialize(rewired.distinct().coalesce(num_tasks))
    return find_min_neighbours(edges).select(
        "node", F.col("least").alias("component_id")
    )


def with_component_id(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the `component_id` of each row's `node`. Isolated nodes use their own id."""
    labelled = connected_components(links).attach(df, ["node"], "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "node"))


def _is_star_forest(edges: DataFrame, num_tasks: int) -> bool:
    """Check whether every node either points only to a single root or has only incoming edges."""
    roots = edges.selectExpr("explode(array(node, smaller)) AS member", "smaller")
    flagged = roots.groupBy("member").agg(
        F.expr("min(smaller) != max(smaller) AS has_several")
    )
    return flagged.where("has_several").coalesce(num_tasks).count() == 0
