"""Graph algorithms implemented as iterative joins. Both need O(log n) iterations for a longest path of length n."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.workspace import materialize, materialize_with_metric


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest given as (``node``, ``parent``) edges.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the
    distance covered.
    """
    ancestors = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).alias("depth"),
            F.lit(True).alias("open"),
        )
    )
    while True:
        ancestor_lookup = ancestors.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "open").alias("above"),
        )
        next_ancestors = (
            ancestors.filter("open")
            .join(ancestor_lookup, "root", "left")
            .select(
                "node",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
                F.coalesce("above.open", F.lit(False)).alias("open"),
            )
        )
        ancestors, unresolved_count = materialize_with_metric(
            next_ancestors.union(ancestors.filter("NOT open")), F.count_if("open")
        )
        if unresolved_count == 0:
            return ancestors.drop("open")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected (``node``, ``other``) edges with its ``component``, a representative node.

    Each iteration contracts every node into the minimum of its neighborhood, until no edges remain (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Iterations alternate between natural node
    order, which collapses a star centered on its minimum node in one step, and a freshly seeded hash order,
    which shrinks even a long chain by a constant factor.
    """
    node, other = F.col("node"), F.col("other")
    edges = materialize(edges)
    mappings: list[DataFrame] = []
    while True:
        min_sort_key = F.least(
            *[_node_sort_key(endpoint, len(mappings)) for endpoint in (node, other)]
        )
        representatives = materialize(
            edges.select(
                F.explode(F.array(node, other)).alias("node"),
                min_sort_key.alias("least"),
            )
            .groupBy("node")
            .agg(F.min("least")["id"].alias("component"))
        )
        mappings.append(representatives)
        contracted_edges = _rename(
            _rename(edges, "node", representatives), "other", representatives
        ).filter(node != other)
        contracted_edges = contracted_edges.select(
            F.least(node, other).alias("node"), F.greatest(node, other).alias("other")
        )
        edges, edge_count = materialize_with_metric(
            contracted_edges.distinct(), F.count("*")
        )
        if edge_count == 0:
            break
    components = mappings.pop()
    for representatives in reversed(mappings):
        components = _rename(representatives, "component", components)
    return components


def _node_sort_key(node: Column, iteration: int) -> Column:
    priority = F.xxhash64(F.lit(iteration), node) if iteration % 2 else F.lit(0)
    return F.struct(priority.alias("lot"), node.alias("id"))


def _rename(df: DataFrame, node_col: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component from ``representatives``, leaving unmatched nodes as is."""
    lookup = representatives.select(
        F.col("node").alias(node_col), F.col("component").alias("_leader")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("_leader", node_col))
        .drop("_leader")
    )
