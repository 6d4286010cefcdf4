"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-Database Connected Component Analysis" (2020). Each iteration draws
a new pseudo-random node order and merges every node into the minimum of itself and its neighbours.
The graph shrinks by a constant factor per iteration, regardless of its topology.
"""

from pyspark.sql import DataFrame

from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_salted
from matchframe.sources.tables import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each `node` in an edge list of bigint (`node`, `other`) pairs to the `root` of its component."""
    edges = store(
        input_edges.selectExpr(
            "inline(array(struct(node, other), struct(other AS node, node AS other)))"
        )
    )
    parent_mappings = []
    while not edges.isEmpty():
        parent_mappings.append(store(_assign_parents(edges, turn=len(parent_mappings))))
        edges = store(_contract_edges(edges, parent_mappings[-1]))
    if not parent_mappings:
        return edges.selectExpr("node", "other AS root")
    roots = parent_mappings.pop().selectExpr("node", "parent AS root")
    for parents in reversed(parent_mappings):
        # Use a sort-merge join: all iterations resolve in one query, so the driver would hold every broadcast at once.
        parent_roots = roots.withColumnRenamed("node", "parent").hint("merge")
        joined_df = join_salted(parents.drop("count"), parent_roots, ["parent"], "left")
        roots = joined_df.selectExpr("node", "coalesce(root, parent) AS root")
    return store(roots)


def _assign_parents(edges: DataFrame, turn: int) -> DataFrame:
    """Return each node's `parent` for iteration `turn`, with its degree as `count`."""
    nodes = aggregate(
        edges,
        ["node"],
        {"first": f"min_by(other, xxhash64({turn}, other))", "count": "count(*)"},
    )
    parent_expr = (
        f"IF(xxhash64({turn}, first) < xxhash64({turn}, node), first, node) AS parent"
    )
    return nodes.selectExpr("node", parent_expr, "count")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the distinct edges between parents. Each join relabels one endpoint and reverses the edge for the next."""
    for _ in range(2):
        joined_df = join_salted(
            edges, parents.drop("count").hint("merge"), ["node"], counts=parents
        )
        edges = joined_df.selectExpr("other AS node", "parent AS other")
    return edges.filter("node != other").distinct()
