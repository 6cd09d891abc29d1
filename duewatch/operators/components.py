"""Connected components of many independent graphs, any of which may be very large.

A graph that is too large for one task is reduced by randomised contraction (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020): every node merges into the
neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes, regardless
of graph diameter. Once a graph's edge count is small enough, one task resolves it with union-find.
"""

from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.operators.joins import skew_join
from duewatch.operators.row_streams import map_row_streams
from duewatch.workspace import materialize

EDGES_PER_TASK = 500_000
_EDGE_COLUMNS = ("node", "other")


def with_component(
    nodes: DataFrame,
    edges: DataFrame,
    graph_col: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `component` to `nodes`: an arbitrary label shared by connected nodes.

    `graph_col` names the graph ID column in both inputs. `nodes` also has `node`, and `edges` has
    `node` and `other`.
    """
    mappings = []
    for seed in count():
        edges = materialize(
            edges.filter(F.col("node") != F.col("other")).distinct(), "edges"
        )
        large_graphs = (
            edges.groupBy(graph_col).count().filter(F.col("count") > edges_per_task)
        )
        if large_graphs.isEmpty():
            mappings.append(_resolve_components_locally(edges, graph_col))
            break
        resolved = _resolve_components_locally(
            skew_join(edges, large_graphs, [graph_col], "left_anti"), graph_col
        )
        edges = skew_join(edges, large_graphs, [graph_col], "left_semi")
        contracted = materialize(_find_min_neighbours(edges, graph_col, seed), "merges")
        mappings.append(resolved.unionByName(contracted))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", contracted, graph_col),
            "other",
            contracted,
            graph_col,
        )
        edges = edges.withColumns(
            {"node": F.least(*_EDGE_COLUMNS), "other": F.greatest(*_EDGE_COLUMNS)}
        )

    # Compose the mappings in reverse order, because those from later iterations are smaller.
    labels = mappings.pop()
    while mappings:
        labels = materialize(
            _relabel_nodes(mappings.pop(), "other", labels, graph_col), "labels"
        )
    return _relabel_nodes(
        nodes.withColumn("component", F.col("node")), "component", labels, graph_col
    )


def _find_min_neighbours(edges: DataFrame, graph_col: str, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, as `other`."""
    hashed_endpoints = (
        F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("end"))
        for name in _EDGE_COLUMNS
    )
    candidates = edges.select(
        graph_col,
        F.least(*hashed_endpoints).alias("offer"),
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
    )
    return candidates.groupBy(graph_col, "node").agg(
        F.min("offer")["end"].alias("other")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, graph_col: str
) -> DataFrame:
    """Replace the nodes in `node_col` using `mapping`, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        graph_col, F.col("node").alias(node_col), F.col("other").alias("_merged")
    )
    joined = skew_join(df, targets, [graph_col, node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_merged", node_col)).drop("_merged")


def _resolve_components_locally(edges: DataFrame, graph_col: str) -> DataFrame:
    by_graph = (
        edges.select(graph_col, "node", "other")
        .repartition(graph_col)
        .sortWithinPartitions(graph_col)
    )
    return map_row_streams(by_graph, _union_find, by_graph.schema)


def _union_find(edges: Iterable[tuple]) -> Iterator[tuple]:
    """Run union-find on one graph at a time, yielding an edge from each non-root node to its root."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for graph_id, graph_edges in groupby(edges, key=itemgetter(0)):
        parent.clear()
        for _, node, other in graph_edges:
            parent[find_root(other)] = find_root(node)
        yield from (
            (graph_id, node, find_root(node)) for node in parent if parent[node] != node
        )
