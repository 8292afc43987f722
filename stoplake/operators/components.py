"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplake.workspace import materialize

# At or below this many edges, finishing in a single task is faster than further shuffles.
TASK_EDGE_LIMIT = 200_000


def with_components(
    nodes: DataFrame, key: str, edges: DataFrame, task_edge_limit: int = TASK_EDGE_LIMIT
) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    ``edges`` has two columns of non-null ``key`` values, integers or strings. Each contraction merges every node into
    its neighbour with the lowest random priority, which shrinks any graph, including long chains, by a constant factor.
    It uses only partial aggregation and joins, so a high-degree node's neighbours are never collected in one place.
    """
    edges_df = materialize(_normalize_edges(edges.toDF("a", "b")), "edges")
    mappings = []
    while edges_df.count() > task_edge_limit:
        mapping_df = materialize(
            _min_neighbour_labels(edges_df, seed=len(mappings)), "merges"
        )
        mappings.append(mapping_df)
        edges_df = materialize(
            _normalize_edges(
                _relabel(_relabel(edges_df, "a", mapping_df), "b", mapping_df)
            ),
            "edges",
        )

    labels = materialize(_label_with_union_find(edges_df), "components")
    for mapping_df in reversed(mappings):
        # A fully contracted component drops out of later rounds and keeps one of its own nodes as its label.
        labels = materialize(_relabel(mapping_df, "label", labels), "components")
    return _relabel(nodes.withColumn("component", F.col(key)), "component", labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.filter(F.col("a") != F.col("b")).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-priority node among itself and its neighbours."""
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), col).alias("priority"), F.col(col).alias("label")
        )
        for col in ("a", "b")
    )
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("choice")
    )
    return candidates_df.groupBy("node").agg(F.min("choice")["label"].alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup_df = labels.withColumnsRenamed({"node": "_old", "label": "_new"})
    joined_df = df.join(lookup_df, F.col(column) == F.col("_old"), "left")
    return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parents[find_root(a)] = find_root(b)
        if parents:
            # Label each component with its smallest node, so task retries produce the same labels.
            nodes, label_by_root = sorted(parents), {}
            labels = [label_by_root.setdefault(find_root(node), node) for node in nodes]
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, node_type),
                    "label": pa.array(labels, node_type),
                }
            )

    return edges.coalesce(1).mapInArrow(union_find, edges.toDF("node", "label").schema)
