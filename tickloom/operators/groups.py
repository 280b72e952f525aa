"""Find the connected components of a graph, such as groups of related symbols."""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_TASK = 250_000


def group_connected_symbols(
    symbols: DataFrame, edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``symbol`` with its component's minimum symbol and size, given edges ``symbol_a`` - ``symbol_b``."""
    components = connected_components(
        edges.select("symbol_a", "symbol_b"), edges_per_task
    ).toDF("symbol", "group_symbol")
    sizes = components.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return symbols.join(
        salted_join(components, sizes, ["group_symbol"]), "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("group_symbol", "symbol").alias("group_symbol"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``.

    In each iteration, every node selects the node with the lowest hash among itself and its neighbors, and nodes with
    the same selection are merged. Rehashing each time removes a constant fraction of the nodes per iteration, so even
    a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, "randomised contraction", 2020).
    Once the graph has at most ``edges_per_task`` edges, a single task resolves the remaining components.
    """
    edges = materialize(input_edges.toDF("one", "other"))
    label_history = []
    for iteration in count():
        if edges.count() <= edges_per_task:
            break
        label_history.append(
            labels := materialize(_compute_contraction_labels(edges, iteration))
        )
        contracted = _relabel_nodes(
            materialize(_relabel_nodes(edges, "one", labels)), "other", labels
        )
        edges = materialize(contracted.where("one != other").distinct())
    remaining_edges = edges.toDF("node", "component")
    components = materialize(
        remaining_edges.coalesce(1).mapInPandas(
            _resolve_partition_components, remaining_edges.schema
        )
    )
    for labels in reversed(label_history):
        components = materialize(
            _relabel_nodes(labels.toDF("node", "component"), "component", components)
        )
    return components


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the minimum node of each one's component."""
    endpoints, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes, nodes[parents]


def _resolve_partition_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    if edge_batches := list(batches):
        nodes, roots = local_connected_components(*pd.concat(edge_batches).to_numpy().T)
        yield pd.DataFrame({"node": nodes, "component": roots})


def _compute_contraction_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum node of the group it merges into in this iteration."""

    def rank_by_hash(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), node_column).alias("rank"),
            F.col(node_column).alias("name"),
        )

    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.least(rank_by_hash("one"), rank_by_hash("other")).alias("candidate"),
    )
    representatives = materialize(
        candidates.groupBy("node").agg(F.min("candidate")["name"].alias("choice"))
    )
    labels = representatives.groupBy("choice").agg(F.min("node").alias("new_name"))
    return salted_join(representatives, labels, ["choice"]).select("node", "new_name")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = salted_join(df, labels.toDF(column, "new_name"), [column], "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)
