"""Connected components by iterative local contraction (Lacki, Mirrokni and Wlodarczyk, 2018), on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, struct

from tabloom.functions.keys import seeded_hash
from tabloom.sources.storage import scratch_tables, stage


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = least(
        *[
            struct(seeded_hash(seed, c).alias("place"), col(c).alias("node"))
            for c in "ab"
        ]
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``col_name`` with their labels. Nodes without a label are left unchanged."""
    labelled = df.join(labels.toDF(col_name, "label"), col_name, "left")
    return labelled.withColumn(col_name, coalesce("label", col_name)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has a neighbour in a two-column edge list.

    A component is identified by one of its nodes, regardless of row order or partitioning. Edge direction, duplicate
    edges, self-loops and edges with a null endpoint are ignored.

    Each iteration contracts every node into a neighbour, which shrinks the graph by a constant factor, so a chain of n
    nodes takes about log n iterations and a star takes two. No task collects a node's adjacency list: the minimum is
    partially aggregated before the shuffle, and the joins are between materialised tables, so adaptive query execution
    can split the skewed partitions of high-degree nodes.
    """
    with scratch_tables(edges.sparkSession) as materialise:
        edges, label_history = materialise(_distinct_edges(edges.toDF("a", "b"))), []
        while not edges.isEmpty():
            label_history.append(
                materialise(_select_representatives(edges, seed=len(label_history)))
            )
            edges = materialise(
                _distinct_edges(
                    _relabel(
                        _relabel(edges, "a", label_history[-1]), "b", label_history[-1]
                    )
                )
            )
        components = (
            label_history.pop() if label_history else edges.toDF("node", "component")
        )
        for labels in reversed(label_history):
            components = _relabel(labels, "component", components)
        return stage(components)
