"""Compute connected components from an edge list and join the labels back to the source rows."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from orderlens.operators.joins import join_lookup
from orderlens.sources.outputs import OutputFolder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``node`` and ``other``.

    Roots are excluded from the result. Each iteration reattaches a node's other edges to its smallest neighbor and
    redirects every edge to its target's smallest neighbor (Liu and Tarjan, 2019). This halves long chains and never
    increases the edge count. A root with many children causes skew only in a join, where AQE handles it.
    """
    # Unlike checkpoints, written tables have accurate size statistics, so the planner's estimates don't compound.
    outputs = OutputFolder(input_edges.sparkSession, None, "components")
    edges = outputs.publish(
        "links", _orient_links(input_edges, col("node"), col("other"), lit(True))
    )
    for iteration in count():
        is_lowest = col("parent") == col("lowest")
        grandparents = edges.filter(is_lowest).selectExpr(
            "node AS parent", "lowest AS above"
        )
        src = when(is_lowest, col("node")).otherwise(col("lowest"))
        dst = coalesce("above", "parent")
        updated = _orient_links(
            edges.join(grandparents, "parent", "left"),
            src,
            dst,
            ~is_lowest | isnotnull("above"),
        )
        edges = outputs.publish(f"round-{iteration}", updated)
        if edges.filter("is_new").isEmpty():
            return edges.selectExpr("node", "parent AS root")


def label_components(
    df: DataFrame, id_column: str, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, ``kept`` and the columns of ``nodes`` to ``df``.

    Rows with the same ``fingerprint`` are duplicates, represented by a single ``node``. A row without a fingerprint
    forms its own component.
    """
    node_roots = nodes.join(connected_components(edges), "node", "left")
    labeled = join_lookup(df, node_roots, "fingerprint").withColumn(
        "component_id", coalesce("root", "node", id_column)
    )
    return labeled.withColumn("kept", col("component_id").eqNullSafe(col(id_column)))


def _orient_links(
    input_edges: DataFrame, src: Column, dst: Column, is_new: Column
) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``parent``, with each node's ``lowest`` parent."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    edges = (
        input_edges.filter(src != dst)
        .groupBy(*endpoints)
        .agg(bool_and(is_new).alias("is_new"))
    )
    return edges.withColumn("lowest", F.min("parent").over(Window.partitionBy("node")))
