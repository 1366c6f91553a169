"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.session import new_output_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps don't compute it again."""
    folder = new_output_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    `links` has two columns of node ids, in any order and with repeats.  In each
    round every node joins its smallest neighbour, and the graph is contracted
    to what is left between different groups, so it at least halves.  A node
    with very many links is reduced in every task before any exchange.  Nodes
    without a link to another one don't appear.
    """
    first, second = links.columns
    links = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b")
    steps: list[DataFrame] = []
    while True:
        edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        if edges.isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent"))
        nearest = stored(nearest, "parents")
        above = nearest.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        step = stored(nearest.join(above, "parent").select("node", F.col("grandparent").alias("parent")), "parents")
        steps.append(step)
        left, right = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        links = edges.join(left, "a").join(right, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[-1].toDF("node", "component")
    for step in reversed(steps[:-1]):
        # Nodes that a later round didn't touch stay where this one put them.
        later = found.toDF("parent", "component")
        found = step.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return stored(found, "components")
