"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.positions import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by
    its smallest id.

    In each round every node joins its smallest neighbour, and each group made
    so shrinks to one node. The links that remain between different groups are
    the next round's graph, which has at most half as many nodes."""
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    names = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
        joined = joined.select("id", F.least("id", "b").alias("to"))
        joined = materialize(_jump(_jump(joined)))
        if names is None:
            names = joined.withColumnRenamed("to", "component")
        else:
            moved = joined.select(F.col("id").alias("component"), "to")
            names = names.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        names = materialize(names)
        to_a, to_b = (joined.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b"))
        links = materialize(links.join(to_a, "a").join(to_b, "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if names is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return names


def _jump(joined: DataFrame) -> DataFrame:
    """Each node to where its target goes."""
    further = joined.select(F.col("id").alias("to"), F.col("to").alias("next"))
    return joined.join(further, "to", "left").select("id", F.coalesce("next", "to").alias("to"))
