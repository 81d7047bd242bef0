"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of the undirected links (a, b) with their component.

    Returns (node, component), one row for every node that has a link to
    another node; `component` is one of the component's own nodes. Each round
    lets every node join the neighbour of lowest random priority and then
    contracts the links, so the links shrink by a constant factor a round and
    no node's neighbours are ever gathered in one place. Links with a null
    end, and from a node to itself, are ignored.
    """
    links = written(_tidy(links.select("a", "b")), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(steps))
        ends = links.union(links.select("b", "a"))
        lowest = ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", turn).alias("rank"), "b")).alias("best"))
        joins = F.col("best.rank") < F.xxhash64("a", turn)
        step = written(lowest.select(F.col("a").alias("node"), F.when(joins, F.col("best.b")).otherwise(F.col("a")).alias("component")), "parents")
        steps.append(step)
        first = links.join(step, links.a == step.node).select(F.col("component").alias("a"), "b")
        links = written(_tidy(first.join(step, first.b == step.node).select("a", F.col("component").alias("b"))), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("component"), F.col("component").alias("final"))
        labels = labels.join(later, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _tidy(links: DataFrame) -> DataFrame:
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct()
