"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that can reach a smaller one.

    ``links`` holds two integer columns, one row per link in either direction;
    nulls and links of a node to itself say nothing and are skipped.  Returns
    ``node, component``; nodes without a row are their own component.

    Each round hooks a node's neighbours to its smallest neighbour, first for
    larger neighbours, then for smaller ones, so that trees flatten to stars
    in logarithmically many rounds.  The lowest parents are written before
    they are joined: both join sides are then plain shuffles, which adaptive
    execution splits where one node holds many links.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = saved(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
        .where((a != b) & a.isNotNull() & b.isNotNull())
        .distinct(),
        "links",
    )
    while True:
        lowest = saved(_lowest_parent(edges), "lowest")
        above = lowest.select(F.col("node").alias("parent"), F.col("lowest").alias("higher"))
        raised = edges.join(above, "parent", "left").select(
            "node", F.coalesce("higher", "parent").alias("parent"), F.col("higher").isNotNull().alias("moved")
        )
        raised = saved(raised.groupBy("node", "parent").agg(F.max("moved").alias("moved")), "raised")
        parents = raised.groupBy("node").agg(F.count("*").alias("n"), F.max("moved").alias("moved"))
        if parents.where((F.col("n") > 1) | F.col("moved")).isEmpty():
            return raised.select("node", F.col("parent").alias("component"))
        lowest = saved(_lowest_parent(raised), "lowest")
        hooked = raised.join(lowest, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.col("lowest").alias("parent")),
                    F.struct(F.col("parent").alias("node"), F.col("lowest").alias("parent")),
                )
            ).alias("edge")
        )
        edges = saved(hooked.select("edge.*").where("node != parent").distinct(), "links")


def _lowest_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))
