"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from hazeline.llm.stages import CheckpointFn, salted_join


def find_connected_components(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots get no row of their own.

    `edges` has two columns of any orderable type. This alternates the large-star and small-star steps of Kiveris et
    al. (2014), which never increase the edge count and flatten even a long chain in a logarithmic number of
    iterations. `checkpoint` truncates the lineage between steps.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).filter("node != root")
    while True:
        links = checkpoint(links.distinct(), "links")
        min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
        joined = salted_join(
            links,
            min_roots.withColumnRenamed("node", "root"),
            ["root"],
            by="node",
            how="left",
        )
        large_star = joined.selectExpr(
            "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
        )
        large_star = checkpoint(large_star.distinct(), "links")
        nodes = large_star.groupBy("node").agg(
            F.min("root").alias("least"),
            (bool_or("moved") | (count("*") > 1)).alias("unsettled"),
        )
        if nodes.filter("unsettled").count() == 0:
            return links
        root_links = (
            salted_join(large_star, nodes, ["node"], by="root")
            .filter("root != least")
            .select("root", "least")
        )
        links = (
            nodes.select("node", "least")
            .union(root_links)
            .withColumnRenamed("least", "root")
        )
