"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.workspace import written


def _least_neighbours(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(a, least)``: the smallest of each node ``a`` and its neighbours ``b``.

    The minimum is combined before the shuffle and stored, so the joins that
    follow can split a node with many links.
    """
    return written(spark, links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node."""
    links = written(
        spark,
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while True:
        # Every node links its larger neighbours to the smallest node it knows. No link is added.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = written(
            spark,
            both.join(_least_neighbours(spark, both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"), (F.col("least") < F.col("a")).alias("moved")),
            "links",
        )
        least = _least_neighbours(spark, links)
        # Links that all stay and start from different nodes are stars around the smallest nodes.
        moved, count = links.agg(F.max("moved"), F.count("*")).first()
        if not moved and least.count() == count:
            break
        # Every node links its smaller neighbours and itself to the smallest of them.
        links = written(
            spark,
            links.join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct(),
            "links",
        )
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
