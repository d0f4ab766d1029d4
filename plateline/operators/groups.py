"""Groups of players that can be compared, since opponents link them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.operators.components import components
from plateline.operators.joins import dimension_join
from plateline.operators.ratings import by_role, rated_pairs
from plateline.workspace import written


def rating_groups(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """``(role, name, group_name, players)``: the group of each batter and pitcher with at-bats against each other.

    Players belong together if they met, or if a chain of meetings leads from one
    to the other. A group is named by its first batter; ``players`` is its size.
    """
    # 'batter' sorts before 'pitcher', so the smallest player of a group is its first batter.
    links = rated_pairs(stats).select(by_role("batter").alias("a"), by_role("pitcher").alias("b"))
    grouped = written(spark, components(spark, links), "rating-groups")
    sizes = grouped.groupBy("component").agg(F.count("*").alias("players"))
    return dimension_join(grouped, sizes, "component").select(
        F.substring_index("node", " ", 1).alias("role"),
        F.expr("substring(node, locate(' ', node) + 1)").alias("name"),
        F.expr("substring(component, locate(' ', component) + 1)").alias("group_name"),
        "players",
    )
