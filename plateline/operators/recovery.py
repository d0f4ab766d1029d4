"""The players behind stored rows without names, found by splitting their keys.

A key is a batter's name directly followed by a pitcher's, so each way to cut it
gives two texts that may both be roster names. Every cut is looked up by
equality: no key is ever compared with all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.functions.columns import full_name
from plateline.operators.joins import bounded
from plateline.workspace import written


def readings(keys: DataFrame, names: DataFrame) -> DataFrame:
    """``(matchup, batter_name, pitcher_name)`` for each way to cut a key of ``keys`` into two of ``names``."""
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    # No part may be longer than the longest name, so a very long key has few cuts or none.
    size = F.length("matchup")
    first, last = F.greatest(F.lit(1), size - longest), F.least(F.lit(longest), size - 1)
    cuts = keys.where(first <= last).select("matchup", F.explode(F.sequence(first, last)).alias("cut"))
    halves = cuts.select(
        "matchup",
        F.expr("left(matchup, cut)").alias("batter_name"),
        F.expr("substring(matchup, cut + 1)").alias("pitcher_name"),
    )
    for role in ("batter_name", "pitcher_name"):
        halves = halves.join(bounded(names.select(F.col("name").alias(role))), role)
    return halves


def recover_matchup_names(spark: SparkSession, stats: DataFrame, players: DataFrame) -> DataFrame:
    """``(matchup, candidates, batter_name, pitcher_name)`` for each key that a row without names has.

    ``candidates`` counts the pairs of roster names that make up the key; the
    names are given only if there is exactly one.
    """
    names = players.select(full_name("first_name", "last_name").alias("name")).where("name is not null").distinct()
    names = written(spark, names, "roster-names")
    keys = stats.where("batter_name is null or pitcher_name is null").select("matchup").distinct()
    keys = written(spark, keys, "nameless-keys")
    found = readings(keys, names).groupBy("matchup").agg(
        F.count("*").alias("candidates"), F.min(F.struct("batter_name", "pitcher_name")).alias("pair")
    )
    single = F.when(F.col("candidates") == 1, F.col("pair"))
    return keys.join(found, "matchup", "left").select(
        "matchup",
        F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
        single["batter_name"].alias("batter_name"),
        single["pitcher_name"].alias("pitcher_name"),
    )


def with_recovered_names(stats: DataFrame, recovered: DataFrame) -> DataFrame:
    """``stats`` with missing names filled in where their key has a single reading; all else unchanged."""
    found = recovered.where("candidates = 1").select(
        "matchup", F.col("batter_name").alias("_batter"), F.col("pitcher_name").alias("_pitcher")
    )
    filled = {"batter_name": F.coalesce("batter_name", "_batter"), "pitcher_name": F.coalesce("pitcher_name", "_pitcher")}
    return stats.join(bounded(found), "matchup", "left").withColumns(filled).select(*stats.columns)
