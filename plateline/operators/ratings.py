"""Ratings of all batters and pitchers together, each adjusted for the opponents met.

The chance of a hit depends on a batter's and a pitcher's rating, so all ratings
hang together. They are found by Newton's method; its linear systems are solved
by conjugate gradients, which need nothing but sums over each player's pairs.
Every step is therefore one join of the pairs with the players and one
aggregation, and only a handful of totals reaches the driver. Players are
numbered first, as the pairs are shuffled in every step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plateline.functions.columns import hits, zero
from plateline.workspace import written

ROLES = ("batter", "pitcher")
# A system need not be solved further than the next change of its coefficients is worth.
SOLVED_TO = 0.1


def rated_pairs(stats: DataFrame) -> DataFrame:
    """``(batter, pitcher, ab, hits)`` over all seasons; pairs without at-bats or with impossible counts drop."""
    named = stats.where("batter_name is not null and pitcher_name is not null")
    pairs = named.groupBy(F.col("batter_name").alias("batter"), F.col("pitcher_name").alias("pitcher")).agg(
        F.sum(zero("ab")).alias("ab"), F.sum(hits()).alias("hits")
    )
    return pairs.where("ab > 0 and hits between 0 and ab")


def by_role(role: str) -> Column:
    """A player as role and name in one text: a name seen in both roles is two players."""
    return F.concat(F.lit(f"{role} "), F.col(role))


def opponent_adjusted_ratings(spark: SparkSession, stats: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """``(role, name, ab, avg, adjusted_avg)`` for every batter and pitcher of ``stats``.

    A batter's log-odds of a hit are those of all at-bats together, plus the
    batter's rating, plus the pitcher's. The ratings make the recorded hits as
    likely as possible, less half the sum of their squares; that penalty keeps a
    player with few at-bats near the average and makes the solution unique.
    ``adjusted_avg`` is the chance of a hit against an average opponent.

    The penalty also bounds the error: no rating is further from the solution
    than the length of the gradient, at which the search stops below ``tolerance``.
    """
    # Both roles are one column, so that both joins share one table.
    pairs = written(spark, rated_pairs(stats).withColumns({role: by_role(role) for role in ROLES}), "rated-pairs")
    at_bats, hit_count = pairs.agg(F.sum("ab"), F.sum("hits")).first()
    lines = pairs.select(_both(F.col("ab"), F.col("hits"))).groupBy("player").agg(F.sum("ab").alias("ab"), F.sum("hits").alias("hits"))
    average = hit_count / at_bats if at_bats else 0.0
    if 0 < average < 1:
        base = math.log(average / (1 - average))
        lines = written(spark, lines.withColumn("id", F.monotonically_increasing_id()), "rated-players")
        fitted = _fitted(spark, _numbered(spark, pairs, lines), lines.select(F.col("id").alias("player")), base, tolerance)
        lines = lines.join(fitted.withColumnRenamed("player", "id"), "id")
        adjusted = _chance(F.lit(base) + F.col("rating"))
    else:  # every at-bat was a hit, or none was
        adjusted = F.lit(float(average))
    role = F.substring_index("player", " ", 1)
    return lines.select(
        role.alias("role"),
        F.expr("substring(player, locate(' ', player) + 1)").alias("name"),
        "ab",
        (F.col("hits") / F.col("ab")).alias("avg"),
        adjusted.alias("adjusted_avg"),
    )


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _both(*values: Column) -> Column:
    """A row for the batter and a row for the pitcher of each pair, each with ``values``."""
    return F.inline(F.array(*[F.struct(F.col(role).alias("player"), *values) for role in ROLES]))


def _numbered(spark: SparkSession, pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``pairs`` with the players' ids from ``lines`` in place of their names."""
    for role in ROLES:
        ids = lines.select(F.col("player").alias(role), F.col("id").alias(f"{role}_id"))
        pairs = pairs.join(ids, role).drop(role).withColumnRenamed(f"{role}_id", role)
    return written(spark, pairs, "numbered-pairs")


def _with_ratings(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """``pairs`` with both players' ``rating`` and ``way`` added up."""
    # Every step has new ratings, so broadcasts would take all players through the driver dozens of times.
    side = players.select("player", "rating", "way").hint("merge")
    b, p = side.alias("b"), side.alias("p")
    met = pairs.join(b, F.col("batter") == F.col("b.player")).join(p, F.col("pitcher") == F.col("p.player"))
    return met.select(*pairs.columns, *[(F.col(f"b.{c}") + F.col(f"p.{c}")).alias(c) for c in ("rating", "way")])


def _fitted(spark: SparkSession, pairs: DataFrame, players: DataFrame, base: float, tolerance: float) -> DataFrame:
    """``(player, rating)`` for every one of ``players``."""

    def summed(players: DataFrame, *sums: Column) -> DataFrame:
        """``players`` with sums over their pairs; these see both players' ``rating`` and ``way`` added up."""
        met = _with_ratings(pairs, players)
        added = met.withColumn("chance", _chance(F.lit(base) + F.col("rating"))).select(_both(*sums))
        # A player's own row joins in as one more summand, which saves a join.
        rows = players.unionByName(added, allowMissingColumns=True)
        return rows.groupBy("player").agg(*[F.sum(c).alias(c) for c in rows.columns if c != "player"])

    def kept(players: DataFrame, *totals: Column) -> tuple[DataFrame, list[float]]:
        """``players`` written and read back, and totals over them taken on the way."""
        seen = Observation()
        rows = written(spark, players.observe(seen, *[t.alias(str(k)) for k, t in enumerate(totals)]), "ratings")
        return rows, [seen.get[str(k)] for k in range(len(totals))]

    weight = F.col("ab") * F.col("chance") * (1 - F.col("chance"))
    excess = F.col("hits") - F.col("ab") * F.col("chance")
    players = players.withColumn("rating", F.lit(0.0))
    while True:
        sloped = summed(players.withColumn("way", F.lit(0.0)), excess.alias("excess"), weight.alias("weight"))
        left, scale = F.col("excess") - F.col("rating"), F.col("weight") + 1
        state = sloped.select(
            "player", "rating", F.lit(0.0).alias("step"), scale.alias("scale"), left.alias("left"), (left / scale).alias("way")
        )
        state, (square, size) = kept(state, F.sum(F.col("left") ** 2), F.sum(F.col("left") * F.col("way")))
        slope = math.sqrt(square)
        if slope <= tolerance:
            return state.select("player", "rating")
        enough = size * max(min(SOLVED_TO, slope), tolerance / 3 / slope) ** 2
        while size > enough:
            bent = summed(state, (weight * F.col("way")).alias("pull")).withColumn("pull", F.col("pull") + F.col("way"))
            scaled = F.col("pull") / F.col("scale")
            bent, (along, across, square) = kept(
                bent, F.sum(F.col("way") * F.col("pull")), F.sum(F.col("left") * scaled), F.sum(F.col("pull") * scaled)
            )
            length = size / along
            smaller = max(size - 2 * length * across + length**2 * square, 0.0)
            left = F.col("left") - length * F.col("pull")
            state = bent.select(
                "player", "rating", (F.col("step") + length * F.col("way")).alias("step"), "scale", left.alias("left"),
                (left / F.col("scale") + smaller / size * F.col("way")).alias("way"),
            )
            size = smaller
        players = state.select("player", (F.col("rating") + F.col("step")).alias("rating"))
