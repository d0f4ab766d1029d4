"""Roster names that a misspelt name may mean.

Two names at most two letters apart share a text once up to two letters are left
out of each. Those texts meet by equality, so no name is compared with the whole
roster. A long name has too many of them; it is found by its thirds instead, one
of which two slips must leave whole.

Each name has hundreds of these texts, so only their hashes and the names' numbers
are shuffled; the names themselves come back for the few pairs that met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.functions.columns import full_name, plain_name
from plateline.workspace import written

SLIPS = 2
# Roster names up to this many characters are found by leaving letters out.
SHORT = 30


def misspelt_names(spark: SparkSession, typed: DataFrame, players: DataFrame) -> DataFrame:
    """``(typed_name, roster_name, distance)`` for each pair of names at most two letters apart.

    ``typed`` has a column ``typed_name``; repeated and null names add nothing.
    ``distance`` counts characters to insert, delete or replace, regardless of
    case and extra spaces.
    """
    typed = _plain(spark, typed.select("typed_name"), "typed_name")
    roster = _plain(spark, players.select(full_name("first_name", "last_name").alias("roster_name")), "roster_name")
    names = _numbered(spark, typed, roster)
    pairs = written(spark, _candidates(names), "near-names")
    texts = [names.select(F.col("id").alias(f"{side}_id"), F.col("plain").alias(f"{side}_plain")) for side in ("typed", "roster")]
    near = pairs.join(texts[0], "typed_id").join(texts[1], "roster_id")
    near = near.select("typed_plain", "roster_plain", F.levenshtein("typed_plain", "roster_plain", SLIPS).alias("distance"))
    same = names.where("typed and listed").select(F.col("plain").alias("typed_plain"), F.col("plain").alias("roster_plain"), F.lit(0).alias("distance"))
    near = near.where("distance >= 0").unionByName(same)
    return near.join(typed, "typed_plain").join(roster, "roster_plain").select("typed_name", "roster_name", "distance")


def _plain(spark: SparkSession, names: DataFrame, column: str) -> DataFrame:
    """Distinct names with their plain form, written once."""
    plain = plain_name(column).alias(column.replace("_name", "_plain"))
    return written(spark, names.dropna().distinct().select(column, plain), column.replace("_", "-"))


def _numbered(spark: SparkSession, typed: DataFrame, roster: DataFrame) -> DataFrame:
    """``(id, plain, typed, listed)``: each plain name once, and whether it was typed and is on the roster."""
    sides = typed.selectExpr("typed_plain AS plain", "true AS typed", "false AS listed").unionByName(
        roster.selectExpr("roster_plain AS plain", "false AS typed", "true AS listed")
    )
    names = sides.groupBy("plain").agg(F.max("typed").alias("typed"), F.max("listed").alias("listed"))
    return written(spark, names.select(F.monotonically_increasing_id().alias("id"), "plain", "typed", "listed"), "plain-names")


def _candidates(names: DataFrame) -> DataFrame:
    """``(typed_id, roster_id)``: pairs of different names that may be near each other, all near ones among them."""
    typed, roster = names.where("typed"), names.where("listed")
    size = F.length("plain")
    # The other name's length is unknown, so a typed name is cut as for each length that it may have.
    lengths = F.explode(F.sequence(size - SLIPS, size + SLIPS)).alias("size")
    cut = typed.where(size > SHORT - SLIPS).select("id", "plain", lengths).select("id", _thirds((-1, 0, 1)))
    asked = _letters_left_out(typed.where(size <= SHORT + SLIPS)).unionByName(cut)
    whole = roster.where(size > SHORT).select("id", "plain", size.alias("size")).select("id", _thirds((0,)))
    known = _letters_left_out(roster.where(size <= SHORT)).unionByName(whole)
    # The names' stored size says nothing of the number of keys, so a broadcast must be ruled out here.
    met = asked.withColumnRenamed("id", "typed_id").hint("merge").join(known.withColumnRenamed("id", "roster_id"), "key")
    return met.where("typed_id <> roster_id").select("typed_id", "roster_id").distinct()


def _letters_left_out(names: DataFrame) -> DataFrame:
    """``(id, key)``: a hash of each text that is left without up to two letters of a name."""
    left = "concat(left(plain, i - 1), substring(plain, i + 1, j - i - 1), substring(plain, j + 1))"
    # Past the end stands no letter, so i and j there leave out fewer.
    keys = f"""flatten(transform(sequence(1, length(plain) + 1), i ->
        transform(sequence(i + 1, greatest(length(plain), i) + 1), j -> xxhash64({left}))))"""
    return names.select("id", F.explode(F.array_distinct(F.expr(keys))).alias("key"))


def _thirds(shifts: tuple[int, ...]) -> Column:
    """A ``key`` for the first, last and middle third of a name of ``size`` characters.

    If only the middle is whole, there was one slip before it, so it may have moved by one.
    """
    parts = [(0, "left(plain, int(size div 3))"), (1, "right(plain, int(size div 3))")]
    parts += [(2, f"substring(plain, int(size div 3) + 1 + {shift}, int(size - 2 * (size div 3)))") for shift in shifts]
    return F.explode(F.array(*[F.expr(f"xxhash64(size, {part}, {text})") for part, text in parts])).alias("key")
