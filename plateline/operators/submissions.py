"""Form posts of plate appearances: validation, normalised flags, receipts and message text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateline.functions.columns import full_name, is_set, matchup_key, plain_name
from plateline.functions.messages import any_flag, checkbox_flags, encode_message
from plateline.operators.joins import dimension_join
from plateline.operators.ordering import with_previous
from plateline.schema import COUNTERS, RECORD_KEY


def valid_submissions(posts: DataFrame) -> DataFrame:
    """Posts naming both a batter and a pitcher: neither missing, ``''`` nor ``'0'``.

    Names are not trimmed or looked up in the roster, so ``'A<B'``, blanks and
    unknown players pass.
    """
    return posts.where(is_set("batter") & is_set("pitcher"))


def rejected_submissions(posts: DataFrame) -> DataFrame:
    """Posts refused by validation, with the field at fault (batter checked first)."""
    reason = F.when(~is_set("batter"), F.lit("batter")).when(~is_set("pitcher"), F.lit("pitcher"))
    return posts.select("post_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def submission_flags(posts: DataFrame) -> DataFrame:
    """Accepted posts with their ten checkbox fields as independent 0/1 integers."""
    flags = checkbox_flags()
    return valid_submissions(posts).select(
        "post_id", "batter", "pitcher", *[flags[c].cast("int").alias(c) for c in COUNTERS]
    )


def submission_receipts(posts: DataFrame) -> DataFrame:
    """What the form echoes back: matchup key and ten counters per accepted post."""
    flags = checkbox_flags()
    return valid_submissions(posts).select(
        "post_id",
        matchup_key("batter", "pitcher").alias("matchup"),
        *[flags[c].cast("int").alias(c) for c in COUNTERS],
    )


def encode_submissions(posts: DataFrame) -> DataFrame:
    """The tagged message text for each accepted post."""
    return valid_submissions(posts).select(
        "post_id", encode_message("batter", "pitcher", checkbox_flags()).alias("value")
    )


def submissions_in_transit(posts: DataFrame) -> DataFrame:
    """Accepted posts that survive the trip through the topic.

    A name holding ``'<'`` breaks its element and a post without any ticked
    field carries no token, so the live counter drops both.
    """
    flags = checkbox_flags()
    return valid_submissions(posts).where(
        ~F.col("batter").contains("<")
        & ~F.col("pitcher").contains("<")
        & any_flag([flags[c] for c in COUNTERS])
    )


def matchup_keys(posts: DataFrame) -> DataFrame:
    """Each post's matchup key: batter then pitcher with nothing between, null if either is."""
    return posts.select("post_id", matchup_key("batter", "pitcher").alias("matchup"))


def double_submissions(posts: DataFrame, window_seconds: float = 60.0) -> DataFrame:
    """Accepted posts repeating the exact content (names and all ten fields) of the
    previous accepted post with that content, at most ``window_seconds`` later.

    Both copies count live; this lists them for review. Posts are ordered by
    posting time, then post id. The previous post per content comes from a
    range-partitioned scan, so a content repeated many times is not handled by
    one task.
    """
    content = F.to_json(F.struct("batter", "pitcher", *COUNTERS))
    accepted = valid_submissions(posts).select("post_id", "posted_at", content.alias("_content"))
    paired = with_previous(accepted, "_content", ["posted_at", "post_id"], ["posted_at", "post_id"])
    gap = (F.unix_micros("posted_at") - F.unix_micros("prev_posted_at")) / F.lit(1_000_000.0)
    return paired.select(
        "post_id", F.col("prev_post_id").alias("previous_post_id"), gap.alias("seconds_after")
    ).where(F.col("previous_post_id").isNotNull() & (F.col("seconds_after") <= F.lit(window_seconds)))


def roster_names_for(typed: DataFrame, players: DataFrame) -> DataFrame:
    """``(typed, roster_name, fits)`` for each distinct name in the column ``typed``.

    A name on the roster is itself. Any other fits the roster names that differ
    from it only in case and spacing; ``roster_name`` is null unless one fits.
    """
    roster = players.select(full_name("first_name", "last_name").alias("name")).dropna().distinct()
    alike = roster.groupBy(plain_name("name").alias("plain")).agg(F.count("*").alias("n"), F.min("name").alias("only"))
    found = (
        typed.select("typed").distinct()
        .join(roster, F.col("typed") == F.col("name"), "left")
        .withColumn("plain", plain_name("typed"))
        .join(alike, "plain", "left")
    )
    fits = F.when(F.col("name").isNotNull(), 1).otherwise(F.coalesce("n", F.lit(0)))
    return found.select("typed", F.coalesce("name", F.when(F.col("n") == 1, F.col("only"))).alias("roster_name"), fits.alias("fits"))


def with_roster_names(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Accepted posts with the roster name, and the number that fit, for batter and pitcher."""
    found = valid_submissions(posts)
    for role in ("batter", "pitcher"):
        own = names.select(
            F.col("typed").alias(role), F.col("roster_name").alias(f"{role}_name"), F.col("fits").alias(f"{role}_fits")
        )
        found = dimension_join(found, own, role)
    return found


def names_at_fault(named: DataFrame) -> DataFrame:
    """``(post_id, role, name, fit)`` for each name that fits none or several of the roster's."""
    sides = [
        F.struct(F.lit(r).alias("role"), F.col(r).alias("name"), F.col(f"{r}_fits").alias("fits"))
        for r in ("batter", "pitcher")
    ]
    return (
        named.select("post_id", F.explode(F.array(*sides)).alias("side"))
        .where("side.fits <> 1")
        .select("post_id", "side.role", "side.name", F.when(F.col("side.fits") == 0, "none").otherwise("several").alias("fit"))
    )


def credited_counters(named: DataFrame, season: int) -> DataFrame:
    """Counters per pair of roster names, over the posts whose two names are known and that tick a field."""
    flags = {c: is_set(c).cast("long") for c in COUNTERS}
    corrected = (F.col("batter") != F.col("batter_name")) | (F.col("pitcher") != F.col("pitcher_name"))
    return (
        named.where("batter_fits = 1 and pitcher_fits = 1")
        .where(F.greatest(*flags.values()) > 0)
        .groupBy("batter_name", "pitcher_name")
        .agg(
            F.count("*").alias("posts"),
            F.sum(corrected.cast("long")).alias("corrected_posts"),
            *[F.sum(flag).alias(c) for c, flag in flags.items()],
        )
        .select(
            F.lit(season).alias("season"), "batter_name", "pitcher_name",
            matchup_key("batter_name", "pitcher_name").alias("matchup"), "posts", "corrected_posts", *COUNTERS,
        )
    )


def lost_messages(posts: DataFrame, records: DataFrame) -> DataFrame:
    """``(value, posts, records, missing)`` for each message text with fewer topic records than accepted posts.

    Equal texts can't be told apart, so they are counted. Records go by digest:
    their texts stay where they are, and a text repeated without end is summed
    in every task first. Redelivered copies of a record count once.
    """
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    wanted = encode_submissions(posts).groupBy("value").agg(F.count("*").alias("posts")).select("*", digest)
    arrived = records.select(*RECORD_KEY, digest).dropDuplicates(RECORD_KEY).groupBy("digest").agg(F.count("*").alias("records"))
    counted = wanted.join(arrived, "digest", "left").fillna(0, ["records"])
    return counted.where("posts > records").select("value", "posts", "records", (F.col("posts") - F.col("records")).alias("missing"))


def repeated(lost: DataFrame, at_once: int = 10_000) -> DataFrame:
    """A row with ``value`` for each missing message; a long run of equal ones is spread over the tasks."""
    blocks = lost.select("value", "missing", F.explode(F.sequence(F.lit(0), F.col("missing") - 1, F.lit(at_once))).alias("start"))
    size = F.least(F.lit(at_once), F.col("missing") - F.col("start"))
    return blocks.repartition("value", "start").select("value", F.explode(F.sequence(F.lit(1), size))).select("value")
