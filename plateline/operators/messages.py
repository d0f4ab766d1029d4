"""Message-topic transforms shared by batch jobs and streaming queries.

Every function here is a plain DataFrame transform, so the same code decodes
a static topic dump and a streaming source. A record counts once per
(topic, partition, offset); copies delivered again are dropped by key, and
equal text at another offset is a new record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateline.functions.messages import (
    any_flag,
    matchup_body,
    stats_body,
    token_flags,
    well_formed,
)
from plateline.operators.joins import bounded
from plateline.operators.ordering import with_running_max
from plateline.schema import COUNTERS, LIVE_SEASON, RECORD_KEY


def counted_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, topic_partition, msg_offset); redelivered copies drop."""
    return messages.dropDuplicates(RECORD_KEY)


def well_formed_messages(messages: DataFrame) -> DataFrame:
    """Keep records holding both a matchup and a stats element (bodies free of ``'<'``).

    Empty elements are kept here; they are dropped only before counting.
    """
    return messages.where(well_formed("value"))


def parse_messages(messages: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Record key plus the first matchup body and the first stats body of each well-formed record.

    Columns named in ``keep`` (e.g. an event-time column) are carried along.
    """
    return well_formed_messages(messages).select(
        *RECORD_KEY, *keep, matchup_body("value").alias("matchup"), stats_body("value").alias("stats")
    )


def decode_stats(parsed: DataFrame, legacy_triples: bool = False, keep: list[str] = ()) -> DataFrame:
    """Ten booleans per parsed record, by case-sensitive token tests on the stats text."""
    flags = token_flags("stats", legacy_triples)
    return parsed.select(*RECORD_KEY, *keep, "matchup", *[flags[c].alias(c) for c in COUNTERS])


def countable(events: DataFrame) -> DataFrame:
    """Events that add something: a non-empty matchup and at least one flag."""
    return events.where((F.col("matchup") != F.lit("")) & any_flag([F.col(c) for c in COUNTERS]))


def decoded_events(messages: DataFrame, legacy_triples: bool = False) -> DataFrame:
    """Decoded, once-per-record events of a topic.

    Records are decoded before de-duplication, so the exchange that drops
    redelivered copies carries the key, the matchup and ten booleans instead
    of the raw text, which may be kilobytes long.
    """
    return counted_records(decode_stats(parse_messages(messages), legacy_triples))


def sum_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key number of events setting each flag (bigint)."""
    return events.groupBy(*keys).agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNTERS])


def live_counts(
    messages: DataFrame,
    season: int = LIVE_SEASON,
    legacy_triples: bool = False,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Counters added by the topic: per matchup, the counted records setting each flag.

    With ``wanted`` (a table of ``matchup`` keys) only those are counted. Both
    filters come before redelivered copies drop, so other records are not shuffled.
    """
    events = countable(decode_stats(parse_messages(messages), legacy_triples))
    if wanted is not None:
        events = events.join(bounded(wanted), "matchup", "left_semi")
    return sum_events(counted_records(events), ["matchup"]).select(
        F.lit(season).cast("int").alias("season"), "matchup", *COUNTERS
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Counted records that add nothing, with why: malformed, empty_matchup or no_flags."""
    flags = token_flags(stats_body("value"))
    reason = (
        F.when(~well_formed("value"), F.lit("malformed"))
        .when(matchup_body("value") == F.lit(""), F.lit("empty_matchup"))
        .when(~any_flag([flags[c] for c in COUNTERS]), F.lit("no_flags"))
    )
    rejected = messages.select(*RECORD_KEY, "value", reason.alias("reason")).where(F.col("reason").isNotNull())
    return counted_records(rejected)  # copies are alike, so only rejected ones need the shuffle


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Offsets delivered more than once, with the number of deliveries."""
    return (
        messages.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
        .select("topic", "topic_partition", "msg_offset", "deliveries")
    )


def late_messages(messages: DataFrame, min_seconds: float = 60.0) -> DataFrame:
    """Counted records that arrived more than ``min_seconds`` after some record with a lower
    offset in the same topic partition: how far behind the offset order they came.

    The lateness sizes a de-duplication window for redelivered copies.
    """
    records = counted_records(messages.select(*RECORD_KEY, "received_at"))
    latest = with_running_max(records, ["topic", "topic_partition"], ["msg_offset"], "received_at", "latest_before")
    behind = (F.unix_micros("latest_before") - F.unix_micros("received_at")) / F.lit(1_000_000.0)
    return latest.select(
        "topic", "topic_partition", "msg_offset", "received_at", "latest_before", behind.alias("seconds_late")
    ).where(F.col("seconds_late") > F.lit(min_seconds))
