"""Jobs over logged form posts: validation, receipts, message encoding and publishing.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateline.operators import spelling, submissions
from plateline.plans.live import consume_topic
from plateline.schema import COUNTERS, LIVE_SEASON
from plateline.sources import files
from plateline.sources.topic import Topic, publish_messages as append_to_topic, read_topic
from plateline.workspace import run_folder, written


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "form_posts")


def valid_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.valid_submissions(_posts(spark, tables_dir))


def rejected_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.rejected_submissions(_posts(spark, tables_dir))


def submission_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.submission_flags(_posts(spark, tables_dir))


def submission_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.submission_receipts(_posts(spark, tables_dir))


def encode_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.encode_submissions(_posts(spark, tables_dir))


def matchup_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return submissions.matchup_keys(_posts(spark, tables_dir))


def publish_messages(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Encode the accepted posts and append them to a topic (a new topic folder by default)."""
    topic = topic or Topic(path=run_folder(spark, "topic"))
    encoded = submissions.encode_submissions(_posts(spark, tables_dir))
    appended = append_to_topic(spark, encoded, topic)
    return appended.select("post_id", "topic_partition", "msg_key", "value")


def submit_plate_appearances(
    spark: SparkSession, tables_dir: str, topic: Topic | None = None, receipts_path: str | None = None
) -> DataFrame:
    """The submit flow for a batch of posts: validate, publish the messages, store the receipts.

    Rejected posts are never published. Returns the published messages.
    """
    posts = _posts(spark, tables_dir)
    topic = topic or Topic(path=run_folder(spark, "topic"))
    appended = append_to_topic(spark, submissions.encode_submissions(posts), topic)
    receipts_path = receipts_path or run_folder(spark, "receipts")
    submissions.submission_receipts(posts).write.parquet(receipts_path)
    return appended.select("post_id", "value")


def submissions_to_live_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the accepted posts to a fresh topic, run the live update over it, read the live counts."""
    topic = Topic(path=run_folder(spark, "topic"))
    append_to_topic(spark, submissions.encode_submissions(_posts(spark, tables_dir)), topic)
    return consume_topic(spark, topic).select("season", "matchup", *COUNTERS)


def double_submissions(spark: SparkSession, tables_dir: str, window_seconds: float = 60.0) -> DataFrame:
    """Accepted posts that repeat the previous post of the same content within a minute."""
    return submissions.double_submissions(_posts(spark, tables_dir), window_seconds)


def credit_submissions(spark: SparkSession, tables_dir: str, aside_path: str | None = None) -> DataFrame:
    """Count posts for roster players despite slips of case and spacing.

    Posts with a name that fits nobody or several players are stored under
    ``aside_path`` with that name, for review.
    """
    posts, players = _posts(spark, tables_dir), files.read_table(spark, tables_dir, "players")
    typed = posts.selectExpr("explode(array(batter, pitcher)) AS typed").dropna()
    names = written(spark, submissions.roster_names_for(typed, players), "typed-names")
    named = submissions.with_roster_names(posts, names)
    submissions.names_at_fault(named).write.parquet(aside_path or run_folder(spark, "posts-set-aside"))
    return submissions.credited_counters(named, LIVE_SEASON)


def republish_lost_submissions(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish the messages of accepted posts that the topic lacks, and list them.

    Without a ``topic``, a copy of the logged records is completed instead.
    """
    if topic is None:
        topic = Topic(path=run_folder(spark, "topic"))
        files.read_table(spark, tables_dir, "matchup_messages").write.parquet(topic.path)
    lost = submissions.lost_messages(_posts(spark, tables_dir), read_topic(spark, topic))
    lost = written(spark, lost, "lost-messages")
    append_to_topic(spark, submissions.repeated(lost), topic)
    return lost


def misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster names that each name typed into a post or a request may mean, up to two letters off."""
    requests, players = (files.read_table(spark, tables_dir, t) for t in ("stat_requests", "players"))
    names = [t.selectExpr("explode(array(batter, pitcher)) AS typed_name") for t in (_posts(spark, tables_dir), requests)]
    return spelling.misspelt_names(spark, names[0].unionByName(names[1]), players)
