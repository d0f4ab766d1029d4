"""Properties: message round trip and average formatting."""

from __future__ import annotations

import random
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plateline.functions.columns import average_text
from plateline.operators import messages, submissions
from plateline.schema import COUNTERS, FORM_POST_SCHEMA

# Made-up player names for the round trip: letters, spaces, accents and '<'.
NAME_ALPHABET = string.ascii_letters + " .,'-éóü<"


def test_every_flag_combination_survives_encode_parse_decode(spark):
    rows = []
    for mask in range(1 << len(COUNTERS)):
        flags = ["1" if mask >> i & 1 else None for i in range(len(COUNTERS))]
        rows.append((mask, None, "Ada Ames", "Bo Bell", *flags))
    posts = spark.createDataFrame(rows, FORM_POST_SCHEMA)
    encoded = submissions.encode_submissions(posts)
    topic = encoded.select(
        F.col("post_id").alias("msg_offset"), F.lit("t").alias("topic"), F.lit(0).alias("topic_partition"),
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("msg_key"), "value",
    )
    decoded = messages.countable(messages.decoded_events(topic))
    got = {r["msg_offset"]: tuple(r[c] for c in COUNTERS) for r in decoded.collect()}
    assert len(got) == (1 << len(COUNTERS)) - 1
    for mask, flags in got.items():
        assert flags == tuple(bool(mask >> i & 1) for i in range(len(COUNTERS)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.text(NAME_ALPHABET, min_size=1, max_size=12),
                          st.text(NAME_ALPHABET, min_size=1, max_size=12),
                          st.lists(st.booleans(), min_size=10, max_size=10)), min_size=1, max_size=30))
def test_names_round_trip_unless_they_hold_a_bracket(spark, posts):
    rows = [(i, None, b, p, *["1" if f else None for f in flags]) for i, (b, p, flags) in enumerate(posts)]
    df = spark.createDataFrame(rows, FORM_POST_SCHEMA)
    topic = submissions.encode_submissions(df).select(
        F.col("post_id").alias("msg_offset"), F.lit("t").alias("topic"), F.lit(0).alias("topic_partition"),
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("msg_key"), "value",
    )
    parsed = {r["msg_offset"]: r["matchup"] for r in messages.parse_messages(topic).collect()}
    for i, (b, p, _flags) in enumerate(posts):
        if b in ("0",) or p in ("0",):
            continue
        if "<" in b or "<" in p:
            assert i not in parsed
        else:
            assert parsed[i] == b + p


def test_average_text_matches_c_printf(spark):
    rng = random.Random(7)
    pairs = [(h, ab) for ab in range(1, 320) for h in range(0, ab + 1)]
    pairs = rng.sample(pairs, 4000) + [(13, 19), (1, 3), (3, 4), (0, 5), (5, 5), (7, 3), (1, 20000), (1, 7)]
    df = spark.createDataFrame(pairs, "h long, ab long")
    out = df.select("h", "ab", average_text("CAST(h AS DOUBLE) / ab").alias("t")).collect()
    for r in out:
        want = "%.15g" % (r["h"] / r["ab"])
        assert r["t"] == want, (r["h"], r["ab"], r["t"], want)
    assert spark.range(1).select(average_text("CAST(NULL AS DOUBLE)")).first()[0] == "-"
