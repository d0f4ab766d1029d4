"""Schemas and the one definition of the ten matchup counters.

Every module that needs a counter name, its message token or the event code
that sets it reads it from here, so batch, report and streaming code agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten counters in storage order: (column, message token, event code or None).
# pa and ab come from flags, not from the event code.
COUNTER_SPEC = [
    ("pa", "PA", None),
    ("ab", "AB", None),
    ("k", "K", "3"),
    ("walk", "walk", "14"),
    ("iw", "IW", "15"),
    ("hbp", "HBP", "16"),
    ("h1b", "h1B", "20"),
    ("h2b", "h2B", "21"),
    ("h3b", "h3B", "22"),
    ("hr", "HR", "23"),
]

COUNTERS = [name for name, _, _ in COUNTER_SPEC]
TOKENS = {name: token for name, token, _ in COUNTER_SPEC}
EVENT_CODES = {name: code for name, _, code in COUNTER_SPEC if code is not None}

# Columns of the report line, with walks combined into bb.
REPORT_COUNTERS = ["pa", "ab", "k", "bb", "hbp", "h1b", "h2b", "h3b", "hr"]

REPORT_SEASONS = (2013, 2014, 2015)
LIVE_SEASON = 2015
TOTAL_LABEL = "Total"

# Names of the 97 play-by-play fields, in file order (0-based positions).
PLAY_FIELDS = [
    "game_id", "visiting_team", "inning", "batting_team", "outs", "balls", "strikes",
    "pitch_sequence", "vis_score", "home_score",
    "batter", "batter_hand", "res_batter", "res_batter_hand",
    "pitcher", "pitcher_hand", "res_pitcher", "res_pitcher_hand",
    "catcher", "first_base", "second_base", "third_base", "shortstop",
    "left_field", "center_field", "right_field",
    "first_runner", "second_runner", "third_runner",
    "event_text", "leadoff_flag", "pinchhit_flag", "defensive_position", "lineup_position",
    "event_type", "batter_event_flag", "ab_flag",
    "hit_value", "sh_flag", "sf_flag", "outs_on_play", "double_play_flag", "triple_play_flag",
    "rbi_on_play", "wild_pitch_flag", "passed_ball_flag",
    "fielded_by", "batted_ball_type", "bunt_flag", "foul_flag", "hit_location",
    "num_errors", "error1_player", "error1_type", "error2_player", "error2_type",
    "error3_player", "error3_type",
    "batter_dest", "runner1_dest", "runner2_dest", "runner3_dest",
    "play_on_batter", "play_on_runner1", "play_on_runner2", "play_on_runner3",
    "sb_runner1_flag", "sb_runner2_flag", "sb_runner3_flag",
    "cs_runner1_flag", "cs_runner2_flag", "cs_runner3_flag",
    "po_runner1_flag", "po_runner2_flag", "po_runner3_flag",
    "runner1_resp_pitcher", "runner2_resp_pitcher", "runner3_resp_pitcher",
    "new_game_flag", "end_game_flag",
    "pinch_runner1", "pinch_runner2", "pinch_runner3",
    "removed_runner1", "removed_runner2", "removed_runner3",
    "removed_batter", "removed_batter_position",
    "putout1_fielder", "putout2_fielder", "putout3_fielder",
    "assist1_fielder", "assist2_fielder", "assist3_fielder", "assist4_fielder",
    "assist5_fielder", "event_num",
]

# The six play fields the counters need, after season.
PROJECTED_PLAY_FIELDS = [
    "batter", "pitcher", "event_type", "batter_event_flag", "ab_flag", "rbi_on_play",
]

PLAY_FILE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PLAY_FIELDS])

# Roster file: last name, first name, id, then fields the jobs ignore.
PLAYERS_SCHEMA = T.StructType([
    T.StructField("last_name", T.StringType(), True),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("player_id", T.StringType(), True),
])

STATS_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType(), True),
        T.StructField("batter_name", T.StringType(), True),
        T.StructField("pitcher_name", T.StringType(), True),
        T.StructField("matchup", T.StringType(), True),
    ]
    + [T.StructField(c, T.LongType(), True) for c in COUNTERS]
)

STATS_COLUMNS = [f.name for f in STATS_SCHEMA.fields]

# A topic record, shaped like what a Kafka source delivers once decoded to text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# The same record as the broker delivers it; offsets start anew in each partition.
BROKER_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

RECORD_KEY = ["topic", "topic_partition", "msg_offset"]

FORM_POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), True),
        T.StructField("posted_at", T.TimestampType(), True),
        T.StructField("batter", T.StringType(), True),
        T.StructField("pitcher", T.StringType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in COUNTERS]
)

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("batter", T.StringType(), True),
    T.StructField("pitcher", T.StringType(), True),
])
