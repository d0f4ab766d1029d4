"""The pre-aggregated season build equals joining every plate appearance, on random inputs.

Ids, names and plays are generated for the test.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from plateline.operators import batch
from plateline.schema import PLAY_FIELDS

IDS = ["a1", "b2", "c3", "d4", "A1", "a1 ", ""]
NAMES = ["Ada", "Bo", "Cy", "", " Di", None]
FLAGS = ["T", "F", "t", "TT", " T", "", None]
CODES = ["2", "3", "03", "14", "15", "16", "20", "21", "22", "23", "20 ", "99", None]

roster_line = st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES), st.sampled_from(IDS))
play = st.tuples(
    st.sampled_from([2013, 2014, 2015]),
    st.sampled_from(IDS + [None]),
    st.sampled_from(IDS + [None]),
    st.sampled_from(CODES),
    st.sampled_from(FLAGS),
    st.sampled_from(FLAGS),
)


def to_plays(spark, rows):
    schema = ", ".join(f"{f} string" for f in PLAY_FIELDS) + ", season int"
    out = []
    for season, b, p, code, flag, ab in rows:
        fields = [None] * len(PLAY_FIELDS)
        for name, value in (("batter", b), ("pitcher", p), ("event_type", code),
                            ("batter_event_flag", flag), ("ab_flag", ab)):
            fields[PLAY_FIELDS.index(name)] = value
        out.append(fields + [season])
    return spark.createDataFrame(out, schema)


@settings(max_examples=10, deadline=None)
@given(st.lists(roster_line, min_size=1, max_size=12), st.lists(play, min_size=1, max_size=80))
def test_pre_aggregated_build_equals_row_level_joins(spark, roster, plays_rows):
    players = spark.createDataFrame(roster, "last_name string, first_name string, player_id string")
    plays = to_plays(spark, plays_rows)
    pas = batch.plate_appearances(batch.project_plays(plays))
    named = batch.with_pitcher_name(batch.with_batter_name(pas, players), players)
    classified = named.select(
        "season", "batter_name", "pitcher_name",
        *[v.alias(k) for k, v in batch.outcome_indicators().items()],
    )
    row_level = sorted(map(tuple, batch.sum_named_outcomes(classified).collect()))
    built = sorted(map(tuple, batch.season_counters(plays, players).collect()))
    assert built == row_level
