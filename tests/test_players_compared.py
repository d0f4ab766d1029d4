"""Changes of form and groups of opponents, on small invented cases."""

from __future__ import annotations

import random
from plateline.operators.groups import rating_groups
from plateline.schema import COUNTERS, STATS_SCHEMA


def groups_by_union(pairs):
    leader = {}

    def find(player):
        leader.setdefault(player, player)
        while leader[player] != player:
            player = leader[player]
        return player

    for batter, pitcher in pairs:
        low, high = sorted([find(("batter", batter)), find(("pitcher", pitcher))])
        leader[high] = low
    members = {}
    for player in leader:
        members.setdefault(find(player), []).append(player)
    return {(*player, first[1], len(group)) for first, group in members.items() for player in group}


def test_groups_equal_those_of_a_plain_union(spark):
    rng = random.Random(3)
    pairs = [(f"n {rng.randrange(60)}", f"n {rng.randrange(60)}") for _ in range(45)]
    pairs += [(f"chain {i}", f"chain {i + step}") for i in range(30) for step in (0, 1)]  # linked end to end
    counters = {"ab": 4, "h1b": 1}

    def stats(met, **changed):
        counts = [{**counters, **changed}.get(c) for c in COUNTERS]
        return [(2014, batter, pitcher, f"{batter}{pitcher}", *counts) for batter, pitcher in met]

    rows = stats(pairs) + stats([("chain 0", "n 1"), ("lonely", "n 2")], ab=0, h1b=0) + stats([("odd", "n 3")], h1b=5) + stats([(None, "n 4")])
    table = spark.createDataFrame(rows, STATS_SCHEMA)
    want = groups_by_union(pairs)
    for case in (table, table.union(table)):
        assert {tuple(r) for r in rating_groups(spark, case).collect()} == want
    assert rating_groups(spark, table.limit(0)).count() == 0
