"""Connected components, against a plain union."""

from __future__ import annotations

import random

from plateline.operators.components import components


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {(r["node"], r["component"]) for r in components(spark, links).collect()}
    assert found == {(k, 0) for k in range(41)} | {(100, 100), (101, 100)}


def test_components_equal_union_find_on_random_links(spark):
    made = random.Random(5)
    links = [(made.randrange(300), made.randrange(300)) for _ in range(220)] + [(500, k) for k in range(400, 440)]
    root = {n: n for pair in links for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = components(spark, spark.createDataFrame(links + links[:9], "a long, b long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert sorted((r["node"], r["component"]) for r in found) == sorted((n, find(n)) for n in linked)


def test_no_links_make_no_components(spark):
    assert components(spark, spark.createDataFrame([(3, 3)], "a long, b long")).isEmpty()
