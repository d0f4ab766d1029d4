from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from plateline.llm.clusters import clustered
from plateline.llm.queries import embedding_clusters


def by_hand(rows, count, rounds, length, scale=64):
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [
            [sum(column) // len(own) for column in zip(*own, strict=True)] if own else c
            for own, c in zip(members, centroids, strict=True)
        ]
    found = [(i, *nearest(v)) for i, v in kept]
    total = Counter()
    for _, distance, k in found:
        total[k] += distance
    return Counter((i, k, d, total[k], total.total(), tuple(centroids[k])) for i, d, k in found)


@pytest.mark.parametrize("count", [1, 5, 60])
def test_clusters_equal_a_plain_search(spark, count):
    made = random.Random(4)
    # A coarse grid, so that many vectors lie halfway between centroids.
    rows = [(k, [made.randrange(-3, 3) / 4 for _ in range(3)]) for k in range(300)]
    rows += [(7, [0.25, 0.25, 0.25]), (7, [0.25, 0.25, 0.25]), (None, [-0.01, 0.5, 0.5]), (400, [9000.0, -9000.0, 1.0])]
    bad = [(401, None), (402, [1.0]), (403, [float("nan"), 1.0, 1.0]), (404, [None, 1.0, 1.0]), (405, [float("-inf"), 1.0, 1.0]), (406, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(5)
    found = clustered(spark, table, count=count, length=3).collect()
    got = Counter((*r[:5], tuple(r["centroid"])) for r in found)
    assert got == by_hand(rows + bad, count, 3, 3)
    assert clustered(spark, table.where("vec_id > 400"), length=3).count() == 0


def test_more_clusters_than_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    rows = clustered(spark, table, length=2).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in rows] == [(0, 0, 0)] * 2


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clusters_of_the_tables(spark, data_root, tables):
    rows = spark.read.parquet(str(data_root / tables / "embeddings.parquet")).select("vec_id", "embedding").collect()
    want = Counter(
        (*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in by_hand(rows, 16, 3, 64).elements()
    )
    assert Counter(tuple(r) for r in embedding_clusters(spark, str(data_root / tables)).collect()) == want
