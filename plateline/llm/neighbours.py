"""Approximate nearest neighbours by learned partitions.

A bounded sample of vectors gives a neighbour graph; a balanced cut of the graph
gives the partitions, and a small classifier learns to route any vector to them.
Every vector is stored under its most probable partition, and every query visits
as many partitions as the sample needed for the wanted recall, and more where
these hold too few vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateline.llm.partitions import Router, balanced_cut, neighbour_graph
from plateline.llm.tables import stored

SAMPLE_ROWS = 8_192
CHUNK_ROWS = 20_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding array<double>)`` of rows with an id and a finite, non-zero vector of the usual length."""
    doubles = vectors.where("vec_id is not null and embedding is not null").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = doubles.where(finite & F.exists("embedding", lambda x: x != 0))
    usual = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest_neighbours(
    spark: SparkSession, vectors: DataFrame, every: int = 100, count: int = 10, parts: int = 16, recall: float = 0.96
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest found for each ``vec_id`` divisible by ``every``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. The index is fitted on at most ``SAMPLE_ROWS`` vectors and holds
    all of them; ``recall`` is the share of neighbours that the visited parts
    must hold on the sample. Vectors that are null, zero, of another length, or
    hold null or non-finite components take no part. Rows that repeat an id are
    separate candidates for others, never for themselves, and ask once.
    """
    usable = usable_vectors(vectors)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router, probes, parts = _fitted(_matrix(sample["embedding"]), parts, recall)

    routed = stored(
        spark, usable.mapInArrow(_route(router), "vec_id long, embedding array<double>, part int"), "routed"
    )
    sizes = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}
    held = np.array([sizes.get(p, 0) for p in range(parts)])
    chunks = F.array(*[F.lit(-(-sizes.get(p, 1) // CHUNK_ROWS)) for p in range(parts)])
    asked = (
        usable.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    rounds = max(1, -(-asked.count() // CHUNK_ROWS))
    # A large part, or many queries, are cut into chunks; each chunk of one meets each of the other.
    chunk = F.try_element_at(chunks, F.col("part") + 1)
    candidates = routed.withColumn("chunk", F.pmod(F.xxhash64("vec_id", "embedding"), chunk)).withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))
    )
    queries = (
        asked.mapInArrow(_route(router, probes, held, count + 1), "vec_id long, embedding array<double>, part int")
        .withColumn("round", F.pmod(F.xxhash64("vec_id"), F.lit(rounds)).cast("int"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunk - 1)))
    )
    keys = ["part", "chunk", "round"]
    found = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(_nearest(count), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _fitted(sample: np.ndarray, parts: int, recall: float) -> tuple[Router, int, int]:
    """The router, the number of parts to visit and the number of parts."""
    parts = max(1, min(parts, len(sample) // 64))
    if parts == 1:
        return Router(sample, np.zeros(len(sample), np.int64), 1, steps=1), 1, 1
    graph = neighbour_graph(sample)
    learned = len(sample) * 3 // 4  # the rest tells how well routing works for unseen vectors
    own = balanced_cut(np.where(graph < learned, graph, np.arange(len(graph))[:, None])[:learned], sample[:learned], parts)
    router = Router(sample[:learned], own, parts)
    ranked = router.ranked(sample, parts)
    visit = (ranked[learned:, :, None] == ranked[:, 0][graph[learned:]][:, None, :]).argmax(axis=1)
    probes = next(n for n in range(1, parts + 1) if (visit < n).mean() >= recall)
    return router, probes, parts


def _route(router: Router, probes: int = 1, held: np.ndarray | None = None, enough: int = 0):
    """A row for each of the ``probes`` likeliest parts, and for further ones until all hold ``enough`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ranked = router.ranked(_matrix(batch["embedding"]), probes if held is None else len(held))
                visited = np.broadcast_to(np.arange(ranked.shape[1]) < probes, ranked.shape)
                if held is not None:
                    before = np.cumsum(held[ranked], axis=1) - held[ranked]
                    visited = visited | (before < enough)
                copied = batch.take(pa.array(np.nonzero(visited)[0]))
                yield pa.RecordBatch.from_arrays(
                    [copied["vec_id"], copied["embedding"], pa.array(ranked[visited].astype(np.int32))],
                    ["vec_id", "embedding", "part"],
                )

    return run


def _nearest(count: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        asked, near, scores = [], [], []
        if queries.num_rows and candidates.num_rows:
            ids, x = candidates["vec_id"].to_numpy(), _matrix(candidates["embedding"])
            squares = (x**2).sum(axis=1)
            query_ids, q = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])
            for at in range(0, len(q), 64):
                block = q[at : at + 64]
                norms = (block**2).sum(axis=1)
                rough = norms[:, None] + squares - 2 * block @ x.T
                rough[query_ids[at : at + 64, None] == ids] = np.inf
                edge = np.partition(rough, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
                # Rounding of the quick formula is far below this margin; the exact distance decides.
                margin = 1e-9 * (norms + squares.max())
                for k, query in enumerate(query_ids[at : at + 64].tolist()):
                    rows = np.flatnonzero((rough[k] <= edge[k] + margin[k]) & (rough[k] < np.inf))
                    exact = np.sqrt(((x[rows] - block[k]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[rows], exact))[:count]
                    asked += [query] * len(best)
                    near += ids[rows[best]].tolist()
                    scores += exact[best].tolist()
        return pa.table(
            {"query_id": pa.array(asked, pa.int64()), "vec_id": pa.array(near, pa.int64()), "score": pa.array(scores, pa.float64())}
        )

    return run
