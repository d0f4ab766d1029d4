"""Groups of near-duplicate documents, by HyperMinHash sketches and exact confirmation.

1. Every text becomes a set of word shingles and a sketch of 256 registers.
   Documents with equal sets form a class with one representative, so exact
   copies cost nothing further.
2. Representatives whose registers agree in a whole band share a bucket. Each
   member is first compared with the bucket's smallest and largest id only,
   which joins most of a large group at a cost linear in its size.
3. In buckets that still hold several components, members of different
   components are compared in blocks of bounded size: first by their registers,
   then those that may be near another one by their full sets. Nothing is capped.

A pair is compared on its full shingle sets if its estimated similarity is
within four standard errors of the threshold; only confirmed links count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from plateline.llm import sketches
from plateline.llm.tables import small, stored
from plateline.llm.words import Words, mix, text_pieces
from plateline.operators.components import components

LEAST_THRESHOLD = 0.8
BLOCK = 256
GROUP_ROWS = 2_000


def near_duplicates(
    spark: SparkSession, documents: DataFrame, shingle: int = 4, threshold: float = 0.8
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents(doc_id, text)``.

    A-Z are lower-cased. Two documents are linked if the Jaccard similarity of
    their sets of ``shingle`` words is at least ``threshold``; ``component_id``
    is the smallest id reachable over links, and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and are linked with nothing;
    a text shorter than a shingle is one shingle. A row without id takes the
    group of an equal text that has one, and is kept if there is none. Rows
    that repeat an id are one document in the links, so their groups are one.
    Other columns are ignored. The sketches' bands find pairs from
    ``LEAST_THRESHOLD`` on; a lower threshold is refused, since links would be lost.
    """
    if threshold < LEAST_THRESHOLD:
        raise ValueError(f"the threshold must be at least {LEAST_THRESHOLD}")
    documents = documents.select("doc_id", "text")
    sketched = stored(spark, documents.mapInArrow(_sketch(shingle), _SKETCHED), "sketches")
    classes = stored(
        spark,
        sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("representative")),
        "classes",
    )
    keys = stored(
        spark,
        sketched.join(classes, ["set_a", "set_b"])
        .where("doc_id = representative")
        .select("doc_id", F.explode("bands").alias("bucket")),
        "buckets",
    )
    shared = stored(
        spark,
        keys.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high"),
        "shared",
    )
    members = stored(spark, keys.join(shared, "bucket"), "members")
    wanted = stored(spark, members.select("doc_id").distinct(), "wanted")
    sets = stored(spark, documents.join(small(wanted), "doc_id").mapInArrow(_sets(shingle), _SETS), "sets")

    pairs = (
        members.select(F.col("low").alias("a"), F.col("doc_id").alias("b"))
        .unionByName(members.select(F.col("doc_id").alias("a"), F.col("high").alias("b")))
        .where("a <> b")
        .distinct()
    )
    links = stored(spark, _confirmed(stored(spark, pairs, "pairs"), sets, threshold), "confirmed")
    groups = stored(spark, components(spark, links), "groups")
    more = stored(spark, _confirmed_in_blocks(spark, members, groups, sets, threshold), "confirmed")
    if not more.isEmpty():
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = stored(spark, components(spark, known.unionByName(more)), "groups")

    named = stored(
        spark,
        classes.join(groups, F.col("representative") == F.col("node"), "left").select(
            "set_a", "set_b", F.coalesce("component", "representative").alias("component_id")
        ),
        "named",
    )
    return (
        sketched.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


_SKETCHED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_SETS = "doc_id long, shingles binary, registers binary"


def _sketch(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            found = list(sketches.shingle_sets(Words(batch["text"], fold_case=True), shingle))
            counts = np.array([len(s) for s in found], np.int64)
            # Two independent sums over the set name it: equal sets have equal sums.
            set_a = np.array([s.sum(dtype=np.uint64) for s in found], np.uint64).view(np.int64)
            set_b = np.array([mix(s).sum(dtype=np.uint64) for s in found], np.uint64).view(np.int64)
            full = [sketches.registers(s) for s in found if len(s)]
            keys = sketches.band_keys(np.array(full)).view(np.int64) if full else np.zeros((0, 1), np.int64)
            ends = np.cumsum(np.where(counts > 0, sketches.BANDS, 0))
            bands = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), pa.array(set_a), pa.array(set_b), bands],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            ids, found, marks = [], [], []
            words = Words(batch["text"], fold_case=True)
            for doc_id, own in zip(batch["doc_id"].to_pylist(), sketches.shingle_sets(words, shingle), strict=True):
                if len(own):
                    ids.append(doc_id)
                    found.append(own.tobytes())
                    marks.append(sketches.registers(own).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.binary()), pa.array(marks, pa.binary())],
                ["doc_id", "shingles", "registers"],
            )

    return run


def _least_estimate(threshold: float) -> float:
    return threshold - 4 * (threshold * (1 - threshold) / sketches.REGISTERS) ** 0.5


def _similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets reach the threshold (compared in whole hundredths, exactly)."""
    if min(len(a), len(b)) < threshold * max(len(a), len(b)) * (1 - 1e-9):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= round(100 * threshold) * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the threshold."""

    def side(c: str) -> DataFrame:
        return sets.select(
            F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set"), F.col("registers").alias(f"{c}_registers")
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = _least_estimate(threshold)
        for batch in batches:
            keep = []
            for x, y, r, s in zip(*(batch[c] for c in ("a_set", "b_set", "a_registers", "b_registers")), strict=True):
                agree = np.count_nonzero(
                    np.frombuffer(r.as_buffer(), np.uint16) == np.frombuffer(s.as_buffer(), np.uint16)
                )
                keep.append(
                    bool(sketches.estimated_jaccard(agree) >= least)
                    and _similar(
                        np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), threshold
                    )
                )
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "a_set", "b_set", "a_registers", "b_registers"
    ).mapInArrow(run, "a long, b long")


def _confirmed_in_blocks(
    spark: SparkSession, members: DataFrame, groups: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Links between different components inside buckets, which the first comparisons left open.

    A bucket's members are dealt to blocks of about ``BLOCK``; every pair of
    blocks meets in one task, so that no task holds a whole large bucket.
    """
    labelled = stored(
        spark,
        members.where("members > 2")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("bucket", "members", "doc_id", F.coalesce("component", "doc_id").alias("component")),
        "labelled",
    )
    mixed = stored(
        spark,
        labelled.groupBy("bucket")
        .agg(F.min("component").alias("first"), F.max("component").alias("last"))
        .where("first < last")
        .select("bucket"),
        "mixed",
    )
    apart = stored(
        spark,
        labelled.join(mixed, "bucket").withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")).drop("members"),
        "apart",
    )
    dealt = (
        apart.join(sets.drop("shingles"), "doc_id")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .select("bucket", "doc_id", "component", "own", "i", "j", "registers")
    )
    least = _least_estimate(threshold)

    def near(table: pa.Table) -> pa.Table:
        rows = sorted({row for pair in _near_pairs(table, least) for row in pair})
        return table.take(pa.array(rows, pa.int64())).drop_columns(["registers", "task"])

    def compare(table: pa.Table) -> pa.Table:
        ids, shingles = table["doc_id"].to_pylist(), table["shingles"].to_pylist()
        found = {
            (ids[x], ids[y])
            for x, y in _near_pairs(table, least)
            if _similar(np.frombuffer(shingles[x], np.uint64), np.frombuffer(shingles[y], np.uint64), threshold)
        }
        return pa.table(
            {"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())}
        )

    # The registers tell which members may be near another one; only those need their full sets.
    count = apart.agg(F.sum("blocks")).first()[0] or 0
    likely = stored(spark, _by_block(dealt, count).applyInArrow(near, dealt.drop("registers").schema), "likely")
    return _by_block(likely.join(sets, "doc_id"), likely.count()).applyInArrow(compare, "a long, b long")


def _by_block(dealt: DataFrame, count: int) -> GroupedData:
    """``count`` dealt rows in groups of about ``GROUP_ROWS`` that hold whole pairs of blocks."""
    tasks = max(1, count // GROUP_ROWS)
    return dealt.withColumn("task", F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(tasks))).groupBy("task")


def _near_pairs(table: pa.Table, least: float) -> Iterator[tuple[int, int]]:
    """Rows of members of different components that meet in a pair of blocks and whose registers agree enough."""
    order = pc.sort_indices(table, [("bucket", "ascending"), ("i", "ascending"), ("j", "ascending")]).to_numpy()
    bucket, i, j, own, component = (table[c].to_numpy()[order] for c in ("bucket", "i", "j", "own", "component"))
    marks = np.array([np.frombuffer(m, np.uint16) for m in table["registers"].to_pylist()])[order]
    keys = sketches.band_keys(marks).view(np.int64)
    new = (bucket[1:] != bucket[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
    cuts = np.flatnonzero(np.concatenate([[True], new, [True]]))
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        for at in range(low, high - 1):
            rest = slice(at + 1, high)
            met = (component[rest] != component[at]) & ((i[low] == j[low]) | (own[rest] != own[at]))
            others = at + 1 + np.flatnonzero(met)
            equal = marks[others] == marks[at]
            passed = sketches.estimated_jaccard(equal.sum(axis=1)) >= least
            if passed.any():
                # A pair that shares several buckets is compared in the first of them alone.
                band = equal[passed][:, sketches.BAND_REGISTERS].all(axis=2).argmax(axis=1)
                for other in others[passed][keys[at, band] == bucket[low]].tolist():
                    yield int(order[at]), int(order[other])
