from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_up_texts import prose
from plateline.llm.contamination import contaminated
from plateline.llm.labelled import held_out
from plateline.llm.neighbours import nearest_neighbours
from plateline.llm.quality import FactorisationMachine, quality_scores
from plateline.llm.toxicity import FtrlProximal, toxicity_scores


@pytest.mark.parametrize(
    ("scores", "label", "least"), [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.92)]
)
def test_held_out_accuracy(spark, data_root, scores, label, least):
    documents = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    seen = scores(documents.join(labels, "doc_id").where(held_out()), documents, labels)
    limit = 0.3 if label == "quality" else 0.5
    right = seen.agg(F.avg(((F.col("score") >= limit).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


@pytest.mark.parametrize("scores", [quality_scores, toxicity_scores])
def test_odd_rows_are_scored(spark, documents, no_documents, scores):
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(40)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    rows = scores(documents, documents, labels).collect()
    assert len(rows) == documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert scores(no_documents, documents, labels).count() == 0
    assert all(abs(r["score"] - 0.5) < 0.1 for r in scores(documents, documents, labels.limit(0)).collect())


def test_pair_terms_equal_the_double_sum():
    machine = FactorisationMachine((1 << 16) + 50)
    machine.table = np.random.default_rng(1).normal(size=machine.table.shape)
    ids = np.array([3, 900, (1 << 16) + 4, (1 << 16) + 30], np.uint32)
    values = np.array([0.5, 0.5, 1, 1])
    weights, vectors = machine.table[ids, 0], machine.table[ids, 1:]
    total = (weights * values).sum()
    total += sum(values[a] * values[b] * vectors[a] @ vectors[b] for a in range(4) for b in range(a))
    assert machine.scores(np.array([0, 4]), ids)[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_learner_equals_a_loop_over_coordinates():
    made, size = np.random.default_rng(2), 30
    rows = [(np.unique(made.integers(0, size, 6)), int(made.random() < 0.4)) for _ in range(200)]
    learner = FtrlProximal(size, rate=0.3, smooth=0.7, l1=0.4, l2=0.2, weight_of_one=3.0)
    z, n = [0.0] * (size + 1), [0.0] * (size + 1)

    def weight(i):
        l1 = 0.0 if i == size else 0.4
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.2)

    for ids, label in rows:
        learner.learn(ids, label)
        held = [*ids.tolist(), size]
        weights = [weight(i) for i in held]
        slope = (1 / (1 + math.exp(-sum(weights))) - label) * (3.0 if label else 1.0)
        for i, w in zip(held, weights, strict=True):
            z[i] += slope - (math.sqrt(n[i] + slope**2) - math.sqrt(n[i])) / 0.3 * w
            n[i] += slope**2
    ids, values, constant = learner.model()
    kept = {i: weight(i) for i in range(size) if weight(i)}
    assert 0 < len(kept) < size and dict(zip(ids.tolist(), values, strict=True)) == pytest.approx(kept)
    assert constant == pytest.approx(weight(size))


def test_tiny_parts_still_give_every_query_its_neighbours(spark, monkeypatch):
    made = np.random.default_rng(6)
    rows = [(k, made.normal(size=4).tolist()) for k in range(1, 1001)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    class Uneven:
        """Sends nearly all vectors to part 0, but queries to the small parts first."""

        def ranked(self, vectors, count):
            if count == 1:
                return np.where(vectors[:, :1] > 2.0, 1 + (vectors[:, 1:2] > 0), 0)
            return np.tile(np.array([2, 1, 0]), (len(vectors), 1))[:, :count]

    monkeypatch.setattr("plateline.llm.neighbours._fitted", lambda *_: (Uneven(), 1, 3))
    found = nearest_neighbours(spark, table, count=40).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {100 * k: 40 for k in range(1, 11)}


def test_neighbours_reach_the_recall_of_brute_force(spark, data_root):
    table = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    rows = table.collect()
    vectors, ids = np.array([r["embedding"] for r in rows], float), np.array([r["vec_id"] for r in rows])
    found = {}
    for r in nearest_neighbours(spark, table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in ids[ids % 100 == 0].tolist():
        far = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        far[ids == query] = np.inf
        near = ids[np.lexsort((ids, far))[:10]].tolist()
        assert len(found[query]) == 10
        assert all(s == pytest.approx(far[ids == v][0], abs=1e-12) for v, s in found[query])
        hits += len({v for v, _ in found[query]} & set(near))
    assert hits >= 0.9 * 10 * (ids % 100 == 0).sum()


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(k, [float(k % 5 + 1), float(k), 1.0]) for k in range(0, 400, 50)] + [(7, [1.0, 0.0, 1.0]), (8, [1.0, 0.0, 1.0])]
    bad = [(200, None), (300, [nan, 1.0, 1.0]), (1, [0.0, 0.0, 0.0]), (2, [None, 1.0, 1.0]), (3, [inf, 1.0, 1.0]), (4, [1.0]), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v) for i, v in good if i not in (200, 300)] + bad, "vec_id long, embedding array<float>")
    rows = nearest_neighbours(spark, table).orderBy("query_id", "rank").collect()
    assert {r["query_id"] for r in rows} == {0, 100}
    assert [(r["rank"], r["vec_id"], r["score"]) for r in rows[:2]] == [(1, 7, 0.0), (2, 8, 0.0)]
    assert len(rows) == 2 * 7
    assert nearest_neighbours(spark, table.limit(0)).count() == 0


def test_leaks_are_found_with_other_numbers_and_names(spark, documents):
    # Made-up questions, one of them with other names and numbers in a document.
    items = [(1, "A train with 12 wagons leaves and Anna counts 30 km before Anna stops at the 12 wagons again"), (2, prose(900, 25))]
    other = "a train with 17 wagons leaves and Maria counts 45 km before Maria stops at the 17 wagons again"
    mixed = "a train with 17 wagons leaves and Maria counts 45 km before Peter stops at the 99 wagons again"
    rows = [(1, f"{prose(1, 40)} {other} {prose(2, 40)}"), (2, f"{prose(3, 30)} {items[1][1]} {prose(4, 30)}"), (3, mixed)]
    rows += [(4, prose(5, 500)), (5, None), (6, ""), (None, other)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (3, "too short"), (4, None)], "item_id long, text string")
    found = {r["doc_id"]: r["items"] for r in contaminated(spark, table, benchmark).collect()}
    assert found == {1: "1", 2: "2"}
    assert contaminated(spark, table.limit(0), benchmark).count() == 0
    assert contaminated(spark, table, benchmark.limit(0)).count() == 0


def test_other_variants_in_a_document_do_not_hide_an_item(spark):
    # Made-up questions of one template, and one that repeats its own words with other numbers.
    def question(wagons, name, km):
        return f"a train with {wagons} wagons leaves and {name} counts {km} km before {name} stops at the {wagons} wagons again"

    basket = "put all of the 3 red apples in, then put all of the 5 red apples in, then put all of the 8 red apples in"
    items = [(1, question(12, "Anna", 30)), (2, question(14, "Otto", 35)), (3, basket)]
    sheet = [question(12, "Anna", 30), question(14, "Otto", 35), question(77, "Maria", 91)]
    rows = [(1, f"{prose(1, 40)} {' '.join(sheet)} {prose(2, 40)}"), (2, f" {prose(3, 60)} ".join(sheet)), (3, f"{prose(4, 30)} {basket} {prose(5, 30)}")]
    rows += [(4, f"{sheet[0][:60]} {prose(6, 5)} {sheet[1]}"), (4, prose(7, 80))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["items"], r["covered"]) for r in contaminated(spark, table, benchmark).collect()}
    assert found == {1: ("1,2", 1.0), 2: ("1,2", 1.0), 3: ("3", 1.0), 4: ("1,2", 1.0)}


def test_copies_of_short_items_and_of_items_full_of_values_are_found(spark):
    # Made-up questions; the documents after the first five hold them only in part or with other values.
    items = ["Compute 12 + 7 * 3 - 4 / 2 + 9 - 8", "Ben has 3, Anna has 4, Tom has 5, Eva has 6. Total?", "What is the capital of Mongolia?", "Add 5 + 3", "Entropy?"]
    others = ["What is the capital of Peru?", "Add 5 - 3", "Compute 12 + 7", "Ben has 3, Anna has 4", "the capital of Mongolia", ""]
    texts = [f"{prose(k, 30)} so {text} {prose(k + 50, 30)}" for k, text in enumerate(items + others)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r["doc_id"]: (r["items"], r["covered"]) for r in contaminated(spark, table, benchmark).collect()}
    assert found == {k: (str(k), 1.0) for k in range(5)}


def test_phrases_far_apart_are_no_item(spark):
    item = prose(900, 60).split()
    phrases = [" ".join(item[k : k + 5]) for k in (0, 20, 40)]
    table = spark.createDataFrame([(1, f" {prose(3, 400)} ".join(phrases)), (2, " ".join(item[:20]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [r["doc_id"] for r in contaminated(spark, table, benchmark).collect()] == [2]


def test_clean_documents_are_left_alone(spark, data_root):
    tables = data_root / "sf0.01"
    documents = spark.read.parquet(str(tables / "documents.parquet"))
    benchmark = spark.read.parquet(str(tables / "benchmark.parquet"))
    texts = {r["item_id"]: r["text"] for r in benchmark.collect()}

    def plain(text):
        return " ".join(re.findall(r"[^\W\d_]+", (text or "").lower()))

    passages = [plain(t) for t in texts.values()]
    holding = {r["doc_id"] for r in documents.collect() if any(p in plain(r["text"]) for p in passages)}
    assert {r["doc_id"] for r in contaminated(spark, documents, benchmark).collect()} == holding
