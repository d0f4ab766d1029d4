from __future__ import annotations

import hashlib
import random
import re

import pytest

from plateline.llm.near_duplicates import near_duplicates
from plateline.llm.repeated_passages import without_repeated_passages
from plateline.llm.tables import small, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size=4):
    words = WORD.findall((text or "").translate(FOLD))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def brute_groups(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in sets}


def test_groups_equal_all_pairs(spark, documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.where("doc_id is not null").collect()]
    found = near_duplicates(spark, documents).collect()
    assert len(found) == documents.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == brute_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found if r["doc_id"] is not None)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_groups_of_the_tables_equal_all_pairs(spark, data_root, tables):
    documents = spark.read.parquet(str(data_root / tables / "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in documents.where("doc_id is not null").limit(300).collect()]
    small = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(spark, small).collect()}
    assert found == brute_groups(rows)


def brute_passages(rows, size=20):
    seen, found = set(), []
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            gone |= set(range(k, k + size)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        found.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return set(found)


def test_passages_equal_a_plain_scan(spark, documents):
    cleaned = without_repeated_passages(spark, documents)
    assert cleaned.columns == [*documents.columns, "n_words", "n_removed", "kept_text"]
    rows = cleaned.collect()
    assert len(rows) == documents.count()
    found = {
        (r["doc_id"], r["n_words"], r["n_removed"], hashlib.sha256(r["kept_text"].encode()).hexdigest()) for r in rows
    }
    assert found == brute_passages([(r["doc_id"], r["text"]) for r in documents.collect()])


def test_passages_without_a_broadcast(spark, documents, monkeypatch):
    want = sorted(map(str, without_repeated_passages(spark, documents).collect()))
    monkeypatch.setattr("plateline.llm.repeated_passages.small", lambda side: side.hint("merge"))
    assert sorted(map(str, without_repeated_passages(spark, documents).collect())) == want


def test_nested_values_count_before_a_broadcast(spark):
    kind = "id long, spans array<struct<mark: int, data: binary>>, names map<string, array<string>>"
    rows = [(1, [(1, b"x" * 5000), (2, None)], {"a": ["y" * 2000, None], "b": None}), (2, None, None)]
    table = spark.createDataFrame(rows, kind)

    def broadcast(side):
        return "broadcast" in side._jdf.queryExecution().logical().toString().lower()

    assert broadcast(small(table, 8_000)) and not broadcast(small(table, 7_000))


def test_empty_tables(spark, no_documents):
    assert near_duplicates(spark, no_documents).count() == 0
    assert without_repeated_passages(spark, no_documents).count() == 0


def test_thresholds_that_the_sketches_cannot_serve_are_refused(spark, documents):
    with pytest.raises(ValueError, match="at least 0.8"):
        near_duplicates(spark, documents, threshold=0.5)


def test_full_sets_are_sent_only_for_members_that_may_be_near_another(spark, monkeypatch):
    rng = random.Random(3)
    shared = [f"common{k}" for k in range(300)]
    # Made up: all texts share half of their words, so they meet in buckets; three are near the first one.
    rows = [(k, " ".join(shared + [f"own{k}x{n}" for n in range(150)])) for k in range(200)]
    for k in (500, 501, 502):
        words = rows[0][1].split()
        words[rng.randrange(300, 450)] = f"other{k}"
        rows.append((k, " ".join(words)))
    sizes = {}

    def counted(spark, rows, label):
        table = stored(spark, rows, label)
        sizes[label] = table.count()
        return table

    monkeypatch.setattr("plateline.llm.near_duplicates.stored", counted)
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows)
    assert sizes["apart"] > 100 and sizes["likely"] < sizes["apart"] / 10
