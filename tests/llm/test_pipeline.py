"""Each stage of the pipeline on odd rows, and columns named like those that operators add. Texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from made_up_texts import prose

CLASHING = "doc_id long, text string, score double, n_words int, n_removed string, kept_text string, kept boolean, items string"


def with_columns(spark, rows):
    return spark.createDataFrame([(i, t, 0.5, 3, "own", "own", False, "own") for i, t in rows], CLASHING)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, labels by which texts with ``vile`` are toxic, and one benchmark item."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [(k, f"{prose(k, 30)} {'vile slurs' if k % 3 == 0 else ''} {prose(k + 900, 30)}") for k in range(300)]
    labels = [(k, 1, int(k % 3 == 0)) for k in range(300)]
    with_columns(spark, rows).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, prose(5000, 30))], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


PASSAGE = prose(7000, 40)
COPY = prose(7100, 60)
ODD = [(1000, None), (1001, ""), (1002, " \n"), (None, prose(7200, 30)), (1003, "two words")]
CASES = {
    "near duplicates": ([(1, COPY), (2, COPY), (3, f"{COPY} more")], [(1, COPY)]),
    "repeated passages": (
        [(1, f"{PASSAGE} first"), (2, f"second\n{PASSAGE}  end")],
        [(1, f"{PASSAGE} first"), (2, "second end")],
    ),
    "benchmark decontamination": ([(1, f"so {prose(5000, 30)} then"), (2, COPY)], [(2, COPY)]),
}


@pytest.mark.parametrize("name", CASES)
def test_stage_keeps_odd_rows_and_all_columns(spark, tables, name):
    rows, want = CASES[name]
    docs = with_columns(spark, rows + ODD)
    left = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert left.schema.names == docs.schema.names
    assert sorted(map(tuple, left.collect()), key=str) == sorted(map(tuple, with_columns(spark, want + ODD).collect()), key=str)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), tables).count() == 0


def test_toxic_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").union(with_columns(spark, ODD))
    left = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert left.schema.names == docs.schema.names
    rows = left.collect()
    assert {r["score"] for r in rows} == {0.5}
    assert sorted(str(r["doc_id"]) for r in rows) == sorted([str(k) for k in range(300) if k % 3] + [str(i) for i, _ in ODD])
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), tables).count() == 0


def test_counted_characters_follow_the_text(spark, tables):
    docs = spark.createDataFrame([(1, PASSAGE, 5), (2, f"a {PASSAGE} b", 5)], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, tables)
    assert sorted(map(tuple, left.collect())) == [(1, PASSAGE, 5), (2, "a b", 3)]


def test_all_stages_together(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == {k for k in range(300) if k % 3}
