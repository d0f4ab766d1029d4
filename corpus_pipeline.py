"""Turn raw documents into packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, repeated
passages are cut out, documents with benchmark items go, and the rest is packed.
Each stage takes the documents that the one before it kept and writes its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.llm.contamination import contaminated
from plateline.llm.near_duplicates import near_duplicates
from plateline.llm.packing import packed_sequences
from plateline.llm.queries import TOXIC_FROM
from plateline.llm.repeated_passages import without_repeated_passages
from plateline.llm.tables import small, stored
from plateline.llm.toxicity import toxicity_scores


def set_aside(docs: DataFrame, *added: str) -> DataFrame:
    """``docs`` with its own columns of the ``added`` names renamed, so that an operator can add such columns."""
    return docs.withColumnsRenamed({name: f"own_{name}" for name in added})


def as_before(rows: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """``rows`` without the ``added`` columns, and with the columns of ``docs`` under their own names."""
    return rows.drop(*added).withColumnsRenamed({f"own_{name}": name for name in added}).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    own = set_aside(docs, "score")
    scored = toxicity_scores(own, own, labels)
    blank = F.coalesce(F.col("text"), F.lit("")) == ""
    return as_before(scored.where((F.col("score") < TOXIC_FROM) | blank), docs, "score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Documents without id stay; rows that repeat both id and text are one document.
    """
    groups = near_duplicates(spark, docs, shingle=5, threshold=0.8)
    by_id = stored(
        spark,
        groups.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")),
        "decisions",
    )
    dropped = stored(spark, by_id.where("not kept").select("doc_id"), "dropped")
    left = docs.join(small(dropped), "doc_id", "left_anti").select(docs.columns)
    if by_id.where("kept and n > 1").isEmpty():
        return left
    named = F.col("doc_id").isNotNull()
    return left.where(named).dropDuplicates(["doc_id", "text"]).unionByName(left.where(~named))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; a text may end up empty.

    Texts that lose nothing, null ones too, stay exactly as they are. A column
    ``n_chars`` follows the new text.
    """
    added = ("n_words", "n_removed", "kept_text")
    cleaned = without_repeated_passages(spark, set_aside(docs, *added))
    cut = F.col("n_removed") > 0
    left = cleaned.withColumn("text", F.when(cut, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return as_before(left, docs, *added)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without id stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = stored(spark, contaminated(spark, docs, benchmark).select("doc_id"), "leaks")
    return docs.join(small(leaks), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all document pieces in sequences of 2048 tokens; null and empty texts are one token."""
    return packed_sequences(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
