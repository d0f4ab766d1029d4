"""The jobs of this package over the tables of a folder: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.llm.archives import read_archives, write_archives
from plateline.llm.clusters import clustered
from plateline.llm.contamination import contaminated
from plateline.llm.fill_in_middle import fill_in_middle, restored_text
from plateline.llm.labelled import held_out
from plateline.llm.near_duplicates import near_duplicates
from plateline.llm.neighbours import nearest_neighbours
from plateline.llm.packing import packed_sequences
from plateline.llm.quality import quality_scores
from plateline.llm.repeated_passages import without_repeated_passages
from plateline.llm.secrets import SECRET_RULES, secret_spans
from plateline.llm.token_counts import characters_within, prefix_tokens, total_tokens
from plateline.llm.toxicity import toxicity_scores
from plateline.llm.url_rules import Rule, judged_urls
from plateline.workspace import run_folder

TOKEN_LIMIT = 1024
GOOD_FROM = 0.3
TOXIC_FROM = 0.5
URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

PAGE_VERDICTS_SQL = """
with parts as (
    select page_id,
        translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') as path
    from pages
)
select page_id, host, path, rule, case when rule in ('net/', 'example.com/de/') then 'block' else 'allow' end as verdict
from (
    select *, case
        when (host = 'example.net' or host like '%.example.net') and path like '/en/%' then 'example.net/en/'
        when (host = 'example.com' or host like '%.example.com') and path like '/de/%' then 'example.com/de/'
        when (host = 'org' or host like '%.org') and path like '/fr/%' then 'org/fr/'
        when (host = 'net' or host like '%.net') and path like '/%' then 'net/'
    end as rule
    from parts
)
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group every document with its near copies and keep the first of each group."""
    return near_duplicates(spark, _table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 20-word passages that stand earlier in the corpus; return counts and a digest of what is left."""
    cleaned = without_repeated_passages(spark, _table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(spark, _table(spark, tables_dir, "documents"), vocabulary)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and say what part of it fits a context of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tabled = prefix_tokens(_table(spark, tables_dir, "documents"), vocabulary)
    return tabled.select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        characters_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and list the records read back."""
    path = run_folder(spark, "archives")
    write_archives(spark, _table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's url by the crawl's allow and block rules."""
    return judged_urls(spark, _table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(spark, _table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold benchmark items."""
    return contaminated(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    scored = quality_scores(documents, documents, _table(spark, tables_dir, "labels"), metadata=("n_chars",))
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learned from the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity_scores(documents, documents, _table(spark, tables_dir, "labels"))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, access keys and long hexadecimal keys in every document."""
    found = secret_spans(spark, _table(spark, tables_dir, "documents"), SECRET_RULES)

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(rule.kind) for rule in SECRET_RULES]
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    listed = found.select("doc_id", *counts, spans.alias("spans"))
    return listed.withColumn("base_sha256", F.sha2("spans", 256))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training; digests show that nothing was lost."""
    made = fill_in_middle(_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort all embeddings into 16 clusters."""
    found = clustered(spark, _table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
