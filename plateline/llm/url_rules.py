"""Allow and block rules for urls by host and path, matched through hashed expressions.

A url is expanded into the expressions that any rule could have: its host and
parent domains, each with the path's leading parts. They meet the rules in an
equi-join on a short hash prefix, and the full digest confirms a match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in r._asdict().items())) for r in rules]
    named = spark.range(1).select(F.inline(F.array(*rows)))
    return named.select(
        F.left(_digest(F.col("host"), F.col("path")), F.lit(PREFIX_DIGITS)).alias("prefix"),
        F.struct(
            # The greatest match wins: the longest rule, then the longest host, then block before allow.
            F.length(F.concat("host", "path")).alias("size"),
            F.length("host").alias("host_size"),
            F.col("verdict"),
            F.concat("host", "path").alias("rule"),
            _digest(F.col("host"), F.col("path")).alias("digest"),
        ).alias("match"),
    )


def judged_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    The host stands after the first ``://``, with A-Z lower-cased; the path
    follows it up to ``?`` or ``#``. A null url, or one without ``://``, has an
    empty host and path. Where no rule fits, ``rule`` is null and ``verdict`` is
    ``default``. Repeated rows are judged each; other columns are ignored. The
    rules are part of the query, so they are few and are sent to every task.
    """
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(
        "page_id",
        F.monotonically_increasing_id().alias("row"),
        F.translate(F.coalesce(F.regexp_extract("url", address, 1), F.lit("")), upper, lower).alias("host"),
        F.coalesce(F.regexp_extract("url", address, 2), F.lit("")).alias("path"),
    )
    if not rules:
        return split.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    digests = [
        _digest(F.substring_index("host", ".", -labels), F.left("path", F.lit(length)))
        for labels in sorted({r.host.count(".") + 1 for r in rules})
        for length in sorted({len(r.path) for r in rules})
    ]
    expanded = split.withColumn("digest", F.explode(F.array_distinct(F.array(*digests)))).withColumn(
        "prefix", F.left("digest", F.lit(PREFIX_DIGITS))
    )
    matched = expanded.join(F.broadcast(_rule_table(spark, rules)), "prefix", "left")
    confirmed = F.when(F.col("match.digest") == F.col("digest"), F.col("match"))
    return (
        matched.groupBy("row", "page_id", "host", "path")
        .agg(F.max(confirmed).alias("match"))
        .select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict"))
    )
