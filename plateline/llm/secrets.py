"""Scan for passwords, keys and tokens that found their way into texts.

An inverted index lists, for each trigram that some rule's expression needs, the
documents that hold it. Intersecting these lists leaves few candidates, and only
on those does the expression itself run. A rule that needs no trigram runs on
every text. All of it is built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.llm.tables import small, stored
from plateline.llm.trigrams import required_trigrams

SUMS_AT_ONCE = 1000
SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this ``kind``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


SECRET_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
]


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id)`` for each of ``trigrams`` in each text, in either case; rows without an id are left out."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), t) for t in trigrams]))
    return documents.where("doc_id is not null").select(F.explode(held).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, conditions: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id`` and, per rule as ``may_<kind>``, whether the document is in all lists of one of the rule's alternatives."""

    def met(alternatives: list[frozenset[str]]) -> Column:
        every = [reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(a)]) for a in alternatives]
        return reduce(Column.__or__, every)

    lists = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))  # at most every asked trigram
    found = lists.select("doc_id", *[met(a).alias(f"may_{kind}") for kind, a in conditions.items()])
    return found.where(reduce(Column.__or__, [F.col(f"may_{kind}") for kind in conditions]))


def secret_spans(spark: SparkSession, documents: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``documents(doc_id, text)``.

    ``secrets`` holds ``(start, end, kind)`` of every match, by start, then in the
    order of ``rules``; places count characters from 0, and ``end`` is the first one
    after the match. Matches of one rule don't overlap: the leftmost counts, also
    where it is then dropped for being short. Null and empty texts have none. Rows
    that repeat an id are each judged by their own text; every rule runs on rows without an id.
    """
    conditions = {r.kind: a for r in rules if (a := required_trigrams(r.pattern))}
    texts = documents.select("doc_id", "text")
    if conditions:
        asked = sorted(set().union(*(t for alternatives in conditions.values() for t in alternatives)))
        postings = stored(spark, trigram_postings(texts, asked), "trigram-postings")
        chosen = stored(spark, candidates(postings, conditions), "secret-candidates")
        texts = texts.join(small(chosen), "doc_id", "left")
    # Step by step, so that no array is worked out again for each of its uses.
    for step in (_matches, _lengths, _ends):
        texts = texts.select("doc_id", *[step(r, r.kind in conditions).alias(f"of_{r.kind}") for r in rules])
    spans = [F.coalesce(_spans(r, place), F.array()) for place, r in enumerate(rules)]
    in_order = F.array_sort(F.concat(*spans))
    return texts.select("doc_id", F.transform(in_order, lambda s: F.struct(s.start, s.end, s.kind)).cast(SPANS).alias("secrets"))


def _matches(rule: SecretRule, indexed: bool) -> Column:
    """The rule's matches, their groups and the gaps around them; null if there are none."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    candidate = F.coalesce(F.col(f"may_{rule.kind}"), F.col("doc_id").isNull()) if indexed else F.lit(True)
    return F.when(
        candidate & F.rlike(text, pattern),
        F.struct(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
            F.split(text, rule.pattern, -1).alias("gaps"),
        ),
    )


def _lengths(rule: SecretRule, _: bool) -> Column:
    """Lengths of the matches, of their groups, and from the end of each match to that of the next."""
    found = F.col(f"of_{rule.kind}")
    return F.when(
        found.isNotNull(),
        F.struct(
            F.transform(found.whole, F.length).alias("whole"),
            F.transform(found.secret, F.length).alias("secret"),
            F.transform(
                found.whole, lambda m, k: (F.length(m) + F.length(F.get(found.gaps, k))).cast("long")
            ).alias("steps"),
        ),
    )


def _ends(rule: SecretRule, _: bool) -> Column:
    found = F.col(f"of_{rule.kind}")
    return F.when(
        found.isNotNull(),
        F.arrays_zip(running_sums(found.steps).alias("end"), found.whole.alias("length"), found.secret.alias("secret")),
    )


def _spans(rule: SecretRule, place: int) -> Column:
    long_enough = F.filter(f"of_{rule.kind}", lambda m: m.secret >= rule.least)
    return F.transform(
        long_enough,
        lambda m: F.struct(
            (m.end - m.length).alias("start"), F.lit(place).alias("place"), m.end.alias("end"), F.lit(rule.kind).alias("kind")
        ),
    )


def running_sums(values: Column) -> Column:
    """The sums of the first 1, 2, ... elements of a non-empty ``array<bigint>``.

    Adding to an array copies it, so sums are gathered in blocks and long arrays take no quadratic time.
    """

    def last(x: Column) -> Column:
        return F.element_at(x, -1)

    def block(done: Column, first: Column) -> Column:
        some = F.slice(values, first, F.lit(SUMS_AT_ONCE))
        sums = F.aggregate(some, F.array(last(last(done))), lambda s, v: F.array_append(s, last(s) + v))
        return F.array_append(done, F.slice(sums, 2, SUMS_AT_ONCE))

    firsts = F.sequence(F.lit(1), F.size(values), F.lit(SUMS_AT_ONCE))
    blocks = F.aggregate(firsts, F.array(F.array(F.lit(0).cast("long"))), block)
    return F.flatten(F.slice(blocks, 2, 1 << 30))
