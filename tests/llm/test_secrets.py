from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from plateline.llm.queries import document_secrets
from plateline.llm.secrets import SECRET_RULES, SecretRule, secret_spans
from plateline.llm.trigrams import required_trigrams

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_scan(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return tuple((start, end, kind) for start, _, end, kind in sorted(found))


def scanned(spark, documents, rules=SECRET_RULES):
    return Counter((r["doc_id"], tuple(map(tuple, r["secrets"]))) for r in secret_spans(spark, documents, rules).collect())


def test_spans_equal_a_plain_scan(spark, documents, no_documents):
    # All credentials are made up for the test.
    texts = [
        "token:token:abcdefg", "é\U0001f600 PassWord = 'abcdef1' AKIA" + "X7" * 9 + " x", "apikey=abc api_KEY=abcdefgh",
        "AKIA" * 8 + "a" * 30, "token=abcdef " * 2500, "the secret of a word", "toſken toKen=abcdef", "pass word: abcdefgh", None, "",
    ]
    odd = spark.createDataFrame(
        [(1000 + k, t) for k, t in enumerate(texts)] + [(None, texts[1]), (1001, "secret=123456"), (1001, "secret=123456")],
        "doc_id long, text string",
    )
    table = documents.select("doc_id", "text").union(odd)
    assert scanned(spark, table) == Counter((r["doc_id"], plain_scan(r["text"])) for r in table.collect())
    assert not scanned(spark, no_documents)


def test_spans_of_the_table_equal_a_plain_scan(spark, data_root):
    table = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    want = Counter((r["doc_id"], plain_scan(r["text"])) for r in table.collect())
    assert scanned(spark, table) == want
    assert sum(map(len, (spans for _, spans in want))) > 10


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_listed_secrets_of_the_tables(spark, data_root, tables):
    rows = spark.read.parquet(str(data_root / tables / "documents.parquet")).select("doc_id", "text").collect()
    want = []
    for doc_id, text in rows:
        spans = plain_scan(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(kind == k for _, _, kind in spans) for k in ("assign", "access", "hex")]
        want.append((doc_id, *counts, listed, hashlib.sha256(listed.encode()).hexdigest()))
    found = document_secrets(spark, str(data_root / tables))
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"]
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_rules_alone_and_together_agree(spark, documents):
    rules = [SecretRule("text", "thin(ed|ly)"), SecretRule("doc_id", r"\p{Lu}[a-z]+ly")]
    both = secret_spans(spark, documents, rules).collect()
    assert any(r["secrets"] for r in both)
    for rule in rules:
        alone = scanned(spark, documents, [rule])
        assert alone == Counter((r["doc_id"], tuple(tuple(s) for s in r["secrets"] if s["kind"] == rule.kind)) for r in both)


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z]+", [{"aki", "kia"}]),
        ("(abc|de)fg", [{"abc", "bcf", "cfg"}, {"def", "efg"}]),
        ("(ab)+cde", [{"cde"}]),
        ("x(abc)?yz", [{"xyz"}, {"xab", "abc", "bcy", "cyz"}]),
        ("ab.?cde", [{"cde"}]),
        ("abcd|abc", [{"abc"}]),
        ("[0-9a-f]{24,}", None),
        ("abc|d", None),
        (r"\p{L}abc", None),
    ],
)
def test_trigrams_that_an_expression_needs(pattern, alternatives):
    found = required_trigrams(pattern)
    assert (found and sorted(map(sorted, found))) == (alternatives and sorted(map(sorted, alternatives)))
