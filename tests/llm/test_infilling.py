from __future__ import annotations

import hashlib
import re
from collections import Counter

from plateline.llm.fill_in_middle import fill_in_middle, restored_text
from plateline.llm.queries import infilling_texts

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def cut_by_hand(doc_id, text, seed=7, share=100, suffix_first=50):
    text = text or ""
    lines = LINES.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    drawn = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or drawn[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    low, high = sorted(n % (len(lines) + 1) for n in drawn[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if drawn[3] % 100 < suffix_first:
        return len(lines), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


def assert_cut(table, **options):
    made = fill_in_middle(table, **options).withColumn("back", restored_text()).collect()
    got = Counter((r["doc_id"], r["n"], r["form"], r["prefix"], r["middle"], r["output"], r["back"]) for r in made)
    assert got == Counter((r["doc_id"], *cut_by_hand(*r, **options), r["text"] or "") for r in table.collect())
    return {r["form"] for r in made}


def test_texts_are_cut_and_restored(spark, documents, no_documents):
    texts = ["a\n" * 200_000, "x" * 2_000_000, "\n\n\n", "é\U0001f600\nb\r\nc", "a<\nS>\n<P\n>", "$1\\\n$2\n\\E", "x <M> y", "a\n\nb c\nd"]
    odd = spark.createDataFrame([(k, t) for k, t in enumerate(texts * 2, 100)] + [(None, "a\nb"), (None, None)], "doc_id long, text string")
    table = documents.select("doc_id", "text").union(odd)
    assert assert_cut(table) == {"plain", "psm", "spm"}
    assert assert_cut(table, seed=3, share=40, suffix_first=100) == {"plain", "spm"}
    assert fill_in_middle(no_documents).count() == 0


def test_the_table_is_cut_and_restored(spark, data_root):
    assert_cut(spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text"))


def test_digests_of_the_table(spark, data_root):
    folder = str(data_root / "odd")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = Counter()
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        n, form, prefix, middle, output = cut_by_hand(doc_id, text)
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        want[(doc_id, n, form, *lengths, digest(output), digest(text or ""))] += 1
    assert Counter(map(tuple, infilling_texts(spark, folder).collect())) == want
