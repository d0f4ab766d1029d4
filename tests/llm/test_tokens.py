from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from made_up_texts import prose
from plateline.llm.packing import packed_sequences
from plateline.llm.patterns import cutting_patterns
from plateline.llm.prefixes import PrefixCounter
from plateline.llm.token_counts import characters_within, prefix_tokens, total_tokens
from plateline.llm.tokens import SegmentTokenizer

PARTS = ["a", "B", "'s", "'", "<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "<|endof", "TEXT|>", " ", "\n", "\t", "\x85", "\u3000", "\x1c", "é", "\u0301", "Σ", "İ", "1", ".", "!", "_", "日", "\U0001f600"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segments_give_the_ids_of_the_whole_text(vocabulary, name):
    known, plain = SegmentTokenizer(vocabulary(name)), Tokenizer.from_file(vocabulary(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
    def check(text):
        assert np.frombuffer(known.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids

    check()


@pytest.mark.parametrize("normalizer", [None, normalizers.StripAccents(), normalizers.Replace("an", "o"), normalizers.Prepend("x")])
def test_words_skip_only_a_normalizer_that_keeps_them(vocabulary, tmp_path, normalizer):
    plain = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    if normalizer:
        plain.normalizer = normalizers.Sequence([normalizers.NFD(), normalizer])
    plain.save(str(tmp_path / "other.json"))
    known = SegmentTokenizer(str(tmp_path / "other.json"))
    assert known.keeps_words == (normalizer is None)
    words = ["and", " and", "\nand", "año", " ÿß", "AND", "e\u0301", " an5"]
    known._learn(words)
    assert [np.frombuffer(known.known[w], "<u4").tolist() for w in words] == [
        plain.encode(w, add_special_tokens=False).ids for w in words
    ]


def test_counts_hold_for_every_tabled_prefix(spark, documents, no_documents, vocabulary):
    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))

    def count(text):
        return len(plain.encode(text, add_special_tokens=False).ids)

    tabled = prefix_tokens(documents.where("doc_id <> 54"), vocabulary("byte_bpe_50k.json"))
    rows = tabled.select("*", total_tokens().alias("n"), characters_within(25).alias("fit")).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n_bytes"], r["n"]) == (len(text.encode()), count(text))
        assert all(count(text[:end]) == n for end, n in list(enumerate(r["counts"], 1))[::5])
        assert len(r["counts"]) == len(text)
        assert count(text[: r["fit"]]) <= 25
    assert prefix_tokens(no_documents, vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_of_every_prefix_equal_those_of_the_tokenizer(vocabulary, name):
    counter = PrefixCounter(SegmentTokenizer(vocabulary(name)))
    plain = Tokenizer.from_file(vocabulary(name))
    assert counter.words.usable == name.startswith("byte")

    @settings(max_examples=300, deadline=None)
    @given(st.sampled_from(["", " ", "\n"]), st.text("aaeinst" + "hTé" + "øÿ", min_size=1, max_size=50))
    def check(space, word):
        segment = space + word
        counts = np.frombuffer(counter.learn({segment})[segment], np.int32).tolist()
        assert counts == [len(plain.encode(segment[:end], add_special_tokens=False).ids) for end in range(1, len(segment) + 1)]

    check()


def test_text_without_white_space_is_counted_at_every_prefix(spark, vocabulary):
    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    # Made-up strings; the last one mixes signs that tokens join and split.
    texts = ["日本語のテキスト" * 12, "x" * 150, "QmFzZTY0IGRhdGE" * 8, "don't!!'s12é" * 10, "a few plain words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tabled = prefix_tokens(table, vocabulary("byte_bpe_50k.json"))
    for r in tabled.select("*", characters_within(20).alias("fit")).collect():
        text = texts[r["doc_id"]]
        counts = [len(plain.encode(text[:end], add_special_tokens=False).ids) for end in range(1, len(text) + 1)]
        assert r["counts"] == counts
        assert r["fit"] == max(end for end, n in enumerate(counts, 1) if n <= 20)


def test_packing_places_every_id_once(spark, documents, no_documents, vocabulary):
    plain = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packed_sequences(spark, documents, vocabulary("word_bpe_49k.json"), capacity=256).collect()
    ids = {r["doc_id"]: [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in documents.collect()}
    held, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        own = ids[p["doc_id"]]
        part = np.array(own[p["start"] : p["start"] + p["length"]], "<u4")
        assert (p["doc_tokens"], p["length"], p["ids_crc32"]) == (len(own), len(part), zlib.crc32(part.tobytes()))
        held[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert all(held[i] == len(own) * (2 if i == 53 else 1) for i, own in ids.items())  # id 53 stands twice
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packed_sequences(spark, no_documents, vocabulary("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("capacity", [1000, 100, 16])
def test_any_capacity_holds_full_pieces(spark, vocabulary, capacity):
    texts = [prose(k, 40 * k) for k in range(1, 30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packed_sequences(spark, table, vocabulary("word_bpe_49k.json"), capacity=capacity)
    fill = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert all(r["n"] == r["end"] <= capacity for r in fill.collect())
    assert pieces.agg(F.max("length")).first()[0] == capacity


def test_patterns_meet_the_demand_with_little_waste():
    sizes, demand = np.arange(1, 65), np.random.default_rng(1).integers(1, 400, 64) + 500 // np.arange(1, 65)
    demand[32:] //= 4
    found = cutting_patterns(sizes, demand, 64)
    assert (sum(times * pattern for times, pattern in found) == demand).all()
    assert all((pattern * sizes).sum() <= 64 for _, pattern in found)
    assert sum(times for times, _ in found) <= 1.01 * (sizes * demand).sum() / 64 + 1


def test_documents_pack_densely(spark, data_root, vocabulary):
    documents = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    pieces = packed_sequences(spark, documents, vocabulary("word_bpe_49k.json"))
    total, sequences = pieces.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert total / (2048 * sequences) > 0.97
