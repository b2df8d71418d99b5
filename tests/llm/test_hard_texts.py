"""Inputs on which comparing, matching or remembering everything would take too long or too much memory."""

from __future__ import annotations

import time

import numpy as np
import pytest

from pixelframe.llm import byte_pairs, decontamination, secrets
from pixelframe.llm.set_links import group_links


def packed(sets):
    return np.concatenate([sorted(s) for s in sets]).astype(np.int64), np.r_[0, np.cumsum([len(s) for s in sets])]


@pytest.mark.parametrize("seed", range(6))
def test_set_links_equal_comparing_all_pairs(seed):
    draw = np.random.default_rng(seed)
    bases = [draw.integers(0, 60, 14) for _ in range(9)]
    sets = [set(np.where(draw.random(14) < draw.choice([0.02, 0.1]), draw.integers(0, 60, 14), bases[draw.integers(9)]).tolist())
            for _ in range(120)]
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                want = [want[j] if w == want[i] else w for w in want]
    found = group_links(*packed(sets), 75).tolist()
    assert len(set(zip(want, found))) == len(set(want)) == len(set(found))


def test_unlike_sets_take_time_in_proportion():
    def seconds(rows):
        draw = np.random.default_rng(1)
        sets = packed([{*range(40), *draw.integers(1000, 1 << 40, 60).tolist()} for _ in range(rows)])
        began = time.perf_counter()
        assert len(set(group_links(*sets, 75).tolist())) == rows
        return time.perf_counter() - began

    seconds(100)
    assert seconds(16_000) < 30 * max(0.05, seconds(2_000))  # with the square it would be 64 times as much


def test_a_long_run_of_letters_and_slashes(spark):
    """Made-up strings; the second run has all that a random string needs."""
    text = "a/" * 500_000 + " " + "Ab3/" * 10 + " user=someone"
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()["spans"]
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("random", 1_000_001, 1_000_041), ("user", 1_000_042, 1_000_054)]


def test_encoder_forgets_and_long_words_are_quick(monkeypatch):
    import tiktoken

    monkeypatch.setattr(byte_pairs, "KNOWN_PARTS", 300)
    ranks = byte_pairs._rank_bytes(None)
    encoder = byte_pairs.MergeReplay(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    for k in range(30):
        batch = [f"word{k}x{i}  and \n more{i * k}" for i in range(40)]
        encoder.learn(batch)
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(batch)]
        assert got == [plain.encode_ordinary(text) for text in batch]
        assert len(encoder.words) < 1000 and len(encoder.known) < 1000
    word = "".join(map(chr, np.random.default_rng(2).integers(97, 123, 30_000)))
    for text in (word, "ab" * 9000, "a" * 9001):
        assert np.frombuffer(encoder._merge_one(text.encode()), "<u4").tolist() == plain.encode_ordinary(text)


def test_items_that_share_a_stock_phrase(spark):
    """Made-up questions: the phrase that all begin with leads to none of them, an edited item is found."""
    items = [(i, "Which of the following is " + " ".join(f"w{i}x{k}" for k in range(12))) for i in range(3000)]
    text = "which of the following is true " * 3000
    leak = items[77][1].replace("w77x5", "other")
    docs = spark.createDataFrame([(1, text), (2, text + leak), (None, leak)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    began = time.perf_counter()
    found = decontamination.leaks(docs, benchmark).collect()
    assert time.perf_counter() - began < 30
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 77), (None, 77)}
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [1]
