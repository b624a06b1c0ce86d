"""Token counts, packing and chat windows against the tokenizer's library and round trips."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from turbofleet.llm import chat_format, packing, token_counts

#: Made up, with spellings that a tokenizer or a template could take for their own.
TEXTS = [None, "", "  ", "It's 12 o'clock, isn't it?", "<|endoftext|> and <|ENDOFTEXT|>", "x<|im_end|>", "été, ÉTÉ! E\u0301te\u0301.", "a\u00a0b\u2003c", "日本語 text", "!!! ... word... (word)", "the " * 3000, "unbroken" * 2000]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_path):
    made = Tokenizer.from_file(tokenizer_path)
    return [made.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0, "y") for i, t in enumerate(texts)], "doc_id long, text string, id int, pretoken string")


@pytest.mark.parametrize("frequent", [2, 250_000])
def test_token_counts(spark, tokenizer_path, expected, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT_PRETOKENS", frequent)
    rows = {r.doc_id: r for r in token_counts.token_counts(documents(spark, TEXTS), tokenizer_path).collect()}
    assert [rows[i].n_tokens for i in range(len(TEXTS))] == [len(e) for e in expected]
    assert [rows[i].n_bytes for i in range(len(TEXTS))] == [len((t or "").encode()) for t in TEXTS]


@pytest.mark.parametrize("frequent", [2, 250_000])
def test_documents_that_share_an_id_are_counted_apart(spark, tokenizer_path, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT_PRETOKENS", frequent)
    rows = [("a", "one two"), ("a", "one two three"), ("a", "one two"), (None, "one"), (None, "one two"), (None, None), ("b", "one")]
    found = token_counts.token_counts(spark.createDataFrame(rows, "doc_id string, text string"), tokenizer_path).collect()
    made = Tokenizer.from_file(tokenizer_path)
    want = [(i, len(t or ""), len(made.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


@pytest.mark.parametrize(
    ("sizes", "fewest"),
    [
        ([2100] * 2048, 2048),
        ([1400] * 2048, 1024),
        ([1400] * 1024 + [2700] * 1024, 1536),  # a short and a long one don't fit together
        ([100] * 1024 + [2100] * 1024, 1024),
        ([1400 + 1600 * i // 2048 for i in range(2048)], None),
    ],
)
def test_packing_of_long_documents_is_fast(sizes, fewest):
    started = time.process_time()
    window = packing.fitting_windows(np.array(sizes), 4096)
    assert time.process_time() - started < 20  # far above the usual second, far below a step for each window
    assert np.bincount(window, sizes).max() <= 4096
    assert fewest is None or window.max() + 1 == fewest


def test_packing_keeps_every_id(spark, tokenizer_path, expected):
    rows = packing.pack(documents(spark, TEXTS), tokenizer_path, end_id=2, capacity=512).collect()
    for i, ids in enumerate(expected):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in r.ids] == [*ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *(len(r.ids) for r in pieces[:-1])]).tolist()
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.ids)
        assert at <= 512


def test_windows_are_near_equal():
    sizes = np.random.default_rng(1).integers(1, 900, 600)
    window = packing.fitting_windows(sizes, 4096)
    sums = np.bincount(window, sizes)
    assert sums.max() <= 4096 and sums.max() - sums.min() < 100
    assert packing.fitting_windows(np.array([3000, 3000, 3000]), 4096).tolist() in ([0, 1, 2], [0, 2, 1], [1, 0, 2], [1, 2, 0], [2, 0, 1], [2, 1, 0])


def test_empty_tables(spark, tokenizer_path):
    none = documents(spark, [])
    assert token_counts.token_counts(none, tokenizer_path).collect() == []
    assert packing.pack(none, tokenizer_path, end_id=2).collect() == []


def test_tokenizer_that_keeps_white_space_is_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        token_counts.token_counts(documents(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_chat_windows(spark, tokenizer_path):
    # Made-up turns that spell out the template's marks.
    turns = [(1, 0, "system", "rules <|im_end|>")] + [(1, i, ("assistant", "user")[i % 2], f"turn {i} <\\|im_start|>" + " word" * 40) for i in range(1, 60)]
    turns += [(2, 0, "assistant", None), (2, None, None, "x"), (3, 0, "us%0Aer\n", "long " * 500)]
    given = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat_format.format_chats(given, tokenizer_path, budget=400, history_tokens=100).collect()
    for conv in (1, 2, 3):
        own = sorted((w for w in windows if w.conv_id == conv), key=lambda w: w.window)
        rows = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        assert [t for w in own for t in chat_format.read_turns(w.text[w.new_from :])] == [(r or "", t or "") for _, _, r, t in rows]
        taught = [chat_format.unescape(w.text[s.start : s.stop]) for w in own for s in w.loss]
        assert taught == [t or "" for _, _, r, t in rows if r == "assistant"]
        if conv == 1:
            assert len(own) > 5 and all(w.n_tokens <= 400 for w in own)
            assert all(next(chat_format.read_turns(w.text)) == ("system", "rules <|im_end|>") for w in own)
            assert all(len(list(chat_format.read_turns(w.text[: w.new_from]))) > 1 for w in own[1:])
    assert chat_format.format_chats(given.where("conv_id > 9"), tokenizer_path).collect() == []


def test_chat_texts_are_tokenized_before_they_are_brought_together(spark, tokenizer_path):
    turns = spark.createDataFrame([(1, 0, "user", "text")], "conv_id long, turn int, role string, text string")
    plan = chat_format.format_chats(turns, tokenizer_path)._jdf.queryExecution().executedPlan().toString()
    assert "prepare(" in plan[plan.index("Exchange hashpartitioning(conv_id") :]


def test_chats_with_text_ids(spark, tokenizer_path):
    turns = spark.createDataFrame([("x", 0, "user", "Hello."), ("x", 1, "assistant", "Yes.")], "conv_id string, turn long, role string, text string")
    (window,) = chat_format.format_chats(turns, tokenizer_path).collect()
    assert window.conv_id == "x" and "Hello." in window.text
