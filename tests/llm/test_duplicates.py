"""Exact and near deduplication against plain-Python versions over made-up documents."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from turbofleet.llm import exact_dedup, simhash
from turbofleet.llm.components import component_roots

SCHEMA = "doc_id long, text string, _row string, _digest int, _n string, fp string, _id int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts):
    """Documents with columns that bear the operators' internal names."""
    return spark.createDataFrame([(i, t, None, i, "x", t, 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(300)] + ["The", "OF"]
    long = " ".join(rng.choices(words, k=3000))
    base = rng.choices(words, k=400)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 10)]
    own = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " \n ", "a", "A", "É", "é", "one two", *own, *own[:20], *near, " ".join(base), long, long.upper(), "same"] + ["Same"] * 50


def test_exact_copies(spark, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            expected = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == expected
    left = exact_dedup.drop_copies(documents(spark, texts))
    assert left.columns == documents(spark, texts).columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_a_crowded_filter_keeps_results(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PART_BITS", 8)
    monkeypatch.setattr(exact_dedup, "MOST_PARTS_LOG2", 1)
    different = len({(t or "").translate(LOWER) for t in texts})
    assert exact_dedup.mark_copies(documents(spark, texts)).where("kept").count() == different
    assert exact_dedup.drop_copies(documents(spark, texts)).count() == different


def test_the_filter_passes_few_texts_without_a_copy(spark):
    keys = spark.range(100_000).selectExpr("sha2(string(id), 256) as _key")
    copies = spark.range(1000).selectExpr("sha2(string(id), 256) as _key")
    repeated = exact_dedup._filter(keys.unionByName(copies), 101_000, set_by=2)
    assert exact_dedup._probe(copies, "_key", repeated).where("_maybe").count() == 1000
    assert 1000 <= exact_dedup._probe(keys, "_key", repeated).where("_maybe").count() <= 1000 + 0.015 * 100_000


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "a", "x"), (None, "b", None)], "doc_id long, text string, source string")
    assert sorted(exact_dedup.drop_copies(docs).collect(), key=str) == sorted([(1, "a", "x"), (None, "b", None)], key=str)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, texts):
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    labels = np.arange(len(texts))
    while (lower := np.array([labels[row].min() for row in close])).tolist() != labels.tolist():
        labels = lower
    assert len(set(labels)) < len({int(p) for p in prints}), "some different fingerprints must be linked"
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].fp & (2**64 - 1) for i in range(len(texts))] == prints.tolist()
    assert [rows[i].component_id for i in range(len(texts))] == labels.tolist()
    left = simhash.drop_near_copies(documents(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(labels))


def test_keys_meet_for_every_two_flipped_bits():
    rng = np.random.default_rng(5)
    for value in rng.integers(0, 2**63, 3, np.uint64):
        flips = np.array([1 << a | 1 << b for a in range(64) for b in range(a, 64)], np.uint64)
        owners, keys = simhash.golay_keys(np.concatenate([[value], value ^ flips]))
        own = keys[owners == 0]
        assert len(np.unique(owners[np.isin(keys, own)])) == len(flips) + 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (300, 299)]
    found = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}


def test_empty_tables(spark):
    none = documents(spark, [])
    for result in (exact_dedup.mark_copies(none), exact_dedup.drop_copies(none), simhash.near_duplicates(none), simhash.drop_near_copies(none)):
        assert result.collect() == []


def test_one_near_copy_stays_whatever_the_ids(spark):
    """Missing and repeated ids: no group is lost, and none keeps two rows."""
    texts = ["a b c d", "x y z w q", "x y z w q", None, "k l m n o p"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (3, texts[0]), (3, texts[0]), (3, texts[4]), (4, texts[4])]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(3, texts[0]), (None, texts[1]), (None, None), (3, texts[4])], key=str)


def test_maps_and_repeated_ids_dont_stop_the_removal_of_copies(spark):
    rows = [(1, "one two three four", {"a": 1}), (1, "ONE two three four", {"b": 2}), (None, "one two three four", None), (2, "something else altogether here", {})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, more map<string, int>")
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == [1, 2]
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == [1, 2]
