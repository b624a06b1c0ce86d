"""The ready-to-run corpus jobs against plain Python, over small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from turbofleet.llm import queries

SPACE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return [w for w in SPACE.split((text or "").translate(LOWER)) if w]


def tokens(text):
    """Token ids of a text, the document's end included."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    known = ["The", "river", "É", "house", "walks", "green", "of", "stone,", "a", "\x0bquiet\x85"]
    texts = [" ".join(rng.choices(known, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " \n", "one", "a b", texts[0], texts[0].upper(), texts[1] + " end", " ".join(rng.choices(known, k=5000))]
    return {i: (text, "en", [None, "web", "books", "Ωmega"][i % 4]) for i, text in enumerate(texts, 7)}


@pytest.fixture(scope="module")
def data_dir(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, *row, len(row[0] or "")) for i, row in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(spark, data_dir, documents):
    groups = defaultdict(list)
    for i, (text, *_) in documents.items():
        groups[(text or "").translate(LOWER)].append(i)
    found = by_id(queries.exact_copies(spark, data_dir))
    expected = {i: (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {i: tuple(r) for i, r in found.items()} == expected


def test_document_tokens(spark, data_dir, documents):
    found = by_id(queries.document_tokens(spark, data_dir))
    assert found.keys() == documents.keys()
    for i, (text, *_) in documents.items():
        n = len(tokens(text)) - 1
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 2048)


def check_sequences(pieces):
    """Sequences have no gaps and hold at most 4096 tokens."""
    ends = Counter()
    for _, sequence, offset, length in sorted((0, p[0], p[1], p[2]) for p in pieces):
        assert offset == ends[sequence] and length > 0
        ends[sequence] += length
    assert max(ends.values()) <= 4096


def test_packed_pieces(spark, data_dir, documents):
    rows = queries.packed_pieces(spark, data_dir).collect()
    check_sequences([(r.sequence_id, r.offset, r.length) for r in rows])
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = tokens(documents[r.doc_id][0])
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids)
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : ends[r.doc_id]], "<u4").tobytes())
    assert ends == {i: len(tokens(text)) for i, (text, *_) in documents.items()}


def test_near_copies(spark, data_dir, documents):
    prints = {}
    for i, (text, *_) in documents.items():
        w = words(text)
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = by_id(queries.near_copies(spark, data_dir))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_source_mix(spark, data_dir, documents):
    sizes = {i: len(words(text)) for i, (text, *_) in documents.items()}
    of = Counter()
    for i, (_, _, source) in documents.items():
        of[source] += sizes[i]
    order = sorted(of, key=lambda s: (s is None, s or ""))
    weights = {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)}
    targets, left, open_ = {}, float(sum(of.values())), set(order)
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share > 3 * of[s]}
        targets |= {s: 3 * of[s] for s in full} if full else {s: weights[s] * share for s in open_}
        left, open_ = left - sum(targets[s] for s in full), open_ - full if full else set()
    found = by_id(queries.source_mix(spark, data_dir))
    assert found.keys() == documents.keys()
    for i, r in found.items():
        source = documents[i][2]
        assert (r.size, r.source_size) == (sizes[i], of[source])
        assert r.target == pytest.approx(targets[source])
        rate = targets[source] / of[source]
        assert r.taken in (math.floor(rate + 1e-9) * r.size, math.ceil(rate - 1e-9) * r.size)


def test_text_scores(spark, data_dir, documents):
    lines = {i: [*words(text), None] for i, (text, *_) in documents.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in lines}
    counts = Counter(w for i, line in lines.items() if not held_out[i] for w in line)
    total, distinct = sum(counts.values()), len(counts)
    found = by_id(queries.text_scores(spark, data_dir))
    assert found.keys() == lines.keys() and any(held_out.values())
    for i, line in lines.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(line), sum(w in counts for w in line), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in line))
        assert r.score < 0


def test_document_languages(spark, data_dir, documents):
    found = by_id(queries.document_languages(spark, data_dir))
    for i, (text, *_) in documents.items():
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert found[i].lang_pred == ("en" if any(c.isalpha() for c in text or "") else "und")
        assert 0 <= found[i].score <= 1


def test_nearest_neighbours(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (120, 6)).astype("f4")
    vectors[60:70] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(150, None), (151, [math.nan] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(256 * vectors.astype("f8")).astype(int)
    expected = set()
    for query in (0, 50, 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_neighbours(spark, str(tmp_path)).collect()} == expected


def test_pipeline_packs_each_text_once(spark, tmp_path):
    # Made-up languages: each has words of its own.
    rng = random.Random(8)
    own = {lang: [f"{a}{b}{c}" for a in start for b in "aeiou" for c in end] for lang, start, end in (("xx", "bdg", ("lan", "rit", "mos")), ("yy", "kpt", ("zuf", "wek", "hij")))}
    rows = [(i, " ".join(rng.choices(own[lang], k=300)), lang) for i, lang in enumerate(["xx", "yy"] * 30)]
    texts = {i: text for i, text, _ in rows}
    rows += [(100 + i, texts[i].upper() if i % 2 else texts[i], lang) for i, _, lang in rows[:10]]  # exact copies
    rows += [(200, None, None), (201, "12 34 !", "xx")]  # no language
    texts = {i: text for i, text, _ in rows}
    docs = spark.createDataFrame([(*r, "web", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    check_sequences([(r.sequence_id, r.offset, len(r.ids)) for r in pieces])
    packed = Counter()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == packed[r.doc_id]
        packed[r.doc_id] += len(r.ids)
        assert r.ids == tokens(texts[r.doc_id])[r.start : packed[r.doc_id]]
    # One source gets all of the mix, so each text that stays is taken once.
    assert packed == {i: len(tokens(texts[i])) for i in [*range(10, 60), *range(100, 110)]}
