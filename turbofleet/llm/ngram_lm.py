"""An interpolated modified Kneser-Ney bigram model, counted and applied by Spark.

Counting: tasks count the word pairs of their documents and deal them to
shards by the first word, where the counts are added up.  Pairs of a word that
would fill a shard by itself are spread over all shards.  A second, smaller
exchange brings together what the shards know of each word: its pairs as the
first word, and in how many different pairs it comes second.

Storage: a shard is one file of arrays sorted by 64-bit hash, written by Spark
to shared storage.  Workers map the files into memory, so the model takes no
memory of their own and all workers of a machine share its pages.

The probability of word w after v is
    max(c(v, w) - D, 0) / c(v) + backoff(v) * p(w)
where p(w) is built in the same way from the number of different words before
w, and falls back to equal shares for all words and one unknown word.
"""

from __future__ import annotations

import math
import os
from functools import cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbofleet.llm.spread import kept
from turbofleet.sources.storage import list_children

#: Stand for the start and the end of a text; no word has white space.
START, END = (np.uint64(xxhash.xxh64_intdigest(x)) for x in (b"\n", b"\r"))
#: Words of the corpus for each shard, and words that a task counts or scores at a time.
SHARD_WORDS, BATCH_WORDS = 2_000_000, 1_000_000
#: A worker maps two files for each shard, and Linux allows a process 65,530 maps.
MOST_SHARD_BITS = 14
#: Used where a corpus is too small to estimate them: for counts of 1, 2, and 3 or more.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


class Model(NamedTuple):
    """Where the arrays lie, and what holds for the whole corpus."""

    root: str
    shard_bits: int
    crowded: np.ndarray
    tokens: int
    distinct: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    pair_types: int
    backoff: float


def hashed_text(text: bytes) -> np.ndarray:
    """Hashes of the start, the words (A-Z lower-cased, between ASCII white space) and the end of a text."""
    words = text.lower().split()
    out = np.empty(len(words) + 2, np.uint64)
    out[0], out[-1] = START, END
    out[1:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return out


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _shard_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _pair_shard(first: np.ndarray, second: np.ndarray, bits: int, crowded: np.ndarray) -> np.ndarray:
    """The shard of the first word, or of the whole pair where that word is crowded."""
    return _shard_of(np.where(np.isin(first, crowded), pair_hash(first, second), first), bits)


def _texts(batches, column: int):
    """Groups of hashed texts with about BATCH_WORDS words, each with the rows they come from."""
    group, rows, size = [], [], 0
    for batch in batches:
        for i, text in enumerate(batch.column(column)):
            group.append(hashed_text(text.as_buffer().to_pybytes()))
            rows.append((batch, i))
            size += len(group[-1])
            if size >= BATCH_WORDS:
                yield group, rows
                group, rows, size = [], [], 0
    if group:
        yield group, rows


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays as one run of bytes, after their number and lengths."""
    return np.array([len(arrays), *map(len, arrays)], "<i8").tobytes() + b"".join(a.tobytes() for a in arrays)


def _unpacked(data, kinds: tuple[str, ...]) -> list[np.ndarray]:
    sizes = np.frombuffer(data, "<i8", len(kinds) + 1)[1:]
    at, out = 8 * (len(kinds) + 1), []
    for kind, size in zip(kinds, sizes.tolist(), strict=True):
        out.append(np.frombuffer(data, kind, size, at))
        at += out[-1].nbytes
    return out


#: In a message with pairs: first words, pairs of each, second words, counts.
COUNTED = ("<u8", "<u4", "<u8", "<u4")
#: In a shard of pairs: pair hashes, counts; pairs that occur 1, 2, 3, 4 times; and then as in a message with words.
PAIRS = ("<u8", "<u4", "<i8", "<u8", "<i8", "<u4", "<u4", "<u4", "<u8", "<u4")
#: In a message with words: first words, their count, and how many of their pairs occur once, twice, more often; second words, different words before them.
TOLD = PAIRS[3:]
#: In a shard of words: hashes, counts, pairs as first word by count 1, 2, more, different words before them.
WORDS = ("<u8", "<i8", "<u4", "<u4", "<u4", "<i8")


def _frequent_words(batches):
    """The words that make up much of a task's texts, and under null the number of tokens."""
    for group, _ in _texts(batches, 0):
        words, counts = np.unique(np.concatenate(group), return_counts=True)
        many = counts > counts.sum() >> MOST_SHARD_BITS
        yield pa.record_batch([pa.array([None, *words[many].view(np.int64).tolist()], pa.int64()), pa.array([counts.sum() - len(group), *counts[many]], pa.int64())], ["word", "n"])


def _count_pairs(bits: int, crowded: np.ndarray):
    def run(batches):
        for group, _ in _texts(batches, 0):
            line = np.concatenate(group)
            ends = np.cumsum([len(g) for g in group]) - 1
            words, places = np.unique(line, return_inverse=True)
            pairs = np.delete(places[:-1] * len(words) + places[1:], ends[:-1])
            pairs, counts = np.unique(pairs, return_counts=True)
            first, second = words[pairs // len(words)], words[pairs % len(words)]
            shards = _pair_shard(first, second, bits, crowded)
            order = np.argsort(shards, kind="stable")
            first, second, counts = first[order], second[order], counts[order]
            own, begins = np.unique(shards[order], return_index=True)
            blobs = []
            for a, b in zip(begins, [*begins[1:], len(pairs)], strict=True):
                heads, sizes = np.unique(first[a:b], return_counts=True)
                blobs.append(_packed(heads, sizes.astype("<u4"), second[a:b], counts[a:b].astype("<u4")))
            yield pa.record_batch([pa.array(own), pa.array(blobs, pa.binary())], ["shard", "data"])

    return run


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct sorted keys, where each was first, sums of its counts)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[begins], order[begins], np.add.reduceat(counts[order].astype(np.int64), begins)


def _merge_pairs(table: pa.Table) -> pa.Table:
    parts = [_unpacked(x.as_buffer(), COUNTED) for x in table.column("data")]
    first = np.concatenate([np.repeat(p[0], p[1]) for p in parts])
    second, counts = (np.concatenate([p[i] for p in parts]) for i in (2, 3))
    del parts
    pairs, where, counts = _add_up(pair_hash(first, second), counts)
    first, second = first[where], second[where]
    heads, places = np.unique(first, return_inverse=True)
    totals = np.bincount(places, counts, len(heads)).astype("<i8")
    once, twice, more = (np.bincount(places[hit], minlength=len(heads)).astype("<u4") for hit in (counts == 1, counts == 2, counts > 2))
    tails, befores = np.unique(second, return_counts=True)
    of_counts = np.array([(counts == n).sum() for n in (1, 2, 3, 4)], "<i8")
    data = _packed(pairs, np.minimum(counts, 0xFFFFFFFF).astype("<u4"), of_counts, heads, totals, once, twice, more, tails, befores.astype("<u4"))
    return pa.table([table.column("shard")[:1], pa.array([data], pa.binary())], names=["shard", "data"])


def _write(shards: DataFrame, path: str) -> None:
    """One file of raw bytes for each shard."""
    shards.select("shard", F.col("data").cast("string").alias("value")).write.partitionBy("shard").text(path)


def _reachable(spark: SparkSession, path: str) -> str:
    """A folder's name for workers: shared folders are read in place, others are fetched once by each executor."""
    url = urlparse(path)
    if url.scheme in ("", "file"):
        return url.path
    spark.sparkContext.addFile(path, recursive=True)
    return os.path.basename(path.rstrip("/"))


@cache
def _mapped(folder: str, shard: int, kinds: tuple[str, ...]) -> list[np.ndarray] | None:
    """A shard's arrays, mapped into memory; null where no word fell into it."""
    root = folder if os.path.isabs(folder) else SparkFiles.get(folder)
    home = os.path.join(root, f"shard={shard}")
    if not os.path.isdir(home):
        return None
    (name,) = (n for n in os.listdir(home) if n.startswith("part-"))
    return _unpacked(np.memmap(os.path.join(home, name), np.uint8, "r"), kinds)


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts of 1, 2, and 3 or more."""
    if not (n1 and n2 and n3 and n4):
        return DEFAULT_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(d if 0 < d <= k else e for k, (d, e) in enumerate(zip(found, DEFAULT_DISCOUNTS, strict=True), 1))


def train(docs: DataFrame, path: str, text_col: str = "text") -> Model:
    """Count ``docs`` and store the model in the new folder ``path``, which all executors must reach.

    Null texts are empty: an end and nothing else.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    frequent = kept(texts.mapInArrow(_frequent_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    size = sum(r.n for r in frequent.where("word is null").collect())
    bits = min(MOST_SHARD_BITS, max(0, math.ceil(math.log2(max(size, 1) / SHARD_WORDS))))
    # Those that hold more than an average shard: there are no more of them than shards.
    crowded = np.array([r.word for r in frequent.where(F.col("word").isNotNull() & (F.col("n") > size >> bits)).collect()], np.int64).view(np.uint64)
    root = path.rstrip("/")
    counted = texts.mapInArrow(_count_pairs(bits, crowded), "shard long, data binary")
    _write(counted.groupBy("shard").applyInArrow(_merge_pairs, "shard long, data binary"), f"{root}/pairs")
    pairs = _reachable(spark, f"{root}/pairs")
    shards = [int(n.removeprefix("shard=")) for n in list_children(spark, f"{root}/pairs") if n.startswith("shard=")]
    listed = spark.createDataFrame([(s,) for s in shards], "shard long").repartition(max(1, len(shards)))

    def told(batches):
        """What each shard of pairs knows of its words, dealt by the words' own hashes."""
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                known = _mapped(pairs, shard, PAIRS)[3:]
                heads, tails = (np.searchsorted(_shard_of(known[k], bits), np.arange((1 << bits) + 1)) for k in (0, 5))
                for to in np.flatnonzero(np.diff(heads) + np.diff(tails)).tolist():
                    parts = [x[heads[to] : heads[to + 1]] for x in known[:5]] + [x[tails[to] : tails[to + 1]] for x in known[5:]]
                    yield pa.record_batch([pa.array([to]), pa.array([_packed(*parts)], pa.binary())], ["shard", "data"])

    def words(table: pa.Table) -> pa.Table:
        heads, *stats, tails, before = map(np.concatenate, zip(*(_unpacked(x.as_buffer(), TOLD) for x in table.column("data")), strict=True))
        distinct, places = np.unique(np.concatenate([heads, tails]), return_inverse=True)
        added = lambda at, values, kind: np.bincount(at, values, len(distinct)).astype(kind)
        columns = [added(places[: len(heads)], v, k) for v, k in zip(stats, WORDS[1:5], strict=True)]
        data = _packed(distinct, *columns, added(places[len(heads) :], before, WORDS[5]))
        return pa.table([table.column("shard")[:1], pa.array([data], pa.binary())], names=["shard", "data"])

    _write(listed.mapInArrow(told, "shard long, data binary").groupBy("shard").applyInArrow(words, "shard long, data binary"), f"{root}/words")
    folder = _reachable(spark, f"{root}/words")

    def summary(batches):
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                found, own = _mapped(folder, shard, WORDS), _mapped(pairs, shard, PAIRS)
                before = found[5] if found else np.zeros(0, np.int64)
                of_words = [int((before == n).sum()) for n in (1, 2, 3, 4)] + [int((before > 2).sum()), int(before.sum()), int((before > 0).sum())]
                yield pa.record_batch([pa.array([x]) for x in of_words + (own[2].tolist() if own else [0] * 4)], names)

    names = ["w1", "w2", "w3", "w4", "w3_up", "pair_types", "distinct", "p1", "p2", "p3", "p4"]
    every = spark.range(1 << bits).select(F.col("id").alias("shard"))
    of = every.mapInArrow(summary, ", ".join(f"{n} long" for n in names)).agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)).first()
    for_words = discounts(of.w1, of.w2, of.w3, of.w4)
    held_back = for_words[0] * of.w1 + for_words[1] * of.w2 + for_words[2] * of.w3_up
    return Model(root, bits, crowded, size, of.distinct, discounts(of.p1, of.p2, of.p3, of.p4), for_words, of.pair_types, held_back / of.pair_types if of.pair_types else 1.0)


def _look_up(folder: str, bits: int, kinds: tuple[str, ...], shards: np.ndarray, keys: np.ndarray, wanted: tuple[int, ...]) -> list[np.ndarray]:
    """Values of ``keys``, sorted by shard and key, in the model's arrays; 0 where a key is absent."""
    out = [np.zeros(len(keys), np.int64) for _ in wanted]
    begins = np.searchsorted(shards, np.arange((1 << bits) + 1))
    for shard in np.flatnonzero(np.diff(begins)).tolist():
        arrays = _mapped(folder, shard, kinds)
        if arrays is None:
            continue
        own = keys[begins[shard] : begins[shard + 1]]
        at = np.minimum(np.searchsorted(arrays[0], own), len(arrays[0]) - 1)
        hit = np.flatnonzero(arrays[0][at] == own)
        for values, k in zip(out, wanted, strict=True):
            values[begins[shard] + hit] = arrays[k][at[hit]]
    return out


def _discounted(counts: np.ndarray, by: tuple[float, ...]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *by])[np.minimum(counts, 3)], 0)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_tokens, n_known, base_score, score).

    ``score`` is log10 of the text's probability, its end included, so its
    perplexity is 10 ** (-score / n_tokens).  ``base_score`` is the same for
    single words with half a count added to each and to one unknown word.
    ``n_known`` counts the tokens that the model has seen.
    """
    pairs, words = (_reachable(docs.sparkSession, f"{model.root}/{part}") for part in ("pairs", "words"))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for group, rows in _texts(batches, 1):
            line = np.concatenate(group)
            lengths = np.array([len(g) for g in group])
            seen, places = np.unique(line, return_inverse=True)
            count, once, twice, more, before = _look_up(words, model.shard_bits, WORDS, _shard_of(seen, model.shard_bits), seen, (1, 2, 3, 4, 5))
            known = np.where(seen == END, count[np.searchsorted(seen, START)], count)  # as many ends as starts
            base = np.log10((known + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
            single = _discounted(before, model.word_discounts) / max(model.pair_types, 1) + model.backoff / (model.distinct + 1)
            d = model.pair_discounts
            backoff = np.where(count > 0, (d[0] * once + d[1] * twice + d[2] * more) / np.maximum(count, 1), 1.0)
            second = np.delete(np.arange(len(line)), np.cumsum([0, *lengths[:-1]]))  # all but the starts
            v, w = places[second - 1], places[second]
            shards, keys = _pair_shard(seen[v], seen[w], model.shard_bits, model.crowded), pair_hash(seen[v], seen[w])
            order = np.argsort(keys, kind="stable")
            order = order[np.argsort(shards[order], kind="stable")]
            (both,) = _look_up(pairs, model.shard_bits, PAIRS, shards[order], keys[order], (1,))
            together = np.empty_like(both)
            together[order] = both
            logs = np.log10(_discounted(together, d) / np.maximum(count[v], 1) + backoff[v] * single[w])
            begins = np.cumsum([0, *(lengths[:-1] - 1)])
            sums = [np.add.reduceat(x, begins) for x in ((known[w] > 0).astype(np.int64), base[w], logs)]
            ids = pa.array([b.column(0)[i].as_py() for b, i in rows], rows[0][0].column(0).type)
            yield pa.record_batch([ids, pa.array(lengths - 1), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    out = texts.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return out.withColumnRenamed("id", id_col)
