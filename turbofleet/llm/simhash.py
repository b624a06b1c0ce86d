"""Near-duplicate detection with SimHash fingerprints and Golay-code keys.

Two documents are linked when their 64-bit fingerprints differ in two bits or
fewer.  Candidates are found through the perfect binary Golay code: every
23-bit word lies within three bits of exactly one codeword, and of two words
that differ in one bit, one's nearest codeword is within four bits of the
other.  A fingerprint is cut into three segments.  Of two differing bits, one
segment has none and the next one, in a circle, has one at most (for one of
the three choices).  So each choice gives the keys (segment as it is, codeword
index near the next one), 16 a fingerprint on average, and linked fingerprints
always share a key.

Fingerprints that share a key with another are verified without forming
pairs, of which a large group of near copies would have far too many: two
fingerprints differ in two bits or fewer exactly if some 64-bit value lies
within one bit of both, so all that meet at such a value are linked to the
smallest one there.  At most 65 different fingerprints can meet at a value.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbofleet.llm.components import component_roots
from turbofleet.llm.spread import join_uneven, kept, row_hash

HASH_SEED = 42
#: Generator of the [23, 12] Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011
#: (lowest bit, width) of the fingerprint's three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Bits counted at once, which bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if it is in over half the hashes.

    A-Z are lower-cased and words are parted by ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    last = max(len(words) - shingle_words + 1, 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: last - 1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops, strict=True)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, last, SHINGLES_AT_ONCE):
        some = hashes[at : at + SHINGLES_AT_ONCE]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > last).tobytes(), "big")


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of(text.cast("binary"))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(``_id``, ``fp``) per document."""
    return docs.select(F.col(id_col).alias("_id"), fingerprint_of(F.col(text_col), shingle_words).alias("fp"))


@cache
def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Per 11-bit syndrome: the error patterns of up to four bits that lead to a codeword, and how many there are.

    Patterns of up to three bits have syndromes of their own.  Where three
    bits are in error, five more codewords lie four bits away.
    """
    bits = [1 << i for i in range(23)]
    found: dict[int, list[int]] = {}
    for n in (0, 1, 2, 3, 4):
        for chosen in combinations(bits, n):
            word = sum(chosen)
            near = found.setdefault(int(_syndromes(np.array([word]))[0]), [])
            if n < 4 or near[0].bit_count() == 3:
                near.append(word)
    table = np.array([found[s] + [0] * (6 - len(found[s])) for s in range(1 << 11)])
    return table, np.array([len(found[s]) for s in range(1 << 11)])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the code's generator."""
    rest = words.copy()
    for i in range(22, 10, -1):
        rest ^= ((rest >> i) & 1) * (GOLAY_GENERATOR << (i - 11))
    return rest


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: (position of the fingerprint, key)."""
    table, sizes = _golay_errors()
    owners, keys = [], []
    for k in range(3):
        exact, near = (((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in (SEGMENTS[k], SEGMENTS[(k + 1) % 3]))
        syndromes = _syndromes(near)
        for j in range(6):
            has = np.flatnonzero(sizes[syndromes] > j)
            index = (near[has] ^ table[syndromes[has], j]) >> 11
            owners.append(has)
            keys.append((k << 34) | (exact[has] << 12) | index)
    return np.concatenate(owners), np.concatenate(keys)


def _keyed(batches):
    for batch in batches:
        fps = batch.column("fp").to_numpy(zero_copy_only=False)
        owners, keys = golay_keys(fps.view(np.uint64))
        yield pa.record_batch([pa.array(fps[owners]), pa.array(keys)], ["fp", "key"])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """(a, b) links that join up all of ``distinct`` (fp) that differ in two bits or fewer."""
    keyed = distinct.mapInArrow(_keyed, "fp long, key long")
    # A shared key has two different fingerprints; each of them becomes a candidate.
    shared = keyed.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high"), F.count("*").alias("_n"))
    shared = kept(shared.where("low <> high").select("key", "_n"))
    candidates = join_uneven(keyed, shared, "key", distinct.count()).select("fp").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    met = candidates.select("fp", F.explode(F.concat(F.array("fp"), flips)).alias("value"))
    groups = met.groupBy("value").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")
    return groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(``_id``, ``fp``, ``component_id``, ``_group``: the group's smallest fingerprint) per document."""
    if max_distance != 2:
        raise ValueError("the keys are laid out for fingerprints that differ in two bits or fewer")
    prints = kept(fingerprints(docs, id_col, text_col, shingle_words))
    first = kept(prints.groupBy("fp").agg(F.min("_id").alias("first_id"), F.count("*").alias("_n")))
    roots = component_roots(fingerprint_links(first.select("fp")))
    linked = kept(first.join(roots, F.col("fp") == F.col("node")).select("fp", "root", "first_id", "_n"))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("_n"))
    of_linked = join_uneven(linked.drop("_n"), lowest, "root", linked.count()).select("fp", "root", "component_id")
    # A fingerprint that is linked to no other forms a group of its own.
    own = F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id"))
    labels = kept(first.join(of_linked, "fp", "left").select("fp", own.alias("component_id"), F.coalesce("root", "fp").alias("_group"), "_n"))
    return join_uneven(prints, labels, "fp", prints.count())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: (id, fp, component_id).

    ``component_id`` is the smallest id among all documents that a chain of
    links reaches, the document itself included; it is null where none of them
    has an id.  Documents without words have the fingerprint 0 and are linked
    like any other.  An empty table gives an empty result; other columns are
    ignored.
    """
    found = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    return found.select(F.col("_id").alias(id_col), "fp", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Documents without an id stay only where their group has no other.  Where
    several rows of a group bear its smallest id, or none has an id, the one
    with the smallest fingerprint stays, and of those one by a hash of its columns.
    """
    found = kept(_grouped(docs, id_col, text_col, shingle_words, max_distance))
    stay = found.where("_id <=> component_id").groupBy("_group").agg(F.min("_id").alias("_id"), F.min("fp").alias("fp"))
    # An id names a row unless it is missing or repeated; such rows are told apart by their fingerprints.
    unclear = kept(found.groupBy("_id").count().where("_id is null or count > 1").select("_id"))
    named = stay if unclear.isEmpty() else stay.join(unclear, "_id", "left_anti").where("_id is not null")
    out = docs.join(named, docs[id_col] == named["_id"], "left_semi")
    if unclear.isEmpty():
        return out
    rows = docs.select(F.struct("*").alias("_row"), row_hash(docs).alias("_rank"), F.col(id_col).alias("_of"))
    rows = rows.join(unclear, F.col("_of").eqNullSafe(F.col("_id")), "left_semi")
    rows = rows.select("_row", "_rank", "_of", fingerprint_of(F.col(f"_row.{text_col}"), shingle_words).alias("_print"))
    matched = rows.join(stay, F.col("_of").eqNullSafe(F.col("_id")) & (F.col("_print") == F.col("fp")), "left_semi")
    return out.unionByName(matched.groupBy("_of", "_print").agg(F.max_by("_row", "_rank").alias("_row")).select("_row.*"))
