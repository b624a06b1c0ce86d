"""Exact deduplication with a Bloom filter of repeated hashes.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.  The first pass marks the filter bits that more than one
document sets.  The second pass probes that filter: a document with a bit that
nobody else sets is certainly the only one of its kind and passes straight
through, so only documents that may be repeated are shuffled and grouped by
their digest.  The filter grows with the number of documents up to a limit;
beyond it more documents are shuffled, and the result stays the same.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbofleet.llm.spread import join_uneven, kept, row_hash

#: Filter bits for each document: at most some 1.5 % of the documents without a copy are then shuffled too.
BITS_PER_DOCUMENT = 16
#: Bits of one part of the filter, which is one of Spark's bitmaps of 4 KB.
PART_BITS = 32768
#: log2 of the most parts: 256 MB as a broadcast, enough for 130 million documents; a billion have most of theirs shuffled.
MOST_PARTS_LOG2 = 16


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased, in UTF-8."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered.cast("binary"), 256)


def _places(key: Column, parts_log2: int) -> dict[str, Column]:
    """The filter part of a key and its two bits there."""
    h = F.xxhash64(key)
    first, second = (F.pmod(F.shiftrightunsigned(h, shift), F.lit(PART_BITS)) for shift in (0, 20))
    return {"_part": F.shiftrightunsigned(h, 64 - parts_log2), "_places": F.array(first, second)}


def _filter(keys: DataFrame, documents: int, set_by: int) -> tuple[DataFrame, int]:
    """The bits that at least ``set_by`` of the ``_key`` values set, by part, and log2 of the number of parts."""
    parts_log2 = min(MOST_PARTS_LOG2, max(1, math.ceil(math.log2(max(documents, 1) * BITS_PER_DOCUMENT / PART_BITS))))
    bits = keys.select(*(c.alias(n) for n, c in _places(F.col("_key"), parts_log2).items())).select("_part", F.explode("_places").alias("_place"))
    often = bits.groupBy("_part", "_place").agg(F.count("*").alias("_n")).where(F.col("_n") >= set_by)
    return kept(often.groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bitmap"))), parts_log2


def _probe(rows: DataFrame, key: str, found: tuple[DataFrame, int]) -> DataFrame:
    """``rows`` with ``_maybe``: false where the filter certainly lacks the row's key."""
    bitmaps, parts_log2 = found
    is_set = "(shiftright(int(conv(hex(substring(_bitmap, int(_places[{0}] div 8) + 1, 1)), 16, 10)), int(_places[{0}] % 8)) & 1) = 1"
    probed = rows.withColumns(_places(F.col(key), parts_log2)).join(F.broadcast(bitmaps), "_part", "left")
    both = F.coalesce(F.expr(is_set.format(0)) & F.expr(is_set.format(1)), F.lit(False))
    return probed.withColumn("_maybe", both).drop("_part", "_places", "_bitmap")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    ``keep_id`` is the largest id among the documents with an equal text.
    Rows that repeat an id and its text are counted each and marked alike.
    An empty table gives an empty result; other columns are ignored.
    """
    digests = kept(docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_digest")))
    total = digests.count()
    probed = _probe(digests, "_digest", _filter(digests.select(F.col("_digest").alias("_key")), total, set_by=2))
    single = probed.where("not _maybe").select("_id", "_digest", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = probed.where("_maybe").drop("_maybe")
    groups = maybe.groupBy("_digest").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"), F.count("*").alias("_n"))
    grouped = join_uneven(maybe, groups, "_digest", total)
    return single.unionByName(grouped).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: the one with the largest id.

    Equal ids are told apart by a hash of the other columns.  The rows that stay
    are found by ids and digests alone and marked in a second filter, so rows
    that go are dropped where they are read and their texts are not shuffled.
    """
    digest = text_digest(F.col(text_col)).alias("_digest")
    rank = F.struct(F.col(id_col).alias("id"), row_hash(docs).alias("hash")).alias("_rank")
    keys = kept(docs.select(digest, rank))
    total = keys.count()
    repeated = _filter(keys.select(F.col("_digest").alias("_key")), total, set_by=2)
    best = _probe(keys, "_digest", repeated).where("_maybe").groupBy("_digest").agg(F.max("_rank").alias("_rank"))
    staying = _filter(best.select(F.struct("_digest", "_rank").alias("_key")), total, set_by=1)

    probed = _probe(docs.select(F.struct("*").alias("_row"), rank, digest), "_digest", repeated)
    single = probed.where("not _maybe").select("_row")
    maybe = probed.where("_maybe").select("_row", "_rank", "_digest", F.struct("_digest", "_rank").alias("_key"))
    # The few others that pass the second filter by chance, and repeated rows, go here.
    chosen = _probe(maybe, "_key", staying).where("_maybe").groupBy("_digest").agg(F.max_by("_row", "_rank").alias("_row")).select("_row")
    return single.unionByName(chosen).select("_row.*")
