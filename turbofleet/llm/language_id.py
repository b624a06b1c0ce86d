"""Language identification by compression.

For each language a piece of its text serves as a raw-content dictionary for
zstandard.  A text is encoded with each dictionary; the language whose
dictionary gives the fewest bytes is the one it resembles most.  Where the best
two are nearly as good, the margin between them is narrow and the text can be
rejected.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL = 3
#: Texts shorter than this many bytes are encoded in several rotations, as whole bytes are too coarse for them.
SHORT_TEXT, ROTATIONS = 400, 8
#: Longer texts are encoded in blocks of this many bytes, each with the dictionary anew: a dictionary only helps with what follows it closely.
BLOCK = 128 * 1024


def letters_only(text: Column) -> Column:
    """The text in lower case with everything but letters as single spaces; empty without letters."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " "))


def _filling_excerpt(lengths: list[int], wanted: int) -> int:
    """The shortest excerpt with which texts of these lengths give ``wanted`` characters together, if they have them."""
    for i, length in enumerate(sorted(lengths)):
        share = -(-wanted // (len(lengths) - i))
        if length >= share:
            return share
        wanted -= length
    return max(lengths, default=0)


def learn_dictionaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", dictionary_bytes: int = 256 * 1024, excerpt: int = 1000) -> dict[str, bytes]:
    """A dictionary for each value of ``lang_col``, most frequent language first.

    Learning takes a sample of rows, spread by the hash of their ids, that is
    large enough to fill ``dictionary_bytes`` for each language, however many
    rows there are.  Each gives ``excerpt`` characters from a place in its text
    that its id draws, so that no document fills a dictionary alone.  Where
    that leaves a language's dictionary unfilled, its excerpts are as much
    longer as it takes, up to whole texts.  Rows without a language or without
    letters teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    wanted = max(4 * dictionary_bytes // excerpt, 100)
    rate = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, wanted / n))))
    draw, place = (F.shiftrightunsigned(F.xxhash64(id_col, *more), 11) / F.lit(float(1 << 53)) for more in ((), (F.lit(1),)))
    drawn = labelled.where(draw < F.element_at(rate, F.col(lang_col)))
    sample = drawn.select(F.col(lang_col).alias("lang"), draw.alias("draw"), place.alias("place"), letters_only(F.col(text_col)).alias("text")).where("text <> ''")
    lengths: dict[str, list[int]] = {}
    for lang, length in sample.select("lang", F.length("text")).collect():
        lengths.setdefault(lang, []).append(length)
    if not lengths:
        return {}
    longest = F.create_map(*(F.lit(x) for lang, own in lengths.items() for x in (lang, max(excerpt, _filling_excerpt(own, dictionary_bytes)))))
    cut = F.element_at(longest, F.col("lang"))
    start = F.floor(F.col("place") * (F.greatest(F.length("text") - cut, F.lit(0)) + 1)).cast("int") + 1
    texts: dict[str, list[str]] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in sorted(sample.select("lang", "draw", F.substr("text", start, cut).alias("text")).distinct().collect(), key=lambda r: (r.draw, r.text)):
        texts[row.lang].append(row.text)
    return {lang: " ".join(rows).encode()[:dictionary_bytes] for lang, rows in texts.items() if rows}


@cache
def _encoder(dictionary: bytes) -> zstandard.ZstdCompressor:
    """One for each dictionary and worker process."""
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)


def _parts(text: bytes) -> list[bytes]:
    """What is encoded of a text: a short one begun at each of its first words in turn, a longer one in blocks."""
    if len(text) > BLOCK:
        return [text[at : at + BLOCK] for at in range(0, len(text), BLOCK)]
    out, at = [text], 0
    while len(text) < SHORT_TEXT and len(out) < ROTATIONS:
        at = text.find(b" ", at) + 1
        if not at:
            break
        out.append(text[at:] + b" " + text[: at - 1])
    return out


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """struct(lang, margin) of each text.

    ``margin`` is the share of bytes that the best dictionary saves over the
    second best, from 0 to 1 (1 with one language only), and doesn't shrink as
    texts grow.  Ties go to the
    language that comes first in ``dictionaries``.  A text that is null or has
    no letter, and any text when nothing was learned, is ``und`` with 0.
    """

    @F.arrow_udf("struct<lang: string, margin: double>")
    def of(texts: pa.Array) -> pa.Array:
        encoders = [_encoder(d) for d in dictionaries.values()]
        names = list(dictionaries)
        langs, margins = [], []
        for value in texts:
            letters = value.as_buffer().to_pybytes()
            if not letters or not names:
                langs.append(UNKNOWN)
                margins.append(0.0)
                continue
            parts = _parts(letters)
            sizes = [sum(len(e.compress(p)) for p in parts) for e in encoders]
            best = int(np.argmin(sizes))
            others = [s for i, s in enumerate(sizes) if i != best]
            langs.append(names[best])
            margins.append(1 - sizes[best] / min(others) if others else 1.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(margins, pa.float64())], ["lang", "margin"])

    return of(letters_only(text).cast("binary"))


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", min_margin: float = 0.002) -> DataFrame:
    """``docs`` without those whose language can't be told: texts without letters and those with a narrower margin."""
    found = identify(F.col(f"_row.{text_col}"), learn_dictionaries(docs, id_col, text_col, lang_col))
    rows = docs.select(F.struct("*").alias("_row")).withColumn("_found", found)
    return rows.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.margin") >= min_margin)).select("_row.*")
