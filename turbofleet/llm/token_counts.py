"""Token counts of documents without tokenizing every document.

A pre-token is a word between ASCII white space.  Its pieces are counted once
for each distinct pre-token of the corpus.  These counts then meet the
pre-tokens of every document and are summed by document; no ids are stored.

A few pre-tokens make up most of all text, so the most frequent ones, up to a
fixed number, are broadcast and summed where the documents are read.  Only the
other ones are shuffled to be joined with their counts.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turbofleet.llm.spread import kept
from turbofleet.llm.word_pieces import read_definition, split_words, tokenizer

#: Most pre-tokens that are broadcast, which takes about 20 MB.
FREQUENT_PRETOKENS = 250_000
#: Distinct pre-tokens after which a task hands on what it has counted, which bounds its memory.
COUNTED_PRETOKENS = 300_000
#: Rows that a task hands on at a time.
BATCH_ROWS = 50_000


def _occurrences(batches):
    """How often each pre-token occurs in a task's documents."""
    found: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(1):
            found.update(split_words(text.as_buffer().to_pybytes()))
            if len(found) >= COUNTED_PRETOKENS:
                yield _counted(found)
                found = Counter()
    yield _counted(found)


def _counted(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["pretoken", "n"])


def _key(doc: pa.Scalar, content: bytes) -> tuple[int, int]:
    """A document's key, from its id and text alone, so that it is the same whenever a task runs again."""
    digest = blake2b(content, digest_size=16)
    digest.update(b"\0" + repr(doc.as_py()).encode())
    made = digest.digest()
    return int.from_bytes(made[:8], "little", signed=True), int.from_bytes(made[8:], "little", signed=True)


class _Frequent(dict):
    """Pieces of the frequent pre-tokens; notes the others and gives 0 for them."""

    def __init__(self, pieces: dict[bytes, int]):
        super().__init__(pieces)
        self.others: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.others.append(word)
        return 0


def _most_frequent(counted: DataFrame) -> dict[bytes, int]:
    """Pieces of the pre-tokens that occur 2^k times or more, for the least k that leaves few enough."""
    levels = dict(counted.groupBy(F.floor(F.log2("n")).alias("level")).count().collect())
    lowest, total = 64, 0
    for level in sorted(levels, reverse=True):
        total += levels[level]
        if total > FREQUENT_PRETOKENS:
            break
        lowest = level
    if lowest == 64:
        return {}
    return {bytes(word): pieces for word, pieces in counted.where(F.floor(F.log2("n")) >= lowest).select("pretoken", "pieces").collect()}


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_bytes, n_tokens), as the tokenizer's library counts whole texts.

    The tokenizer is a ``tokenizers`` JSON file that drops white space.  No
    begin or end tokens are added; special tokens spelled out in a text count
    as the library takes them.  A null or empty text has no tokens.  Ids may
    repeat or be missing.  Other columns are ignored.
    """
    definition = read_definition(tokenizer_path)

    def pieces(batches):
        made = tokenizer(definition)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            counts = [len(e) for e in made.encode_batch_fast(texts, add_special_tokens=False)]
            yield pa.record_batch([*batch.columns, pa.array(counts, pa.int64())], ["pretoken", "n", "pieces"])

    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    occurring = texts.mapInArrow(_occurrences, "pretoken binary, n long").groupBy("pretoken").agg(F.sum("n").alias("n"))
    counted = kept(occurring.mapInArrow(pieces, "pretoken binary, n long, pieces long"))
    frequent = docs.sparkSession.sparkContext.broadcast(_most_frequent(counted))

    def frequencies(batches):
        """A document's row with the tokens of its frequent pre-tokens, and one for each of its others."""
        known = _Frequent(frequent.value)
        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                content = text.as_buffer().to_pybytes()
                tokens = sum(map(known.__getitem__, split_words(content)))
                key = _key(doc, content)
                # A join key of its own that no pre-token has: none holds white space.
                rows.append((b" %d" % len(rows), *key, doc, 0, len(content), tokens))
                rows += ((word, *key, None, n, 0, 0) for word, n in Counter(known.others).items())
                known.others.clear()
                if len(rows) >= BATCH_ROWS:
                    yield table(rows, batch.column(0).type)
                    rows = []
        if rows:
            yield table(rows, batch.column(0).type)

    def table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [pa.binary(), pa.int64(), pa.int64(), id_type, pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["pretoken", "key", "key_2", "_id", "n", "n_bytes", "n_tokens"]
    kind = texts.schema["_id"].dataType.simpleString()
    held = texts.mapInArrow(frequencies, f"pretoken binary, key long, key_2 long, _id {kind}, n long, n_bytes long, n_tokens long")
    joined = held.join(counted.select("pretoken", "pieces"), "pretoken", "left")
    tokens = F.col("n_tokens") + F.col("n") * F.coalesce("pieces", F.lit(0))
    own = F.col("n") == 0  # the row that each document has beside those of its words
    sums = joined.groupBy("key", "key_2").agg(
        F.first("_id", ignorenulls=True).alias("_id"), F.count_if(own).alias("copies"), F.sum("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens")
    )
    # Documents alike in id and text share a key and its sums; each gets its row again.
    each = sums.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return each.select(F.col("_id").alias(id_col), F.expr("n_bytes div copies").alias("n_bytes"), F.expr("n_tokens div copies").alias("n_tokens"))
