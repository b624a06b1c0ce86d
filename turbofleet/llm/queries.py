"""Ready-to-run jobs over a folder of corpus tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turbofleet.llm import chat_format, conversation_repair, exact_dedup, language_id, mixing, ngram_lm, packing, simhash, token_counts, toxicity, url_filter, vector_search

from turbofleet.sources.storage import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of them stays."""
    return exact_dedup.mark_copies(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix weighted 1, 2, 3 by source takes."""
    plan = mixing.plan_copies(_table(spark, data_dir, "documents"), weights=(1, 2, 3), max_repeats=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer, end_id=2, capacity=4096)
    return pieces.select("doc_id", "start", F.size("ids").cast("long").alias("length"), ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of token ids as little-endian 32-bit integers."""
    return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids], pa.int64())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x).cast("double")))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5, "vec_id", "vector")
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be fetched, by the listed rules and by what is mined from them."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    learned = language_id.learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), learned).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = ngram_lm.train(docs.where(~held_out), new_work_dir(spark, "text-model"))
    return ngram_lm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def chat_digests(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """What the training windows of conversations hold, read back from the formatted texts.

    One row per conversation: its turns and their digest, the text under the
    loss mask and its digest, and the characters of all its windows.
    """

    def read(batches):
        conv = turns_hash = None
        for batch in batches:
            for row in batch.to_pylist():
                if conv is None or row["window"] == 0:
                    if conv is not None:
                        yield result(conv, turns_hash, loss_hash, sizes)
                    conv, turns_hash, loss_hash, sizes = [row["conv_id"]], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, text in chat_format.read_turns(row["text"][row["new_from"] :]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    sizes[0] += 1
                for span in row["loss"]:
                    text = chat_format.unescape(row["text"][span["start"] : span["stop"]])
                    loss_hash.update(text.encode())
                    sizes[1] += len(text)
                sizes[2] += len(row["text"])
        if conv is not None:
            yield result(conv, turns_hash, loss_hash, sizes)

    def result(conv, turns_hash, loss_hash, sizes):
        values = (conv[0], sizes[0], turns_hash.hexdigest(), sizes[1], loss_hash.hexdigest(), sizes[2])
        return pa.record_batch([pa.array([v]) for v in values], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    windows = chat_format.format_chats(turns, tokenizer_path)
    return windows.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def repair_audit(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations`` (conv_id) and how it is repaired.

    One row per id: missing places, blank, repeated and truncated turns, pairs of
    roles that can't follow each other, the cost and the initials of the edits,
    and a digest of the repaired turns.  An id without turns has zeros.
    """

    def read(batches):
        conv = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["step"] == 0:
                    if conv is not None:
                        yield result(conv, cost, edits, repaired)
                    conv, cost, edits, repaired, mark = row["conv_id"], 0, [], hashlib.sha256(), ""
                cost += row["cost"]
                edits.append(row["edit"])
                if row["edit"] != "D":
                    repaired.update(f"{mark}{row['role']}:{row['text']}".encode())
                    mark = "\n"
        if conv is not None:
            yield result(conv, cost, edits, repaired)

    def result(conv, cost, edits, repaired):
        values = (conv, cost, "".join(edits), repaired.hexdigest())
        return pa.record_batch([pa.array([v]) for v in values], ["conv_id", "cost", "audit", "repaired_sha256"])

    places = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in (conversation_repair.BLANK, conversation_repair.DUPLICATE, conversation_repair.TRUNCATED)]
    found = conversation_repair.mark_faults(turns).groupBy("conv_id").agg(places.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    repaired = conversation_repair.repair(turns).mapInArrow(read, "conv_id long, cost long, audit string, repaired_sha256 string")
    nothing = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").join(repaired, "conv_id", "left").fillna(nothing)
