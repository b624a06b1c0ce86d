"""Prepare a corpus for training: from raw documents to packed token sequences.

The stages run in turn; each one's result is stored before the next reads it.
``run(spark, data_dir)`` applies them to ``data_dir``'s documents (doc_id,
text, lang, source, n_chars).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from turbofleet.llm import exact_dedup, language_id, mixing, packing, simhash
from turbofleet.sources.storage import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mix(docs, weights=(1, 2, 3), max_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer, end_id=2, capacity=4096)


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stored = new_work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
