"""Mixing sources to target weights.

Each source's share of the mix follows its weight, but no source is repeated
more than ``max_repeats`` times: what a small source cannot give is shared out
again among the others by weight.  From its target follows a repetition rate;
every document is emitted floor(rate) times, plus once more with a probability
of the remaining fraction.  That draw hashes the document's id and a seed, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turbofleet.llm.spread import join_uneven, kept
from turbofleet.llm.words import word_count

#: Sources up to this number are broadcast, which reads the documents once; with more of them, only the crowded ones are.
BROADCAST_SOURCES = 10_000


def source_targets(docs: DataFrame, source_col: str = "source", text_col: str = "text", weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """Per source: (source, source_size, target) in words, and its documents in ``_n``.

    Sources in code-point order, null last, take ``weights`` in turn.  The
    targets add up to the size of all documents.
    """
    sizes = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sizes = kept(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n")))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place - 1, F.lit(len(weights))).cast("int") + 1)
    # From the source that fills up first: with all before it full, the others share the rest at one level for each unit of weight.
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("all_words") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())["level"]
    return levels.select("source", "_n", "source_size", F.least(level * F.col("weight"), F.col("most")).alias("target"))


def _rated(docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: tuple[float, ...], max_repeats: float, seed: int) -> DataFrame:
    """Each document as ``_row`` with its ``_id``, ``_of`` (its source's size and target) and ``_copies``."""
    targets = kept(source_targets(docs, source_col, text_col, weights, max_repeats))

    def key(source: Column) -> Column:
        """A null source joins as a key of its own, apart from every text."""
        return F.when(source.isNull(), F.lit("n")).otherwise(F.concat(F.lit("s"), source))

    lookup = targets.select(key(F.col("source")).alias("_source"), "_n", F.struct("source_size", "target").alias("_of"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), key(F.col(source_col)).alias("_source"))
    sources, documents = targets.agg(F.count("*"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    if sources <= BROADCAST_SOURCES:
        joined = rows.join(F.broadcast(lookup), "_source")
    else:
        joined = join_uneven(rows, lookup, "_source", documents)
    rate = F.when(F.col("_of.source_size") > 0, F.col("_of.target") / F.col("_of.source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_id")), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")
    return joined.withColumn("_copies", copies.cast("int"))


def plan_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """One row per document: (id, size, source_size, target, copies).

    ``size`` counts the words of its text, ``copies`` how often the mix takes
    it.  A source without words has the target 0 and is not taken.  Repeated
    rows of one id share their draw.
    """
    rated = _rated(docs, id_col, source_col, text_col, weights, max_repeats, seed)
    size = word_count(F.col(f"_row.{text_col}")).alias("size")
    return rated.select(F.col("_id").alias(id_col), size, "_of.source_size", "_of.target", F.col("_copies").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: whole rows of ``docs``, each as often as the mix takes it."""
    rated = _rated(docs, id_col, source_col, text_col, weights, max_repeats, seed)
    return rated.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("_row.*")
