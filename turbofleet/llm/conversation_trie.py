"""The prefix trie of conversations, built from its deepest nodes up.

A node stands for a sequence of first turns; its members are the conversations
that start with it.  Truncation peeling finds the nodes: from the greatest
depth on, the conversations that end at a depth are merged with the nodes that
survive from the depth below it, every node loses its last turn, and nodes that
have become equal are regrouped.  Counts and sums over subtrees are carried
along, so that the pass which discovers the nodes also completes them.

Turns that only one conversation has reached need no merging.  They are set
aside first, so there are as many rounds as turns in the longest prefix that two
conversations share, however long a single one runs on.

Prefixes are told apart by 128 bits: the exclusive or of a hash of each turn and
its place.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turbofleet.llm.spread import join_uneven, kept
from turbofleet.llm.words import word_count

ROOT = "0" * 32
#: log2 of the range of conversation ids whose digits are joined before the hash of a node's list runs over them.
ID_RANGE_BITS = 14


def _prefixes(turns: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """(conv_id, depth, key, parent, words) of every turn, where ``key`` stands for all turns up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(order_col).alias("_order"),
        role.alias("_role"),
        F.xxhash64(F.lit(1), role, text).alias("_a"),
        F.xxhash64(F.lit(2), role, text).alias("_b"),
        word_count("text").alias("words"),
    )
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("_order"), "_role", "_a", "_b")
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def half(part: str) -> Column:
        return F.lpad(F.hex(F.bit_xor(F.xxhash64("depth", part)).over(so_far)), 16, "0")

    placed = rows.withColumn("depth", F.row_number().over(place)).withColumn("key", F.concat(half("_a"), half("_b")))
    return placed.select("conv_id", "depth", "key", F.lag("key", 1, ROOT).over(place).alias("parent"), "words")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) from (conv_id, key): the hash of each node's ascending ids, joined by commas.

    The ids are joined in ranges first, so that the one task which hashes a
    long list reads few rows and holds one range at a time.
    """

    def digest(batches):
        key = sha = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if sha is not None:
                        yield result(key, sha)
                    key, sha = row["key"], hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(row["ids"].encode())
        if sha is not None:
            yield result(key, sha)

    def result(key, sha):
        return pa.record_batch([pa.array([key]), pa.array([sha.hexdigest()])], ["key", "ends_sha256"])

    ranges = ends.groupBy("key", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInArrow(digest, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """One row for each node of the trie of ``turns`` (id, order, role, text).

    Columns: conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (childless nodes of its
    subtree), saved_tokens (words that the subtree's members need not repeat),
    ends_sha256 (hash of the members that end here).

    ``conversations`` lists ids that count even if they have no turns; they end
    at the root.  Turns are ordered by ``order_col``, null first; turns with
    equal places by role, then by a hash.  Null roles and texts are empty, turns
    without a conversation are left out, and other columns are ignored.  No
    conversation at all gives no node.
    """
    prefixes = kept(_prefixes(turns, id_col, order_col))
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id")))
    last = prefixes.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max_by("key", "depth").alias("key"))
    last = kept(ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("key", F.lit(ROOT)).alias("key")))

    # Turns that one conversation alone has reached are nodes already.
    reached = prefixes.groupBy("key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"))
    alone = kept(reached.where("n_convs = 1"))
    apart = alone.groupBy("conv_id").agg(F.count("*").cast("int").alias("apart"))
    joins = last.join(apart, "conv_id", "left").select("conv_id", "length", (F.col("length") - F.coalesce("apart", F.lit(0))).alias("joins"))
    shared = prefixes.join(joins.where("joins > 0"), "conv_id").where("depth <= joins")
    paths = shared.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "key", "words"))).alias("path"))
    goes_on = (F.col("length") > F.col("joins")).cast("long")
    entering = kept(
        joins.join(paths, "conv_id", "left").select(
            "joins", "conv_id", "path", F.lit(1).cast("long").alias("n_convs"), goes_on.alias("n_children"), goes_on.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")
        )
    )

    levels, surviving = [], None
    for depth in range(entering.agg(F.coalesce(F.max("joins"), F.lit(-1))).first()[0], -1, -1):
        ended = entering.where(F.col("joins") == depth).drop("joins")
        surviving = kept(_regroup(ended if surviving is None else ended.unionByName(surviving.withColumn("n_children", F.lit(1).cast("long")).drop("key", "parent", "depth")), depth))
        levels.append(surviving.drop("path"))
    tails = alone.join(last.select("conv_id", "length"), "conv_id").select(
        "conv_id", "depth", "key", "parent", "n_convs", (F.col("depth") < F.col("length")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")
    )
    nodes = reduce(DataFrame.unionByName, levels, tails)

    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n"))
    below = join_uneven(nodes.where("depth > 0"), parents, "parent", prefixes.count())
    linked = below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    no_end = F.lit(hashlib.sha256().hexdigest())
    return linked.join(_end_digests(last), "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_end).alias("ends_sha256")
    )


def _regroup(members: DataFrame, depth: int) -> DataFrame:
    """The nodes at ``depth`` of conversations that end there and of nodes that lost a turn.

    Each row carries the path of its smallest conversation, whose first
    ``depth`` turns are the node's own.
    """
    turn = F.get("path", F.lit(depth - 1))
    key = F.coalesce(turn["key"], F.lit(ROOT)) if depth else F.lit(ROOT)
    parent = F.coalesce(F.get("path", F.lit(depth - 2))["key"], F.lit(ROOT)) if depth > 1 else F.lit(ROOT)
    words = turn["words"] if depth else F.lit(0)
    grouped = members.groupBy(key.alias("key")).agg(
        F.min(F.struct("conv_id", "path")).alias("_first"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    )
    nodes = grouped.select("key", "_first.*", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    return nodes.withColumns(
        {"depth": F.lit(depth), "parent": parent, "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * words}
    )
