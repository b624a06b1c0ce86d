"""Helpers for joins and intermediate results whose keys may be very uneven."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbofleet.sources.storage import shared_work_root

#: A key with more than this part of all rows is crowded; so there are at most as many crowded keys.
CROWDED_PART = 1000


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's checkpoint folder."""
    shared_work_root(df.sparkSession)
    return df.checkpoint()


def row_hash(df: DataFrame) -> Column:
    """A hash of a row's columns, but for maps, which have no order."""
    return F.xxhash64(*(F.col(f"`{f.name}`") for f in df.schema.fields if "map<" not in f.dataType.simpleString()))


def join_uneven(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row for each ``key`` and, in ``_n``, how many rows hold it.

    A key may hold a large share of the ``total`` rows.  There can only be few
    such keys, so their part of ``lookup`` is broadcast and their rows stay
    where they are; only the others are shuffled.  ``rows`` is read twice.
    """
    crowded = F.col("_n") > max(total // CROWDED_PART, 1000)
    few = F.broadcast(lookup.where(crowded))
    others = rows.join(few.select(key), key, "left_anti").join(lookup.where(~crowded), key)
    return rows.join(few, key).unionByName(others).drop("_n")
