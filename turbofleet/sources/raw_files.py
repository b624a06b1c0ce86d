"""Scan raw cycle text files into (file_name, line_no, line) rows.

Spark's text source splits large files across tasks and does not expose line
numbers.  Line numbers are rebuilt without moving any file through one task:
each split is identified by its file and start offset (the hidden ``_metadata``
columns), ``monotonically_increasing_id`` numbers rows within a split in read
order, and a small per-split count table (one row per split) turns the
within-split position into a file-wide line number.  This takes a second scan,
so callers that need no line numbers can leave them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turbofleet.sources.storage import new_work_dir


def read_cycle_files(spark: SparkSession, paths: Sequence[str] | str, numbered: bool = True) -> DataFrame:
    """One row per physical line of each file, blank lines included; ``line_no`` is NULL unless ``numbered``."""
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    if not numbered:
        return raw.select("file_name", F.lit(None).cast("long").alias("line_no"), "line")
    splits = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "_path", "_block", "_first", "_offset"
    )
    # Once stored, Spark knows the table's size and sends it to the lines if it is small.
    stored = new_work_dir(spark, "line-offsets")
    splits.write.parquet(stored)
    return (
        raw.join(spark.read.parquet(stored), ["_path", "_block"])
        .select(
            "file_name",
            # A long: a single very large file can hold more than 2^31 lines.
            (F.col("_row") - F.col("_first") + F.col("_offset") + 1).alias("line_no"),
            "line",
        )
    )
