"""Gold: one health row per engine, replaced on every refresh.

``write_gold`` writes the new table beside the old one and swaps them when it is
complete, so a failed write leaves the old Gold.  Between the two renames
readers may find no folder: ``read_gold`` treats that as empty for the views,
``verify_gold`` as a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbofleet.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from turbofleet.sources.storage import path_exists, swap_table


def read_gold(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Every Gold row under the fixed schema; empty if absent and ``missing_ok``."""
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], GOLD_SCHEMA)
        raise FileNotFoundError(f"Gold folder not found: {path}")
    return spark.read.schema(GOLD_SCHEMA).parquet(path)


def write_gold(gold: DataFrame, path: str, require_rows: bool = False) -> None:
    """Replace the Gold table with ``gold`` (17 columns, schema order).

    With ``require_rows`` an empty result fails and leaves the old Gold.

    Only a previous Gold table is replaced: a folder holding anything else
    is left alone and the write fails, so a wrong path cannot wipe other data.
    """
    spark = gold.sparkSession
    swap_table(gold.select(*GOLD_COLUMNS), path, lambda written: verify_gold(spark, written) if require_rows else None)


def verify_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read Gold back and return its row count; fail when missing or empty."""
    gold = read_gold(spark, path, missing_ok=False)
    counted = gold.agg(F.count(F.lit(1)).alias("gold_rows"))
    rows = counted.first()["gold_rows"]
    if rows == 0:
        raise ValueError(f"Gold at {path} holds no rows")
    return counted.sparkSession.createDataFrame([(rows,)], "gold_rows bigint")
