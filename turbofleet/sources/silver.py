"""Silver: the append-only per-reading history written by the stream.

Two ways to open it:

* ``read_silver`` is lenient, for monitoring views: a missing folder or one
  without data gives zero rows with the fixed schema.
* ``require_silver`` is the quality gate in front of Gold: a missing folder
  raises ``FileNotFoundError``; no data files, only the sink's metadata log,
  or no rows raise ``ValueError``.  Nothing downstream runs before it passes.

Readings added by a repair lie in a folder beside Silver, and both readers
include them.  Silver is always read with its explicit schema: an idle streaming sink holds
only ``_spark_metadata``, from which no schema can be inferred.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from turbofleet.schemas import CHANNEL_NAMES, silver_schema
from turbofleet.sources.storage import path_exists


def repairs_folder(path: str) -> str:
    """Where repairs of the Silver at ``path`` are kept."""
    return f"{path.rstrip('/')}.repairs"


def read_silver(
    spark: SparkSession, path: str, missing_ok: bool = True, channels: Iterable[str] = CHANNEL_NAMES, repairs_path: str | None = None
) -> DataFrame:
    """Every Silver row under the fixed schema; empty if absent and ``missing_ok``.

    ``channels`` names those that the ingest was told to keep, and
    ``repairs_path`` the folder of added readings if it is not the usual one.
    """
    schema = silver_schema(channels)
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"Silver folder not found: {path}")
    stored = spark.read.schema(schema).parquet(path)
    added = repairs_path or repairs_folder(path)
    return stored.union(spark.read.schema(schema).parquet(added)) if path_exists(spark, added) else stored


def require_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows, or an error before anything downstream is touched."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"Silver folder not found: {path}. Start the ingest stream first.")
    silver = read_silver(spark, path)
    if silver.isEmpty():
        raise ValueError(f"Silver at {path} holds no rows. Stream some telemetry before refreshing Gold.")
    return silver
