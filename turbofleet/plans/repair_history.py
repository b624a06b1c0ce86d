"""Add to the stored history what the topic has and the history lacks.

The history's own folder belongs to the ingest stream, whose log decides which
files readers see.  So added readings go to a folder beside it, which every
reader of the history reads too, and stored rows are never touched.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turbofleet.functions.labels import DEFAULT_RULES, Rule, anomaly_label
from turbofleet.operators.history import readings_not_stored
from turbofleet.operators.messages import KEY_COLUMNS, decode_messages
from turbofleet.schemas import CHANNELS, silver_schema
from turbofleet.sources.silver import read_silver, repairs_folder


def repair_history(
    messages: DataFrame, silver_path: str, repairs_path: str | None = None, rules: Sequence[Rule] = DEFAULT_RULES, channels: dict[str, str] | None = None
) -> DataFrame:
    """Store every reading of ``messages`` whose engine and cycle no stored row has; returns the rows added.

    ``messages`` are the topic's records as a table.  A reading sent several times
    is stored as sent last.  A second run adds nothing.  Don't run two repairs of
    one history at a time.  Gold kept by a stream does not read repairs: refresh
    Gold in full after one.  ``repairs_path`` is the folder beside the history
    unless another is named, which readers must then be told.
    """
    spark, channels = messages.sparkSession, channels or CHANNELS
    target = repairs_path or repairs_folder(silver_path)
    stored = read_silver(spark, silver_path, missing_ok=False, channels=channels, repairs_path=target)
    added = readings_not_stored(decode_messages(messages, channels, keep=["timestamp", *KEY_COLUMNS]), stored)
    now = F.timestamp_micros(F.lit(time.time_ns() // 1000))
    schema = silver_schema(channels)
    added.withColumns({"anomaly_status": anomaly_label(rules), "processed_at": now}).select(*schema.fieldNames()).write.mode("append").parquet(target)
    return spark.read.schema(schema).parquet(target).where(F.col("processed_at") == now)
