"""Readers for the pipeline's tables as stored in one folder of Parquet files.

A data folder holds each table as ``<folder>/<name>.parquet``:

* ``cycle_text_lines`` — raw cycle files, one row per physical line
  (file_name, line_no, line);
* ``telemetry_messages`` — the message topic as a broker source delivers it
  (topic, partition, offset, timestamp, value);
* ``processed_readings`` — the accumulated Silver history.

Readers never infer schemas: Silver is read with its fixed schema so that NaN,
NULL and types are exactly what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turbofleet.schemas import BROKER_RECORD_SCHEMA
from turbofleet.sources.silver import read_silver

CYCLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CYCLE_TEXT_LINES = "cycle_text_lines"
TELEMETRY_MESSAGES = "telemetry_messages"
PROCESSED_READINGS = "processed_readings"


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_cycle_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cycle lines: (file_name, line_no, line)."""
    return spark.read.schema(CYCLE_LINES_SCHEMA).parquet(table_path(folder, CYCLE_TEXT_LINES))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message topic as a batch DataFrame with the broker record columns."""
    return spark.read.schema(BROKER_RECORD_SCHEMA).parquet(table_path(folder, TELEMETRY_MESSAGES))


def read_processed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored Silver history under its fixed schema."""
    return read_silver(spark, table_path(folder, PROCESSED_READINGS), missing_ok=False)


def processed_readings_path(folder: str) -> str:
    """Path of the stored Silver history in a data folder."""
    return table_path(folder, PROCESSED_READINGS)


def messages_path(folder: str) -> str:
    """Path of the recorded message topic in a data folder."""
    return table_path(folder, TELEMETRY_MESSAGES)
