"""Divert unreadable messages to their own folder while the stream runs.

The quarantine query is separate from the Silver query, with its own sink
folder and checkpoint, so either can be restarted or reset independently.
Quarantined rows keep the broker key (topic, partition, offset) and the
decoded payload text for inspection and replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turbofleet.operators.messages import quarantine_messages
from turbofleet.sources.storage import path_exists
from turbofleet.streaming.ingest import DEFAULT_TRIGGER, apply_trigger, check_checkpoint_pairing

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def start_quarantine_stream(
    messages: DataFrame, quarantine_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start appending unreadable messages to ``quarantine_path``."""
    check_checkpoint_pairing(messages.sparkSession, quarantine_path, checkpoint)
    writer = (
        quarantine_messages(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined messages; empty when the folder is absent."""
    if not path_exists(spark, quarantine_path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
