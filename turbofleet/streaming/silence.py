"""Engines that stop sending, and the sessions between their silences.

A session is an unbroken run of an engine's messages, by the broker's time.  It
ends once the whole topic has moved on by more than the longest silence allowed;
an alert is the end of a session.  Spark keeps the open session of each engine as
state and merges the messages of one task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turbofleet.operators.messages import decode_messages
from turbofleet.sources.storage import path_exists
from turbofleet.streaming.ingest import DEFAULT_TRIGGER, apply_trigger, check_checkpoint_pairing

LONGEST_SILENCE = "24 hours"
SILENCE_SCHEMA = T.StructType(
    [
        T.StructField("engine_id", T.IntegerType()),
        T.StructField("silent_since", T.TimestampType()),
        T.StructField("raised_at", T.TimestampType()),
    ]
)


def engine_sessions(messages: DataFrame, longest_silence: str = LONGEST_SILENCE) -> DataFrame:
    """(engine_id, started_at, ended_at, message_count) of each session, for a table or a stream of messages.

    Messages exactly ``longest_silence`` apart belong to one session.  Messages
    without a readable engine or a time belong to none.  A stream needs a
    watermark on ``timestamp`` and returns a session once it is over.
    """
    # A session window stays open up to its last message plus the gap, which is not part of it.
    gap = f"{longest_silence} 1 microsecond"
    decoded = decode_messages(messages, {}, keep=["timestamp"])
    # The engine is taken from the group and not from its key: else Spark would drop messages without
    # an engine before it looks at their times, and the topic would seem to stand still.
    sessions = decoded.groupBy(F.session_window("timestamp", gap).alias("session"), F.col("engine_id").alias("_key")).agg(
        F.max("engine_id").alias("engine_id"), F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("message_count")
    )
    return sessions.where(F.col("engine_id").isNotNull()).select("engine_id", "started_at", "ended_at", "message_count")


def start_silence_stream(
    messages: DataFrame,
    alerts_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    longest_silence: str = LONGEST_SILENCE,
    disorder: str = "0 seconds",
) -> StreamingQuery:
    """Start appending an alert to ``alerts_path`` whenever an engine has been silent for too long.

    Time is what the topic's newest message says, so an idle topic raises no
    alert.  ``disorder`` is how much later than newer ones a message may arrive:
    alerts wait for that long.  An engine that sends again keeps its alert, and
    its next silence raises another.
    """
    check_checkpoint_pairing(messages.sparkSession, alerts_path, checkpoint)
    over = engine_sessions(messages.withWatermark("timestamp", disorder), longest_silence)
    writer = (
        over.select("engine_id", F.col("ended_at").alias("silent_since"), F.current_timestamp().alias("raised_at"))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start()


def read_silence_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far; none when the folder is absent."""
    if not path_exists(spark, alerts_path):
        return spark.createDataFrame([], SILENCE_SCHEMA)
    return spark.read.schema(SILENCE_SCHEMA).parquet(alerts_path)
