"""One alert when an engine first reaches WARNING and one when it reaches CRITICAL.

Each task first counts the anomalies of its own messages, so an engine that
sends a large share of them costs a few rows.  The totals and the level already
reported are kept as Spark state for each engine.  Checkpoint and file sink
together store every alert exactly once, also across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from turbofleet.functions.grading import DEFAULT_POLICY, GradePolicy
from turbofleet.functions.labels import DEFAULT_RULES, Rule, is_anomaly
from turbofleet.functions.numeric import round_half_up
from turbofleet.operators.messages import decode_messages
from turbofleet.schemas import CRITICAL, WARNING
from turbofleet.sources.storage import path_exists
from turbofleet.streaming.ingest import DEFAULT_TRIGGER, apply_trigger, check_checkpoint_pairing

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("engine_id", T.IntegerType()),
        T.StructField("alert_level", T.StringType()),
        T.StructField("raised_at", T.TimestampType()),
    ]
)


def _count_anomalies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby("engine_id", as_index=False).sum()


def health_alerts(messages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, policy: GradePolicy = DEFAULT_POLICY) -> DataFrame:
    """The alerts of a message stream; messages without a readable engine raise none."""

    def new_alerts(key: tuple, counted: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        anomalies, hot, reported = state.get if state.exists else (0, 0, 0)
        for rows in counted:
            anomalies += int(rows["anomalies"].sum())
            hot += int(rows["hot"].sum())
        critical = anomalies > policy.critical_above
        level = 2 if critical else int(anomalies > policy.warning_above or hot > 0)
        state.update((anomalies, hot, max(level, reported)))
        levels = [WARNING, CRITICAL][reported:level]
        yield pd.DataFrame({"engine_id": pd.Series([key[0]] * len(levels), dtype="int32"), "alert_level": pd.Series(levels, dtype="object")})

    hot = F.coalesce(round_half_up(F.col("temperature_sensor")) > policy.max_temperature_above, F.lit(False))
    readings = decode_messages(messages, keep=[]).where(F.col("engine_id").isNotNull())
    marked = readings.select("engine_id", is_anomaly(rules).cast("long").alias("anomalies"), hot.cast("long").alias("hot"))
    counted = marked.mapInPandas(_count_anomalies, marked.schema)
    alerts = counted.groupBy("engine_id").applyInPandasWithState(
        new_alerts, "engine_id int, alert_level string", "anomalies long, hot long, reported int", "append", GroupStateTimeout.NoTimeout
    )
    return alerts.withColumn("raised_at", F.current_timestamp())


def start_alerts_stream(
    messages: DataFrame,
    alerts_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    rules: Sequence[Rule] = DEFAULT_RULES,
    policy: GradePolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start appending new alerts to ``alerts_path``."""
    check_checkpoint_pairing(messages.sparkSession, alerts_path, checkpoint)
    writer = (
        health_alerts(messages, rules, policy)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, trigger).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far; none when the folder is absent."""
    if not path_exists(spark, alerts_path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
