"""Incrementally maintained aggregates over the message stream.

* ``start_engine_health_stream`` keeps the per-engine health summary up to
  date: Spark's stateful streaming aggregation holds one state row per engine
  (counts, extremes, exact decimal means, non-finite tallies) in the
  checkpointed state store.  Partial aggregation runs before the state shuffle,
  so a hot engine sends one row per task per batch.
* ``start_label_totals_stream`` keeps a fleet-wide count per label.

Both restart from their checkpoints without double counting, and both keep an
ordinary table (see ``streaming.kept_table``).  For large fleets, set the
RocksDB state store provider (``turbofleet.session`` does).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turbofleet.functions.grading import DEFAULT_POLICY, GradePolicy
from turbofleet.functions.labels import DEFAULT_RULES, Rule, anomaly_label
from turbofleet.operators.messages import decode_messages
from turbofleet.operators.summary import finish_summary, grade, labelled_channels, summary_aggregates
from turbofleet.schemas import GOLD_SCHEMA
from turbofleet.sources.storage import path_exists
from turbofleet.streaming.ingest import DEFAULT_TRIGGER
from turbofleet.streaming.kept_table import keep_table, settings_text

# The streamed health summary: Gold without processing-time columns.
STREAM_HEALTH_SCHEMA = T.StructType(
    [f for f in GOLD_SCHEMA.fields if f.name not in ("last_processed_at", "analytics_updated_at")]
)
LABEL_TOTALS_SCHEMA = T.StructType(
    [T.StructField("anomaly_status", T.StringType()), T.StructField("reading_count", T.LongType())]
)


def engine_health_updates(messages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Streaming aggregate of the summary parts per engine (not yet finished)."""
    readings = labelled_channels(decode_messages(messages, keep=[]), rules, with_freshness=False)
    return readings.groupBy("engine_id").agg(*summary_aggregates(with_freshness=False))


def finish_engine_health(policy: GradePolicy = DEFAULT_POLICY):
    """The per-batch step that turns state rows into graded summary rows."""
    def finish(parts: DataFrame) -> DataFrame:
        graded = grade(finish_summary(parts, with_freshness=False), policy)
        return graded.select(*[F.col(f.name).cast(f.dataType) for f in STREAM_HEALTH_SCHEMA.fields])

    return finish


def start_engine_health_stream(
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    rules: Sequence[Rule] = DEFAULT_RULES,
    policy: GradePolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start the stateful per-engine health stream, which keeps the table at ``output_path``."""
    return keep_table(engine_health_updates(messages, rules), finish_engine_health(policy), output_path, checkpoint, trigger, settings_text(rules, policy))


def read_engine_health(spark: SparkSession, output_path: str) -> DataFrame:
    """The current streamed health summary, one row per engine."""
    return _read(spark, output_path, STREAM_HEALTH_SCHEMA)


def label_total_updates(messages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Streaming count of readings per current label."""
    readings = decode_messages(messages, keep=[])
    return readings.groupBy(anomaly_label(rules).alias("anomaly_status")).agg(
        F.count(F.lit(1)).alias("reading_count")
    )


def start_label_totals_stream(
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Start the running label totals stream, which keeps the table at ``output_path``."""
    return keep_table(label_total_updates(messages, rules), lambda totals: totals, output_path, checkpoint, trigger, settings_text(rules))


def read_label_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The current label totals."""
    return _read(spark, output_path, LABEL_TOTALS_SCHEMA)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
