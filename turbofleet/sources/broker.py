"""Message broker sources and sinks for the telemetry topic.

The streaming job reads any DataFrame with a binary or string ``value``
column, so the same transform runs on a Kafka subscription, on a folder of
recorded broker records (Parquet with the broker's columns), or on a batch
table.  Kafka needs the ``spark-sql-kafka-0-10`` connector matching the Spark
version on the classpath; the option builders here are plain dictionaries so
they can be checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.schemas import BROKER_RECORD_SCHEMA, DEFAULT_TOPIC
from turbofleet.sources.storage import file_source_path, has_children


def kafka_source_options(
    servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None
) -> dict[str, str]:
    """Options for ``readStream.format('kafka')``.

    ``latest`` (the default) skips messages already on the topic when the
    query first starts; a restart resumes from its checkpoint regardless.
    Use ``earliest`` for backfills.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_sink_options(servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Options for ``write.format('kafka')`` to the telemetry topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the telemetry topic as a stream of broker records.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a backfill over a
    long topic runs as a sequence of batches of known size.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_source_options(servers, topic, starting_offsets, max_offsets_per_trigger).items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every message that the topic holds now, as a table of broker records."""
    reader = spark.read.format("kafka")
    for k, v in kafka_source_options(servers, topic, "earliest", None).items():
        reader = reader.option(k, v)
    return reader.load()


def write_kafka(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish one keyless message per row of ``messages`` (a ``value`` column)."""
    writer = messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
    for k, v in kafka_sink_options(servers, topic).items():
        writer = writer.option(k, v)
    writer.save()


def read_recorded_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream broker records recorded as Parquet files (a folder or one file).

    Each new file is one unit of arrival; the file source tracks which files a
    query has consumed in its checkpoint, like offsets on a topic.
    """
    reader = spark.readStream.schema(BROKER_RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_source_path(spark, path))


def publish_to_folder(messages: DataFrame, path: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append messages to a recorded-topic folder in the broker record layout.

    Like a broker, every write task gets its own partition number (after the
    highest one already in the folder) and numbers its messages densely from
    offset 0, so (topic, partition, offset) stays unique across appends.
    Finding that highest number reads the folder's ``partition`` column, and
    two publishers appending at the same moment could pick the same numbers:
    a recorded topic has one publisher at a time (a broker has no such limit).
    """
    spark = messages.sparkSession
    base = 0
    if has_children(spark, path):
        last = spark.read.schema(BROKER_RECORD_SCHEMA).parquet(path).agg(F.max("partition")).first()[0]
        base = 0 if last is None else last + 1
    task = F.spark_partition_id().cast(T.LongType())
    out = messages.select(
        F.lit(topic).alias("topic"),
        (F.lit(base) + task).cast(T.IntegerType()).alias("partition"),
        # The id holds the task number above bit 33 and the row's position below it.
        (F.monotonically_increasing_id() - task * F.lit(2**33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )
    out.write.mode("append").parquet(path)
