"""Message stream -> labelled Silver rows, appended to Parquet.

The transform is stateless and narrow (decode, project, label, stamp), so
each micro-batch is one pipelined stage with no shuffle.  The file sink and
the checkpoint together give exactly-once output: a restart resumes after the
last committed batch without losing or repeating messages.

Silver and its checkpoint are a pair.  A new checkpoint over a Silver folder
that already has a sink log would silently drop the new rows (the sink has
already logged those batch ids), so starting that way is refused.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from turbofleet.functions.labels import DEFAULT_RULES, Rule, anomaly_label
from turbofleet.operators.messages import decode_messages
from turbofleet.schemas import CHANNELS, silver_schema
from turbofleet.sources.storage import list_children, new_work_dir

AVAILABLE_NOW = "available-now"
DEFAULT_TRIGGER = "5 seconds"
#: Repeated readings are recognised however long ago the first one came.
ANY_TIME = "any time"
#: The broker's columns that together identify a message.
MESSAGE_ID = ["topic", "partition", "offset"]
#: Rows that the console preview prints of each micro-batch, beside their number.
PREVIEW_ROWS = 20


def to_silver(
    messages: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    channels: dict[str, str] | None = None,
    replays_within: str | None = None,
) -> DataFrame:
    """Silver rows of a message stream (or table): one per message, or one per reading.

    ``processed_at`` is the micro-batch time, shared by the whole batch.  With
    ``replays_within``, a message whose engine and cycle were already seen is left
    out: ever (``ANY_TIME``), or in the given interval before, such as ``7 days``.
    Messages without an engine or a cycle can't be known as repeats and all stay.
    """
    channels = channels or CHANNELS
    readings = decode_messages(messages, channels, keep=[] if replays_within is None else MESSAGE_ID)
    silver = readings.withColumn("anomaly_status", anomaly_label(rules)).withColumn("processed_at", F.current_timestamp())
    if replays_within is not None:
        silver = _without_replays(silver, replays_within)
    return silver.select(*silver_schema(channels).fieldNames())


def _without_replays(readings: DataFrame, within: str) -> DataFrame:
    """Each (engine, cycle) once, by state that is spread over the cluster by both.

    The interval runs by the time of processing, not by the broker's: a reading
    that arrives very late is then still new and not dropped as too old.
    """
    unknown = F.col("engine_id").isNull() | F.col("cycle").isNull()
    keyed = readings.withColumn("_message", F.when(unknown, F.struct(*MESSAGE_ID)))
    keys = ["engine_id", "cycle", "_message"]
    if within == ANY_TIME:
        return keyed.dropDuplicates(keys)
    return keyed.withWatermark("processed_at", within).dropDuplicatesWithinWatermark(keys)


def apply_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``available-now`` processes what is there and stops; otherwise a processing-time interval."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _latest_batch_id(spark: SparkSession, log_dir: str) -> int | None:
    """Highest batch id among a streaming log's entries (``7``, ``9.compact``, ...)."""
    ids = []
    for name in list_children(spark, log_dir):
        head = name.split(".", 1)[0]
        if head.isdigit():
            ids.append(int(head))
    return max(ids) if ids else None


def check_checkpoint_pairing(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Refuse a checkpoint that is not the sink folder's own.

    The file sink logs every batch it commits; a checkpoint logs each batch's
    offsets before the sink commits it.  So the checkpoint that belongs to a
    sink has logged at least as many batches as the sink.  A new checkpoint,
    or one that never got as far, would restart at batch ids the sink has
    already logged, and the sink would silently drop those rows.  A paired
    checkpoint that died between the sink's commit and its own still passes
    and resumes.
    """
    sink_batch = _latest_batch_id(spark, f"{sink_path.rstrip('/')}/_spark_metadata")
    committed = _latest_batch_id(spark, f"{checkpoint.rstrip('/')}/commits")
    if committed is not None and (sink_batch is None or sink_batch < committed):
        raise RuntimeError(
            f"checkpoint {checkpoint} has committed batch {committed} but {sink_path} has no record of it; "
            "the folder was moved or emptied, so resuming would skip those messages"
        )
    if sink_batch is None:
        data = [n for n in list_children(spark, sink_path) if not n.startswith(("_", "."))]
        if data:
            raise RuntimeError(
                f"{sink_path} holds files but no streaming sink log; a stream writing there would hide "
                "them from readers, so write the stream to a new folder"
            )
        return
    offsets_batch = _latest_batch_id(spark, f"{checkpoint.rstrip('/')}/offsets")
    if offsets_batch is None or offsets_batch < sink_batch:
        raise RuntimeError(
            f"{sink_path} already holds a streaming sink log up to batch {sink_batch} but checkpoint "
            f"{checkpoint} is not its own; reuse the Silver checkpoint (or write to a new Silver folder)"
        )


def start_ingest(
    messages: DataFrame,
    silver_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    console: bool = False,
    rules: Sequence[Rule] = DEFAULT_RULES,
    query_name: str | None = None,
    channels: dict[str, str] | None = None,
    console_rows: int = PREVIEW_ROWS,
    replays_within: str | None = None,
) -> list[StreamingQuery]:
    """Start the Silver stream; with ``console`` also a preview query.

    ``messages`` is any streaming DataFrame with a ``value`` column (a broker
    subscription or a recorded-topic folder).  The console preview is a
    second, independent query that prints the number of rows of each
    micro-batch and its first ``console_rows`` with whole cells; its progress is
    not kept between runs.  ``channels`` names the sensor that feeds each
    channel to keep; the rules need theirs.  ``replays_within`` leaves out
    readings that are sent again (see ``to_silver``); the checkpoint remembers
    those seen, so it must be the same from the first run on.
    """
    spark = messages.sparkSession
    check_checkpoint_pairing(spark, silver_path, checkpoint)
    silver = to_silver(messages, rules, channels, replays_within)
    writer = (
        silver.writeStream.format("parquet")
        .outputMode("append")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    queries = [apply_trigger(writer, trigger).start()]
    if console:
        # The preview only prints; it starts afresh each time, with its progress
        # in a new folder on the cluster's shared storage.
        preview = (
            silver.writeStream.foreachBatch(_print_batch(console_rows))
            .outputMode("append")
            .option("checkpointLocation", new_work_dir(spark, "console-preview"))
        )
        queries.append(apply_trigger(preview, trigger).start())
    return queries


def _print_batch(rows: int) -> Callable[[DataFrame, int], None]:
    def show(batch: DataFrame, batch_id: int) -> None:
        total = batch.count()
        print(f"Batch {batch_id}: {total} readings" + (f", of which {rows}:" if total > rows else ""))
        batch.show(rows, truncate=False)

    return show


def run_until_one_ends(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until any of the queries ends, stop the others, and raise the error of one that failed."""
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(poll_seconds)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until_caught_up(queries: Sequence[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for ``available-now`` queries to finish.

    A query that fails, or is still running after ``timeout_seconds``, raises;
    the other queries are stopped first, so nothing keeps running unseen.
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        for q in queries:
            left = None if deadline is None else deadline - time.monotonic()
            if left is not None and left < 0.01:
                # No time left to wait (Spark's wait takes at least a millisecond).
                finished = not q.isActive
            else:
                finished = q.awaitTermination(left)
            if finished is False:
                raise TimeoutError(f"query {q.name or q.id} did not catch up within {timeout_seconds} s")
            err = q.exception()
            if err is not None:
                raise err
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def backfill_silver(
    messages: DataFrame, silver_path: str, checkpoint: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> None:
    """Load every available message into Silver in one bounded run, then stop.

    Uses the Silver checkpoint, so a later run (backfill or continuous)
    resumes where this one ended.  For a broker source, subscribe with
    ``starting_offsets='earliest'``.
    """
    run_until_caught_up(start_ingest(messages, silver_path, checkpoint, AVAILABLE_NOW, rules=rules))
