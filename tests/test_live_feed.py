"""Replays, silent engines and sessions of the live feed, over small made-up topics."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from turbofleet import queries as q
from turbofleet.operators.messages import decode_messages
from turbofleet.sources.broker import BROKER_RECORD_SCHEMA, read_recorded_stream
from turbofleet.sources.silver import read_silver
from turbofleet.sources.tables import read_messages
from turbofleet.streaming.ingest import ANY_TIME, AVAILABLE_NOW, run_until_caught_up, start_ingest
from turbofleet.streaming.silence import engine_sessions, read_silence_alerts, start_silence_stream

START = datetime(2026, 9, 1)


class Topic:
    """A recorded topic that grows by one file per ``send``."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.sent = spark, folder, 0

    def send(self, *messages):
        """Messages are (hours after the start, engine, cycle, temperature)."""
        rows = []
        for hours, engine, cycle, temperature in messages:
            value = f'{{"engine_id": {engine}, "cycle": {cycle}, "sensors": {{"sensor_2": {temperature}}}}}'
            rows.append(("t", 0, self.sent, START + timedelta(hours=hours), bytearray(value.encode())))
            self.sent += 1
        self.spark.createDataFrame(rows, BROKER_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return read_recorded_stream(self.spark, self.folder, max_files_per_trigger=1)


@pytest.mark.parametrize("within", [ANY_TIME, "7 days"])
def test_repeated_readings_are_stored_once(spark, scratch, within):
    topic = Topic(spark, f"{scratch}/topic")

    def run():
        run_until_caught_up(start_ingest(topic.stream(), f"{scratch}/silver", f"{scratch}/cp", AVAILABLE_NOW, replays_within=within))
        rows = read_silver(spark, f"{scratch}/silver").select("engine_id", "cycle", "temperature_sensor").collect()
        return sorted(map(tuple, rows), key=str)

    topic.send((900, 1, 1, 640.0), (901, 1, 1, 640.0), (902, 1, 2, 641.0), (903, "null", 2, 1.0), (903, "null", 2, 1.0))
    topic.send((904, 1, 2, 641.0), (905, 2, 1, 642.0))
    first = [(1, 1, 640.0), (1, 2, 641.0), (2, 1, 642.0), (None, 2, 1.0), (None, 2, 1.0)]
    assert run() == first
    # After a restart: known readings, one that is weeks late, and one more without an engine.
    topic.send((906, 2, 1, 642.0), (906, 1, 1, 640.0), (0, 3, 1, 600.0), (907, "null", 2, 1.0))
    assert run() == sorted([*first, (3, 1, 600.0), (None, 2, 1.0)], key=str)


def test_ingest_stores_every_pair_once(spark, sf0001):
    stored = q.ingest_without_replays(spark, sf0001)
    batch = decode_messages(read_messages(spark, sf0001), keep=[])
    known = F.col("engine_id").isNotNull() & F.col("cycle").isNotNull()
    pairs = stored.where(known).select("engine_id", "cycle")
    assert pairs.count() == pairs.distinct().count() == batch.where(known).select("engine_id", "cycle").distinct().count()
    assert stored.where(~known).count() == batch.where(~known).count()


def plain_sessions(rows, gap):
    """(engine, first, last, messages) of runs without a longer gap."""
    times = defaultdict(list)
    for engine, at in rows:
        if engine is not None:
            times[engine].append(at)
    for engine, found in times.items():
        found.sort()
        first = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] > gap:
                yield engine, found[first], found[i - 1], i - first
                first = i


def test_sessions_and_alerts_equal_a_plain_split(spark, sf0001):
    rows = [tuple(r) for r in decode_messages(read_messages(spark, sf0001), keep=["timestamp"]).select("engine_id", "timestamp").collect()]
    day = timedelta(hours=24)
    sessions = sorted(plain_sessions(rows, day))
    assert sorted(map(tuple, q.operating_sessions(spark, sf0001).collect())) == sessions
    newest = max(at for _, at in rows)
    alerts = q.silent_engine_alerts(spark, sf0001).collect()
    assert sorted((r.engine_id, r.silent_since) for r in alerts) == [(e, last) for e, _, last, _ in sessions if newest - last > day]


def test_silence_across_batches_and_restarts(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")

    def run():
        run_until_caught_up([start_silence_stream(topic.stream(), f"{scratch}/alerts", f"{scratch}/cp", AVAILABLE_NOW)])
        rows = read_silence_alerts(spark, f"{scratch}/alerts").collect()
        return sorted((r.engine_id, (r.silent_since - START) / timedelta(hours=1)) for r in rows)

    assert read_silence_alerts(spark, f"{scratch}/alerts").collect() == []
    topic.send((0, 1, 1, 1), (0, 1, 1, 1), (0, 2, 1, 1), (5, 3, 1, 1))
    topic.send((24, 2, 2, 1))  # exactly the longest silence
    assert run() == []
    topic.send((24.5, "null", 1, 1))  # no engine, but the topic goes on
    assert run() == [(1, 0)]
    topic.send((29, 3, 2, 1), (30, 1, 2, 1))
    assert run() == [(1, 0)]
    topic.send((60, 2, 3, 1))
    assert run() == [(1, 0), (1, 30), (2, 24), (3, 29)]
    assert run() == [(1, 0), (1, 30), (2, 24), (3, 29)]


def test_sessions_of_no_messages(spark):
    assert engine_sessions(spark.createDataFrame([], BROKER_RECORD_SCHEMA)).collect() == []
