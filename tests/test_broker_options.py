"""Broker source and sink options (no broker is started by the tests)."""

from __future__ import annotations

from turbofleet.sources.broker import kafka_sink_options, kafka_source_options


def test_source_defaults_to_latest_offsets():
    opts = kafka_source_options("broker:9092")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "turbofan-telemetry",
        "startingOffsets": "latest",
    }


def test_backfill_source_starts_from_earliest_and_can_bound_batches():
    opts = kafka_source_options("a:1,b:2", "other-topic", "earliest", max_offsets_per_trigger=5000)
    assert opts["startingOffsets"] == "earliest"
    assert opts["subscribe"] == "other-topic"
    assert opts["maxOffsetsPerTrigger"] == "5000"


def test_sink_options_name_the_topic():
    assert kafka_sink_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092", "topic": "turbofan-telemetry"}
