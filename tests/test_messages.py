"""Message decoding, quarantine and encoding.

The real message tables are checked row by row against a plain-Python reader
of the same rules (``json`` with NaN and infinities allowed), and the
boundary cases are checked on small payloads built here.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from turbofleet import queries as q
from turbofleet.operators.messages import decode_messages, quarantine_messages
from turbofleet.operators.summary import relabel
from turbofleet.schemas import BROKER_RECORD_SCHEMA, CHANNELS, SETTING_NAMES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _json_int(v):
    if isinstance(v, bool) or not isinstance(v, int) or not INT_MIN <= v <= INT_MAX:
        return None
    return v


def _json_double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity", "+INF", "+Infinity", "-INF"):
        return float(v.replace("INF", "inf"))
    return None


def _python_read(payload: bytes | None):
    """(readable object or None, decoded text)."""
    if payload is None:
        return None, None
    text = payload.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None, text
    return (obj if isinstance(obj, dict) else None), text


def python_decode(payload: bytes | None):
    obj, _ = _python_read(payload)
    if obj is None:
        return (None,) * (2 + len(SETTING_NAMES) + len(CHANNELS))
    sensors = obj.get("sensors")
    sensors = sensors if isinstance(sensors, dict) else {}
    return (
        _json_int(obj.get("engine_id")),
        _json_int(obj.get("cycle")),
        *[_json_double(obj.get(s)) for s in SETTING_NAMES],
        *[_json_double(sensors.get(s)) for s in CHANNELS.values()],
    )


def python_quarantine(payload: bytes | None):
    obj, text = _python_read(payload)
    if obj is None:
        return "NOT_JSON", text
    if _json_int(obj.get("engine_id")) is None:
        return "BAD_ENGINE_ID", text
    if _json_int(obj.get("cycle")) is None:
        return "BAD_CYCLE", text
    return None, text


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_channel_projection_matches_python_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in q.channel_projection(spark, data_dir).collect()}
    raw = spark.read.parquet(f"{data_dir}/telemetry_messages.parquet").collect()
    assert len(got) == len(raw)
    for r in raw:
        want = python_decode(r.value)
        have = got[(r.topic, r.partition, r.offset)]
        assert all(_same(a, b) for a, b in zip(have, want, strict=True)), (r.value, have, want)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quarantine_matches_python_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.topic, r.partition, r.offset): (r.reason, r.payload) for r in q.message_quarantine(spark, data_dir).collect()}
    want = {}
    for r in spark.read.parquet(f"{data_dir}/telemetry_messages.parquet").collect():
        reason, text = python_quarantine(r.value)
        if reason is not None:
            want[(r.topic, r.partition, r.offset)] = (reason, text)
    assert got == want


def _messages(spark, payloads):
    rows = [
        ("t", 0, i, None, None if p is None else bytearray(p.encode("utf-8") if isinstance(p, str) else p))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)


# Payload, engine_id, cycle, label: one row per message.  The payloads,
# including the broken and truncated ones, are made up for the test.
DECODE_CASES = [
    ('{"engine_id":1,"cycle":2,"sensors":{"sensor_2":643.2}}', 1, 2, "HIGH_TEMPERATURE"),
    ('{"engine_id":1,"cycle":2}', 1, 2, "NORMAL"),
    ('{"engine_id":"x","cycle":2,"sensors":{"sensor_2":650.0}}', None, 2, "HIGH_TEMPERATURE"),
    ('{"engine_id":1.0,"cycle":2}', None, 2, "NORMAL"),
    ('{"engine_id":1,"cycle":2,"x":1,"sensors":{"sensor_2":"hot","sensor_7":500}}', 1, 2, "LOW_PRESSURE"),
    ('{"engine_id":1,"cycle":2,"sensors":{"sensor_2":NaN}}', 1, 2, "HIGH_TEMPERATURE"),
    ('{"engine_id":1,"cycle":2,"sensors":{"sensor_7":-Infinity}}', 1, 2, "LOW_PRESSURE"),
    ('{"engine_id":1,"cycle":2,"sens', None, None, "NORMAL"),
    ('{"engine_id":1,"cycle":2,"sensors":{"sensor_2": 650.0, ', None, None, "NORMAL"),
    ("not json", None, None, "NORMAL"),
    ("null", None, None, "NORMAL"),
    ("", None, None, "NORMAL"),
    (None, None, None, "NORMAL"),
    ('{"engine_id": 5, "cycle": 7} trailing', None, None, "NORMAL"),
    ('\n  {"engine_id": 5,\n   "cycle": 7}\n', 5, 7, "NORMAL"),
    ('{"engine_id": 99999999999, "cycle": 7}', None, 7, "NORMAL"),
    ('[{"engine_id": 5, "cycle": 7}]', None, None, "NORMAL"),
    ('{"engine_id": 5, "cycle": 7} {"engine_id": 6}', None, None, "NORMAL"),
    ('{"engine_id": 5, "cycle": 7}}', None, None, "NORMAL"),
    ('{"engine_id": 5, "cycle": 7}]{"a": 1}', None, None, "NORMAL"),
    ('{"engine_id": 5, "cycle": 7, "note": "a]b"}', 5, 7, "NORMAL"),
    ('{"engine_id": 5, "cycle": 7, "sensors": {"sensor_2": 650.0}, "tags": [1, 2]}', 5, 7, "HIGH_TEMPERATURE"),
    ('{"engine_id":1,"cycle":2,"sensors":{"sensor_1": 5535.0, ', None, None, "NORMAL"),
]


def test_decode_boundary_cases(spark):
    df = relabel(decode_messages(_messages(spark, [c[0] for c in DECODE_CASES])), output="label")
    rows = {r.offset: r for r in df.collect()}
    assert len(rows) == len(DECODE_CASES)
    for i, (payload, engine_id, cycle, label) in enumerate(DECODE_CASES):
        r = rows[i]
        assert (r.engine_id, r.cycle, r.label) == (engine_id, cycle, label), payload


def test_quarantine_reasons_and_invalid_bytes(spark):
    # Made-up payloads; the last one is deliberately cut off and holds an invalid byte.
    payloads = [
        None,
        "heartbeat",
        "{}",
        '{"engine_id": 3, "cycle": "c9"}',
        '{"engine_id": 3, "cycle": 9, "sensors": {"sensor_2": "hot"}}',
        b'{"engine_id": 3, "cycle": 9, "note": "caf\xc3"',
    ]
    got = {r.offset: (r.reason, r.payload) for r in quarantine_messages(_messages(spark, payloads)).collect()}
    assert got[0] == ("NOT_JSON", None)
    assert got[1] == ("NOT_JSON", "heartbeat")
    assert got[2][0] == "BAD_ENGINE_ID"
    assert got[3][0] == "BAD_CYCLE"
    assert 4 not in got
    assert got[5] == ("NOT_JSON", '{"engine_id": 3, "cycle": 9, "note": "caf�"')


def test_encoded_messages_parse_back_to_their_readings(spark, sf001):
    fleet = {(r.file_name, r.line_no): r for r in q.fleet_union(spark, sf001).collect()}
    encoded = q.encode_fleet_messages(spark, sf001).collect()
    assert len(encoded) == len(fleet)
    for e in encoded:
        row = fleet[(e.file_name, e.line_no)]
        obj = json.loads(e.value)
        assert set(obj) == {"engine_id", "cycle", *SETTING_NAMES, "sensors"}
        assert (obj["engine_id"], obj["cycle"]) == (row.engine_id, row.cycle) == (e.engine_id, e.cycle)
        for s in SETTING_NAMES:
            assert obj[s] == row[s]
        assert obj["sensors"] == {f"sensor_{i}": row[f"sensor_{i}"] for i in range(1, 22)}


def test_encode_then_decode_round_trip(spark, sf001):
    from turbofleet.operators.messages import encode_messages
    from turbofleet.operators.raw import fleet_union
    from turbofleet.sources.tables import read_cycle_lines

    fleet = fleet_union(read_cycle_lines(spark, sf001))
    msgs = encode_messages(fleet).select(
        "file_name", "line_no", F.col("value").cast("binary").alias("value")
    )
    back = decode_messages(msgs, keep=["file_name", "line_no"])
    expected = fleet.select(
        "file_name", "line_no", "engine_id", "cycle", *SETTING_NAMES,
        *[F.col(s).alias(c) for c, s in CHANNELS.items()],
    )
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


def _python_label(temperature, pressure, fuel):
    """The labelling rule in plain Python (NaN counts as greater than any number)."""
    def above(v, limit):
        return v is not None and (math.isnan(v) or v > limit)

    def below(v, limit):
        return v is not None and not math.isnan(v) and v < limit

    if above(temperature, 643.0):
        return "HIGH_TEMPERATURE"
    if below(pressure, 553.0):
        return "LOW_PRESSURE"
    if above(fuel, 522.0):
        return "HIGH_FUEL_FLOW"
    return "NORMAL"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_anomaly_labels_match_python_rule(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.topic, r.partition, r.offset): r.anomaly_status for r in q.anomaly_labels(spark, data_dir).collect()}
    for r in spark.read.parquet(f"{data_dir}/telemetry_messages.parquet").collect():
        decoded = python_decode(r.value)
        temperature, pressure, _, fuel = decoded[5:]
        assert got[(r.topic, r.partition, r.offset)] == _python_label(temperature, pressure, fuel)


def test_quarantine_parses_no_more_than_decoding(spark):
    messages = spark.createDataFrame([(bytearray(b"{}"),)], "value binary")
    parses = [df._jdf.queryExecution().optimizedPlan().toString().count("from_json") for df in (quarantine_messages(messages), decode_messages(messages))]
    assert 0 < parses[0] <= parses[1]
