"""Clean history, condition scores, grade changes, gaps, all-sensor ingest and alerts."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from turbofleet import queries as q
from turbofleet.operators import history, reference_sql
from turbofleet.operators.summary import engine_health
from turbofleet.schemas import SILVER_SCHEMA
from turbofleet.sources.broker import read_recorded_stream
from turbofleet.sources.tables import read_processed_readings
from turbofleet.streaming.alerts import read_alerts, start_alerts_stream
from turbofleet.streaming.ingest import AVAILABLE_NOW, run_until_caught_up

FOLDERS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("name", ["clean_history", "grade_changes", "missing_cycle_ranges"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_report_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(q, name)(spark, data_dir), reference_sql(name), data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_condition_scores_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = q.condition_scores(spark, data_dir)
    columns, expected = duckdb_rows(reference_sql("condition_scores"), data_dir)
    assert found.columns == columns

    def ordered(rows):
        plain = [tuple(None if v is None else v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]
        return sorted(plain, key=lambda r: [(v is not None, round(v, 4) if isinstance(v, float) else v or 0) if not isinstance(v, dt.datetime) else (True, v.timestamp()) for v in r])

    for got, want in zip(ordered(found.collect()), ordered(expected), strict=True):
        assert got[:6] == want[:6]
        assert got[6:] == pytest.approx(want[6:], abs=1e-6)


def test_cleaning_again_changes_nothing(spark, odd_dir):
    once = history.clean_readings(read_processed_readings(spark, odd_dir))
    again = history.clean_readings(once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_gaps_across_blocks(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, c, *[None] * 7, "NORMAL", at) for c in (3, 4, 9, 10, 31, 31)] + [(2, 1, *[None] * 7, "NORMAL", at)]
    gaps = history.missing_cycles(spark.createDataFrame(rows, SILVER_SCHEMA), block_cycles=5)
    assert sorted(map(tuple, gaps.collect())) == [(1, 1, 2, 2), (1, 5, 8, 4), (1, 11, 30, 20)]


def test_empty_history(spark):
    none = spark.createDataFrame([], SILVER_SCHEMA)
    for job in (history.clean_readings, history.condition_scores, history.grade_changes, history.missing_cycles):
        assert job(none).isEmpty()


def test_all_sensors_keep_the_monitored_ones(spark, odd_dir):
    wide = q.chosen_sensor_ingest(spark, odd_dir)
    assert len(wide.columns) == 28
    narrow = q.silver_from_messages(spark, odd_dir).drop("processed_at")
    same = wide.select(*narrow.columns)
    assert same.exceptAll(narrow).isEmpty() and narrow.exceptAll(same).isEmpty()
    assert not wide.where("sensor_21 is not null").isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_alerts_follow_the_grades(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    graded = engine_health(q.silver_from_messages(spark, data_dir)).where("engine_id is not null").collect()
    wanted = {(r.engine_id, "CRITICAL") for r in graded if r.health_status == "CRITICAL"}
    wanted |= {(r.engine_id, "WARNING") for r in graded if r.health_status != "HEALTHY"}
    found = [(r.engine_id, r.alert_level) for r in q.stream_health_alerts(spark, data_dir).collect()]
    assert sorted(found) == sorted(wanted)


def test_alerts_are_not_repeated_after_a_restart(spark, scratch):
    def send(engine, count):
        value = f'{{"engine_id": {engine}, "cycle": 1, "sensors": {{"sensor_2": 643.2}}}}'
        rows = spark.range(count).selectExpr("'t' topic", "0 partition", "id offset", "timestamp'2026-01-01' timestamp", f"cast('{value}' as binary) value")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    def alerts():
        query = start_alerts_stream(read_recorded_stream(spark, f"{scratch}/topic"), f"{scratch}/alerts", f"{scratch}/checkpoint", AVAILABLE_NOW)
        run_until_caught_up([query])
        return sorted((r.engine_id, r.alert_level) for r in read_alerts(spark, f"{scratch}/alerts").collect())

    send(7, 5)
    assert alerts() == []
    send(7, 1)
    assert alerts() == [(7, "WARNING")]
    send(7, 15)
    send(8, 21)
    assert alerts() == [(7, "CRITICAL"), (7, "WARNING"), (8, "CRITICAL"), (8, "WARNING")]
