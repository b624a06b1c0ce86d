"""Monitoring views: snapshot and trend ordering, ties, NULL ids, empty input."""

from __future__ import annotations

import datetime as dt

from turbofleet.operators import views
from turbofleet.operators.audits import gold_reconciliation
from turbofleet.operators.summary import engine_health
from turbofleet.schemas import SILVER_SCHEMA

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _silver(spark, rows):
    full = [
        (e, c, 0.0, 0.0, 100.0, t, 554.0, 47.0, 521.0, "NORMAL", ts)
        for e, c, t, ts in rows
    ]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_snapshot_and_trend_ordering(spark):
    s = _silver(spark, [
        (7, 3, 642.0, T0), (7, 1, 642.1, T0 + dt.timedelta(seconds=5)), (7, 2, 642.2, T0 + dt.timedelta(seconds=10)),
        (8, 4, 642.0, T0), (8, 4, 643.2, T0 + dt.timedelta(seconds=5)),  # top cycle twice: later batch wins
        (9, 1, 642.0, T0), (9, None, 650.0, T0 + dt.timedelta(seconds=5)),  # NULL cycle loses
        (None, 99, 650.0, T0),
    ])
    snap = {r.engine_id: r for r in views.latest_snapshot(s).collect()}
    assert sorted(snap) == [7, 8, 9]
    assert snap[7].cycle == 3
    assert snap[8].temperature_sensor == 643.2 and snap[8].display_anomaly_status == "HIGH_TEMPERATURE"
    assert snap[9].cycle == 1
    assert [r.cycle for r in views.engine_trend(s, 7).collect()] == [1, 2, 3]
    assert [r.cycle for r in views.engine_trend(s, 9).collect()] == [1, None]
    assert views.engine_trend(s, 12345).count() == 0


def test_recent_readings_ties_are_partitioning_independent(spark):
    rows = [(e, c, 640.0 + (e * 7 + c) % 5, T0) for e in range(25) for c in range(10)]
    s = _silver(spark, rows)
    a = [tuple(r) for r in views.recent_readings(s.repartition(7), 200).collect()]
    b = [tuple(r) for r in views.recent_readings(s.repartition(3, "cycle"), 200).collect()]
    assert a == b and len(a) == 200
    assert [r[0] for r in a[:10]] == [0] * 10


def test_null_id_counts_in_totals_only(spark):
    s = _silver(spark, [(1, 1, 642.0, T0), (None, None, None, T0)])
    gold = engine_health(s)
    k = views.fleet_kpis(gold).first()
    assert (k.total_engines, k.total_records) == (1, 2)
    assert [r.engine_id for r in views.engine_list(s).collect()] == [1]
    assert [r.engine_id for r in views.latest_snapshot(s).collect()] == [1]
    assert [r.engine_id for r in views.health_overview(gold).collect()] == [1, None]
    assert gold_reconciliation(s, gold).first().gold_rows == 2


def test_no_critical_engine_has_no_row(spark):
    gold = engine_health(_silver(spark, [(1, 1, 642.0, T0)]))
    dist = {r.health_status: r.engine_count for r in views.health_distribution(gold).collect()}
    assert dist == {"HEALTHY": 1}
    assert views.fleet_kpis(gold).first().critical_count == 0


def test_empty_input_gives_empty_views_and_zero_kpis(spark):
    s = spark.createDataFrame([], SILVER_SCHEMA)
    gold = engine_health(s)
    assert tuple(views.fleet_kpis(gold).first()) == (0, 0, 0, 0, 0)
    for v in (views.health_distribution(gold), views.health_overview(gold), views.anomaly_breakdown(gold),
              views.anomaly_series_long(gold), views.latest_snapshot(s), views.recent_readings(s), views.engine_list(s)):
        assert v.count() == 0
    assert views.latest_snapshot(s).columns == [
        "engine_id", "cycle", "temperature_sensor", "pressure_sensor", "rpm_sensor", "fuel_flow_sensor",
        "display_anomaly_status", "processed_at",
    ]


def test_long_series_pivots_back_to_wide(spark, sf001):
    from turbofleet import queries as q

    long = q.anomaly_series_long(spark, sf001)
    wide = long.groupBy("engine_id").pivot("anomaly_type", ["HIGH_TEMPERATURE", "LOW_PRESSURE", "HIGH_FUEL_FLOW"]).sum(
        "anomaly_count"
    ).toDF("engine_id", "high_temperature_count", "low_pressure_count", "high_fuel_flow_count")
    series = q.anomaly_series(spark, sf001)
    assert wide.exceptAll(series).isEmpty() and series.exceptAll(wide).isEmpty()


def test_approx_engine_count_within_five_percent(spark, sf001):
    from turbofleet import queries as q

    est = q.approx_engine_count(spark, sf001).first().engine_estimate
    exact = q.engine_list(spark, sf001).count()
    assert abs(est - exact) <= 0.05 * exact
    empty = spark.createDataFrame([(None,)], "engine_id int")
    from turbofleet.operators.audits import approx_engine_count

    assert approx_engine_count(empty).first().engine_estimate == 0.0


def test_summary_does_not_depend_on_partitioning_or_order(spark, sf001):
    from pyspark.sql import functions as F

    from turbofleet.operators.summary import summarize_engines
    from turbofleet.sources.tables import read_processed_readings

    s = read_processed_readings(spark, sf001)
    base = summarize_engines(s)
    for shuffled in (s.repartition(13), s.orderBy(F.rand(7)).coalesce(3), s.repartition(5, "processed_at")):
        other = summarize_engines(shuffled)
        assert base.exceptAll(other).isEmpty() and other.exceptAll(base).isEmpty()


def test_label_counts_add_up_and_gold_covers_silver(spark, odd_dir):
    from turbofleet import queries as q

    for r in q.engine_summary(spark, odd_dir).collect():
        assert r.normal_count + r.high_temperature_count + r.low_pressure_count + r.high_fuel_flow_count == r.total_records
    rec = q.gold_reconciliation(spark, odd_dir).first()
    assert rec.silver_rows == rec.gold_total_records == rec.label_count_total


def test_recent_readings_cutoff_keeps_the_same_rows(spark, odd_dir):
    from turbofleet.sources.tables import read_processed_readings

    s = read_processed_readings(spark, odd_dir)
    pruned = views.recent_readings(s, 200)
    full = views.recent_readings(s, 200, prune=False)
    assert [tuple(map(repr, r)) for r in pruned.collect()] == [tuple(map(repr, r)) for r in full.collect()]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(processed_at" in plan
    assert views.recent_readings(s, 10**7).count() == s.count()


def test_reconciliation_fails_when_gold_misses_readings(spark):
    import pytest
    from pyspark.sql import functions as F

    s = _silver(spark, [(1, 1, 642.0, T0), (2, 1, 642.0, T0), (2, 2, 644.0, T0)])
    incomplete = engine_health(s).where(F.col("engine_id") != 2)
    with pytest.raises(Exception, match="does not reconcile"):
        gold_reconciliation(s, incomplete).collect()
    ok = gold_reconciliation(s, engine_health(s)).first()
    assert (ok.silver_rows, ok.gold_total_records, ok.label_count_total, ok.gold_rows, ok.null_engine_rows) == (3, 3, 3, 2, 0)


def test_late_audit_ignores_readings_without_a_batch_time(spark):
    from turbofleet.operators.audits import late_readings

    s = _silver(spark, [(1, 50, 642.0, None), (1, 10, 642.0, T0), (2, 9, 642.0, T0), (2, 3, 642.0, T0 + dt.timedelta(seconds=5))])
    got = [(r.engine_id, r.cycle, r.later_cycle_seen) for r in late_readings(s).collect()]
    assert got == [(2, 3, 9)]
