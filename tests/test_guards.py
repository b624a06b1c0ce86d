"""Failed refreshes keep the old Gold, checks always run, and nothing is cut silently."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from turbofleet.cli import build_parser
from turbofleet.operators.audits import gold_reconciliation
from turbofleet.operators.raw import fleet_union_ordered, positions_from_list
from turbofleet.operators.summary import engine_health
from turbofleet.plans import dashboard
from turbofleet.sources.broker import read_recorded_stream
from turbofleet.sources.gold import read_gold, write_gold
from turbofleet.sources.tables import read_cycle_lines, read_messages, read_processed_readings
from turbofleet.streaming.ingest import AVAILABLE_NOW, run_until_caught_up, run_until_one_ends, start_ingest


@pytest.fixture()
def gold(spark, sf0001):
    return engine_health(read_processed_readings(spark, sf0001))


def test_failed_or_empty_refresh_keeps_old_gold(spark, scratch, gold):
    path = f"{scratch}/gold"
    write_gold(gold, path)
    before = sorted(map(str, read_gold(spark, path).collect()))
    broken = gold.withColumn("health_status", F.when(F.col("total_records") > 0, F.raise_error(F.lit("made to fail"))).otherwise("x"))
    with pytest.raises(PySparkException):
        write_gold(broken, path, require_rows=True)
    with pytest.raises(ValueError, match="no rows"):
        write_gold(gold.where("engine_id < 0"), path, require_rows=True)
    assert sorted(map(str, read_gold(spark, path).collect())) == before


def test_refreshes_leave_one_old_copy(spark, scratch, gold):
    for _ in range(3):
        write_gold(gold, f"{scratch}/gold", require_rows=True)
    assert sorted(os.listdir(scratch)) == ["gold", "gold.previous"]
    assert read_gold(spark, f"{scratch}/gold.previous").count() == gold.count()


def test_a_view_that_fails_keeps_its_old_rows(spark, sf0001, scratch, monkeypatch):
    silver = f"{sf0001}/processed_readings.parquet"
    dashboard.refresh_dashboard(spark, silver, f"{scratch}/no-gold", f"{scratch}/views")
    before = sorted(map(str, spark.read.parquet(f"{scratch}/views/latest_snapshot").collect()))

    def fail(silver, rules):
        return working(silver, rules).withColumn("cycle", F.raise_error(F.lit("made to fail")).cast("int"))

    working = dashboard.views.latest_snapshot
    monkeypatch.setattr(dashboard.views, "latest_snapshot", fail)
    with pytest.raises(PySparkException):
        dashboard.refresh_dashboard(spark, silver, f"{scratch}/no-gold", f"{scratch}/views")
    assert sorted(map(str, spark.read.parquet(f"{scratch}/views/latest_snapshot").collect())) == before


def test_reconciliation_checks_whatever_is_asked_for(spark, sf0001, gold):
    silver = read_processed_readings(spark, sf0001)
    assert gold_reconciliation(silver, gold).count() == 1
    short = gold.where(F.col("engine_id") != gold.agg(F.min("engine_id")).first()[0])
    for ask in (lambda df: df.count(), lambda df: df.select("gold_rows").collect()):
        with pytest.raises(Exception, match="reconcile"):
            ask(gold_reconciliation(silver, short))


def test_publish_sends_everything_by_default():
    args = build_parser().parse_args(["publish", "--lines-table", "x", "--topic-folder", "y"])
    assert args.records is None


def test_unlisted_file_fails(spark, sf0001):
    lines = read_cycle_lines(spark, sf0001)
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    assert fleet_union_ordered(lines, positions_from_list(spark, names)).count() > 0
    with pytest.raises(Exception, match="without a position"):
        fleet_union_ordered(lines, positions_from_list(spark, names[1:])).collect()


def test_preview_prints_counts_and_rows(spark, sf0001, scratch, capsys):
    stream = read_recorded_stream(spark, f"{sf0001}/telemetry_messages.parquet")
    run_until_caught_up(start_ingest(stream, f"{scratch}/silver", f"{scratch}/checkpoint", AVAILABLE_NOW, console=True, console_rows=3))
    total = read_messages(spark, sf0001).count()
    printed = capsys.readouterr().out
    assert f"{total} readings, of which 3:" in printed and "anomaly_status" in printed


def test_live_job_ends_with_the_query_that_fails(spark, sf0001, scratch):
    stream = read_recorded_stream(spark, f"{sf0001}/telemetry_messages.parquet")
    good = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch}/a").trigger(processingTime="1 second").start()

    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    bad = stream.writeStream.foreachBatch(fail).option("checkpointLocation", f"{scratch}/b").start()
    with pytest.raises(Exception, match="made to fail"):
        run_until_one_ends([good, bad])
    assert not good.isActive
