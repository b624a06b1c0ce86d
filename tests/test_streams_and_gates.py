"""Streaming ingest, stateful stream aggregates, quarantine, refresh gates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from turbofleet import queries as q
from turbofleet.operators.messages import decode_messages, quarantine_messages
from turbofleet.operators.summary import grade, relabel, summarize_engines
from turbofleet.plans.refresh import refresh_gold
from turbofleet.sources.broker import read_recorded_stream
from turbofleet.sources.gold import read_gold, verify_gold, write_gold
from turbofleet.sources.silver import read_silver, require_silver
from turbofleet.sources.tables import read_messages
from turbofleet.streaming.aggregates import (
    STREAM_HEALTH_SCHEMA,
    read_engine_health,
    read_label_totals,
    start_engine_health_stream,
    start_label_totals_stream,
)
from turbofleet.streaming.ingest import AVAILABLE_NOW, run_until_caught_up, start_ingest
from turbofleet.streaming.quarantine import read_quarantine, start_quarantine_stream


def _topic_files(spark, data_dir, folder, parts):
    """Split the message table into ``parts`` recorded files, one per arrival."""
    msgs = read_messages(spark, data_dir).withColumn("_part", F.col("offset") % parts)
    for p in range(parts):
        msgs.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _ingest(spark, topic, root):
    stream = read_recorded_stream(spark, topic, max_files_per_trigger=1)
    run_until_caught_up(start_ingest(stream, f"{root}/silver", f"{root}/cp", AVAILABLE_NOW))
    return read_silver(spark, f"{root}/silver")


def test_stream_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 2)
    total = read_messages(spark, sf0001).count()
    silver = _ingest(spark, topic, scratch)
    assert silver.count() == total
    assert silver.select("processed_at").distinct().count() == 2  # one time per micro-batch
    assert _ingest(spark, topic, scratch).count() == total  # restart, nothing new
    _topic_files(spark, sf0001, topic, 1)  # the same messages arrive again in a new file
    assert _ingest(spark, topic, scratch).count() == 2 * total


def test_stream_rows_equal_batch_transform(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 3)
    silver = _ingest(spark, topic, scratch).drop("processed_at")
    batch = relabel(decode_messages(read_messages(spark, sf0001), keep=[]), output="anomaly_status")
    assert silver.exceptAll(batch).isEmpty() and batch.exceptAll(silver).isEmpty()


def test_new_checkpoint_over_existing_silver_is_refused(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 1)
    _ingest(spark, topic, scratch)
    with pytest.raises(RuntimeError, match="not its own"):
        start_ingest(read_recorded_stream(spark, topic), f"{scratch}/silver", f"{scratch}/other-cp", AVAILABLE_NOW)


def test_streamed_engine_health_equals_batch_and_survives_restart(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 3)
    for _ in range(2):
        stream = read_recorded_stream(spark, topic, max_files_per_trigger=1)
        run_until_caught_up([start_engine_health_stream(stream, f"{scratch}/health", f"{scratch}/cp", AVAILABLE_NOW)])
    got = read_engine_health(spark, f"{scratch}/health")
    readings = decode_messages(read_messages(spark, sf0001), keep=[]).withColumn("processed_at", F.current_timestamp())
    want = grade(summarize_engines(readings)).select(*STREAM_HEALTH_SCHEMA.fieldNames())
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_streamed_label_totals_sum_to_messages(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 2)
    for _ in range(2):
        stream = read_recorded_stream(spark, topic, max_files_per_trigger=1)
        run_until_caught_up([start_label_totals_stream(stream, f"{scratch}/totals", f"{scratch}/cp", AVAILABLE_NOW)])
    totals = {r.anomaly_status: r.reading_count for r in read_label_totals(spark, f"{scratch}/totals").collect()}
    assert sum(totals.values()) == read_messages(spark, sf0001).count()
    labels = q.anomaly_labels(spark, sf0001).groupBy("anomaly_status").count()
    batch = {r.anomaly_status: r["count"] for r in labels.collect()}
    assert totals == batch


def test_stream_quarantine_equals_batch(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 2)
    stream = read_recorded_stream(spark, topic, max_files_per_trigger=1)
    run_until_caught_up([start_quarantine_stream(stream, f"{scratch}/q", f"{scratch}/cp", AVAILABLE_NOW)])
    got = read_quarantine(spark, f"{scratch}/q")
    want = quarantine_messages(read_messages(spark, sf0001))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_gates_leave_previous_gold_intact(spark, sf0001, scratch):
    gold_path = f"{scratch}/gold"
    silver_src = os.path.join(sf0001, "processed_readings.parquet")
    first = refresh_gold(spark, silver_src, gold_path)
    before = sorted(map(repr, first.collect()))
    with pytest.raises(FileNotFoundError):
        refresh_gold(spark, f"{scratch}/missing", gold_path)
    os.makedirs(f"{scratch}/idle/_spark_metadata")
    with pytest.raises(ValueError):
        refresh_gold(spark, f"{scratch}/idle", gold_path)
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(ValueError):
        require_silver(spark, f"{scratch}/empty")
    assert sorted(map(repr, read_gold(spark, gold_path).collect())) == before


def test_refresh_twice_differs_only_in_refresh_time(spark, sf0001, scratch):
    src = os.path.join(sf0001, "processed_readings.parquet")
    a = refresh_gold(spark, src, f"{scratch}/gold").drop("analytics_updated_at")
    rows_a = sorted(map(repr, a.collect()))
    b = refresh_gold(spark, src, f"{scratch}/gold")
    assert b.select("analytics_updated_at").distinct().count() == 1
    assert sorted(map(repr, b.drop("analytics_updated_at").collect())) == rows_a


def test_verify_fails_on_empty_or_missing_gold(spark, scratch):
    from turbofleet.schemas import GOLD_SCHEMA

    write_gold(spark.createDataFrame([], GOLD_SCHEMA), f"{scratch}/gold")
    with pytest.raises(ValueError):
        verify_gold(spark, f"{scratch}/gold")
    with pytest.raises(FileNotFoundError):
        verify_gold(spark, f"{scratch}/nothing")
    assert read_gold(spark, f"{scratch}/nothing").count() == 0
    assert read_silver(spark, f"{scratch}/nothing").count() == 0


def test_end_to_end_matches_fleet_summary(spark, sf001):
    from turbofleet.operators.raw import fleet_union
    from turbofleet.schemas import CHANNELS
    from turbofleet.sources.tables import read_cycle_lines

    gold = q.end_to_end_text_to_gold(spark, sf001).drop("last_processed_at", "analytics_updated_at")
    fleet = fleet_union(read_cycle_lines(spark, sf001)).select(
        "engine_id", "cycle", *[F.col(s).alias(c) for c, s in CHANNELS.items()], F.current_timestamp().alias("processed_at")
    )
    want = grade(summarize_engines(fleet)).drop("last_processed_at")
    assert gold.exceptAll(want).isEmpty() and want.exceptAll(gold).isEmpty()


def test_dashboard_refresh_writes_every_view(spark, sf0001):
    out = {r.view: r.row_count for r in q.dashboard_refresh(spark, sf0001).collect()}
    assert out["fleet_kpis"] == 1 and out["recent_readings"] == 200
    assert set(out) >= {"health_distribution", "health_overview", "anomaly_breakdown", "anomaly_series",
                        "engine_list", "latest_snapshot", "engine_trend"}


def test_incremental_gold_equals_full_refresh(spark, sf0001, scratch):
    from turbofleet.operators.summary import engine_health
    from turbofleet.streaming.gold_stream import start_gold_stream

    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 2)
    silver = _ingest(spark, topic, scratch)

    def run_gold():
        run_until_caught_up([start_gold_stream(spark, f"{scratch}/silver", f"{scratch}/gold", f"{scratch}/gold-cp",
                                               max_files_per_trigger=1)])
        return read_gold(spark, f"{scratch}/gold").drop("analytics_updated_at")

    def full():
        return engine_health(read_silver(spark, f"{scratch}/silver")).drop("analytics_updated_at")

    first = run_gold()
    assert first.exceptAll(full()).isEmpty() and full().exceptAll(first).isEmpty()
    _topic_files(spark, sf0001, topic, 1)  # more history arrives
    assert _ingest(spark, topic, scratch).count() == 2 * silver.count()
    second = run_gold()
    assert second.exceptAll(full()).isEmpty() and full().exceptAll(second).isEmpty()
    assert run_gold().exceptAll(second).isEmpty()  # nothing new, nothing changes


def test_gold_write_refuses_a_folder_of_other_data(spark, sf0001, scratch):
    other = f"{scratch}/other"
    spark.createDataFrame([(1,)], "x int").write.parquet(other)
    with pytest.raises(ValueError, match="not overwriting"):
        refresh_gold(spark, os.path.join(sf0001, "processed_readings.parquet"), other)
    assert spark.read.parquet(other).count() == 1


def test_a_started_checkpoint_without_commits_may_resume(spark, sf0001, scratch):
    import shutil

    from turbofleet.streaming.ingest import check_checkpoint_pairing

    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 1)
    _ingest(spark, topic, scratch)
    # Simulate a driver lost after the sink committed but before the checkpoint did.
    shutil.rmtree(f"{scratch}/cp/commits")
    check_checkpoint_pairing(spark, f"{scratch}/silver", f"{scratch}/cp")
    assert _ingest(spark, topic, scratch).count() == read_messages(spark, sf0001).count()


def test_a_checkpoint_that_stopped_early_is_refused(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 2)
    _ingest(spark, topic, scratch)  # the paired checkpoint logs two batches
    # A second checkpoint that only ever logged batch 0 of its own.
    os.makedirs(f"{scratch}/short-cp/offsets")
    with open(f"{scratch}/short-cp/metadata", "w") as fh:
        fh.write('{"id":"00000000-0000-0000-0000-000000000000"}')
    with open(f"{scratch}/short-cp/offsets/0", "w") as fh:
        fh.write("v1")
    with pytest.raises(RuntimeError, match="not its own"):
        start_ingest(read_recorded_stream(spark, topic), f"{scratch}/silver", f"{scratch}/short-cp", AVAILABLE_NOW)


def test_stream_refuses_a_batch_written_folder(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 2)
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/batch-silver")
    with pytest.raises(RuntimeError, match="no streaming sink log"):
        start_ingest(read_recorded_stream(spark, topic), f"{scratch}/batch-silver", f"{scratch}/cp1", AVAILABLE_NOW)


def test_a_kept_table_is_plain_and_a_new_checkpoint_rebuilds_it(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 3)
    totals = []
    for checkpoint in ("cp", "cp", "new-cp"):
        stream = read_recorded_stream(spark, topic, max_files_per_trigger=1)
        run_until_caught_up([start_label_totals_stream(stream, f"{scratch}/totals", f"{scratch}/{checkpoint}", AVAILABLE_NOW)])
        totals.append(sorted(spark.read.parquet(f"{scratch}/totals").collect()))
    assert totals[0] == totals[1] == totals[2] and totals[0]
    assert sorted(n for n in os.listdir(scratch) if n.startswith("totals")) == ["totals", "totals.previous"]


def test_a_sink_left_with_only_an_empty_log_may_restart(spark, scratch):
    from turbofleet.streaming.ingest import check_checkpoint_pairing

    os.makedirs(f"{scratch}/silver/_spark_metadata")
    check_checkpoint_pairing(spark, f"{scratch}/silver", f"{scratch}/cp")


def test_gold_refresh_recovers_from_an_interrupted_overwrite(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/gold/_temporary/0")  # what a write killed mid-way leaves behind
    gold = refresh_gold(spark, os.path.join(sf0001, "processed_readings.parquet"), f"{scratch}/gold")
    assert gold.count() > 0


def test_guards_against_emptied_folders_and_changed_rules(spark, sf0001, scratch):
    import shutil

    from turbofleet.functions.labels import DEFAULT_RULES, with_limit

    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 2)
    _ingest(spark, topic, scratch)
    shutil.move(f"{scratch}/silver", f"{scratch}/silver-moved")  # simulate an operator moving Silver away
    with pytest.raises(RuntimeError, match="moved or emptied"):
        start_ingest(read_recorded_stream(spark, topic), f"{scratch}/silver", f"{scratch}/cp", AVAILABLE_NOW)
    stream = read_recorded_stream(spark, topic, max_files_per_trigger=1)
    run_until_caught_up([start_label_totals_stream(stream, f"{scratch}/totals", f"{scratch}/tcp", AVAILABLE_NOW)])
    stricter = with_limit(DEFAULT_RULES, "HIGH_TEMPERATURE", 642.9)
    with pytest.raises(RuntimeError, match="other rules"):
        start_label_totals_stream(read_recorded_stream(spark, topic), f"{scratch}/totals", f"{scratch}/tcp",
                                  AVAILABLE_NOW, rules=stricter)


def test_catch_up_wait_times_out_cleanly(spark, sf0001, scratch):
    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 1)
    queries = start_ingest(read_recorded_stream(spark, topic), f"{scratch}/silver", f"{scratch}/cp", "1 second")
    with pytest.raises(TimeoutError):
        run_until_caught_up(queries, timeout_seconds=2)
    assert not any(q.isActive for q in queries)


def test_equal_policies_record_equal_settings():
    from turbofleet.functions.grading import GradePolicy
    from turbofleet.functions.labels import DEFAULT_RULES
    from turbofleet.streaming.kept_table import settings_text

    assert settings_text(DEFAULT_RULES, GradePolicy(20, 5, 643.5)) == settings_text(DEFAULT_RULES, GradePolicy(20.0, 5, 643.5))
    assert settings_text(DEFAULT_RULES, GradePolicy(max_temperature_above=643)) == settings_text(
        DEFAULT_RULES, GradePolicy(max_temperature_above=643.0)
    )


def test_dashboard_replaces_every_view_even_without_engines(spark, sf0001, scratch):
    from turbofleet.plans.dashboard import refresh_dashboard
    from turbofleet.schemas import SILVER_SCHEMA

    src = os.path.join(sf0001, "processed_readings.parquet")
    refresh_gold(spark, src, f"{scratch}/gold")
    refresh_dashboard(spark, src, f"{scratch}/gold", f"{scratch}/views")
    assert spark.read.parquet(f"{scratch}/views/engine_trend").count() > 0
    spark.createDataFrame([], SILVER_SCHEMA).write.parquet(f"{scratch}/empty-silver")
    counts = {r.view: r.row_count for r in refresh_dashboard(spark, f"{scratch}/empty-silver", f"{scratch}/gold",
                                                             f"{scratch}/views").collect()}
    assert counts["engine_trend"] == 0 and counts["engine_list"] == 0
    assert spark.read.parquet(f"{scratch}/views/engine_trend").count() == 0


def test_tables_never_replace_a_sink_log(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/silver/_spark_metadata")
    with pytest.raises(ValueError, match="not overwriting"):
        refresh_gold(spark, os.path.join(sf0001, "processed_readings.parquet"), f"{scratch}/silver")
    assert os.path.isdir(f"{scratch}/silver/_spark_metadata")


def test_tables_never_replace_a_filled_sink(spark, sf0001, scratch):
    from turbofleet.sources.storage import replace_table

    topic = f"{scratch}/topic"
    _topic_files(spark, sf0001, topic, 1)
    silver = _ingest(spark, topic, scratch)
    with pytest.raises(ValueError, match="streaming sink"):
        replace_table(silver.limit(1), f"{scratch}/silver")
    assert read_silver(spark, f"{scratch}/silver").count() == silver.count()
