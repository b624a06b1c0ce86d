"""Ready-to-run jobs over a data folder of the pipeline's tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``cycle_text_lines.parquet``, ``telemetry_messages.parquet`` and
``processed_readings.parquet`` (see ``sources.tables``), and returns a
DataFrame.  Jobs that write (streams, Gold, dashboards) put their folders in a
fresh folder under the cluster's shared work root (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbofleet.functions.labels import DEFAULT_RULES, with_limit
from turbofleet.operators import audits, forecast, history, joint_scores, raw, summary, views, warning_limits as limits, wear
from turbofleet.operators.messages import decode_messages, encode_messages, quarantine_messages
from turbofleet.plans.clean_history import rebuild_clean_history
from turbofleet.plans.dashboard import refresh_dashboard
from turbofleet.plans.end_to_end import PipelinePaths, text_to_gold
from turbofleet.plans.percentiles import add_daily_summaries, monthly_percentiles
from turbofleet.plans.refresh import refresh_gold
from turbofleet.plans.repair_history import repair_history
from turbofleet.schemas import ALL_CHANNELS, HIGH_TEMPERATURE
from turbofleet.sources import tables
from turbofleet.sources.gold import read_gold, verify_gold
from turbofleet.sources.silver import read_silver, require_silver
from turbofleet.sources.storage import new_work_dir
from turbofleet.streaming.aggregates import (
    read_engine_health,
    read_label_totals,
    start_engine_health_stream,
    start_label_totals_stream,
)
from turbofleet.streaming.alerts import read_alerts, start_alerts_stream
from turbofleet.streaming.gold_stream import start_gold_stream
from turbofleet.streaming.ingest import ANY_TIME, AVAILABLE_NOW, run_until_caught_up, start_ingest, to_silver
from turbofleet.streaming.quarantine import read_quarantine, start_quarantine_stream
from turbofleet.streaming.silence import engine_sessions, read_silence_alerts, start_silence_stream
from turbofleet.sources.broker import read_recorded_stream

# Parameters of the standard reports.
RECORD_CAP = 50000
RECENT_ROWS = 200
TEST_BED_ENGINE = 999
PROPOSED_TEMPERATURE_LIMIT = 642.9


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_processed_readings(spark, data_dir)


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.engine_health(_silver(spark, data_dir))


# Raw cycle files ---------------------------------------------------------


def raw_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted cycle lines as the 26 typed raw columns (local engine ids)."""
    return raw.parse_lines(tables.read_cycle_lines(spark, data_dir))


def raw_text_scan_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank cycle line, NULL where a field is absent or not numeric."""
    return raw.parse_lines_lenient(tables.read_cycle_lines(spark, data_dir))


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle lines that are not a 26-field numeric reading, with the reason."""
    return raw.reject_lines(tables.read_cycle_lines(spark, data_dir))


def fleet_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted readings of all files with ids offset by 1000 x file position."""
    return raw.fleet_union(tables.read_cycle_lines(spark, data_dir))


def record_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50,000 fleet readings in file order, then line order."""
    fleet = raw.fleet_union(raw.first_files(tables.read_cycle_lines(spark, data_dir), RECORD_CAP))
    return raw.record_cap(fleet, RECORD_CAP, positions_from_names=True)


def encode_fleet_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet reading as one JSON telemetry message."""
    return encode_messages(raw.fleet_union(tables.read_cycle_lines(spark, data_dir)))


def remaining_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cycles each engine has left at each of its raw readings."""
    return forecast.remaining_life(tables.read_cycle_lines(spark, data_dir))


def joint_sensor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual the 21 sensors of each raw reading are together."""
    return joint_scores.joint_sensor_scores(tables.read_cycle_lines(spark, data_dir))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of engines still running after each cycle, by file group."""
    return wear.survival_curves(tables.read_cycle_lines(spark, data_dir))


def warning_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The limit of each sensor and operating condition that best tells engines near failure from others."""
    return limits.warning_limits(tables.read_cycle_lines(spark, data_dir))


# Messages -----------------------------------------------------------------


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload, engine id or cycle cannot be read, with the reason."""
    return quarantine_messages(tables.read_messages(spark, data_dir))


def channel_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages reduced to keys, settings and the four named channels."""
    return decode_messages(tables.read_messages(spark, data_dir))


def anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages labelled with the first threshold rule they break."""
    return summary.relabel(decode_messages(tables.read_messages(spark, data_dir)), output="anomaly_status")


# Stored history (Silver) ------------------------------------------------------


def anomaly_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with its label under the current rule."""
    return summary.relabel(_silver(spark, data_dir))


def stale_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label against current label, with reading counts: what a rule change regrades."""
    return audits.stale_label_audit(_silver(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings per current label across the fleet."""
    return audits.label_distribution(_silver(spark, data_dir))


def engine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine: extent, exact rounded channel statistics, current label counts, freshness."""
    return summary.summarize_engines(_silver(spark, data_dir))


def engine_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: every engine graded HEALTHY, WARNING or CRITICAL from its history."""
    return _gold(spark, data_dir)


def engine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine ids with stored readings, ascending, for selecting an engine."""
    return views.engine_list(_silver(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold totals against the stored history; evaluating it fails unless every reading is counted once."""
    return audits.gold_reconciliation(_silver(spark, data_dir), _gold(spark, data_dir))


def approx_engine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap HyperLogLog estimate of the distinct engines in the stored history."""
    return audits.approx_engine_count(_silver(spark, data_dir))


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versus proposed grades with a temperature limit of 642.9."""
    proposed = with_limit(DEFAULT_RULES, HIGH_TEMPERATURE, PROPOSED_TEMPERATURE_LIMIT)
    return summary.threshold_what_if(_silver(spark, data_dir), proposed)


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history under the fixed Silver schema; empty when the folder is absent."""
    return read_silver(spark, tables.processed_readings_path(data_dir))


def require_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history, or an error when it is missing or has no rows (the refresh gate)."""
    return require_silver(spark, tables.processed_readings_path(data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine's most recent reading with its current label."""
    return views.latest_snapshot(_silver(spark, data_dir))


def engine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature over cycles of the long-running test-bed engine (999)."""
    return views.engine_trend(_silver(spark, data_dir), TEST_BED_ENGINE)


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 200 stored readings with their current labels."""
    return views.recent_readings(_silver(spark, data_dir), RECENT_ROWS)


def replay_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(engine, cycle) readings stored more than once, with copies and batches."""
    return audits.replay_duplicates(_silver(spark, data_dir))


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored after a higher cycle of the same engine was already stored."""
    return audits.late_readings(_silver(spark, data_dir))


def microbatch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, engines and current anomalies per stored micro-batch."""
    return audits.microbatch_sizes(_silver(spark, data_dir))


def condition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading's channels scored against its operating condition."""
    return history.condition_scores(_silver(spark, data_dir))


def grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each engine's health grade changed, and from which grade."""
    return history.grade_changes(_silver(spark, data_dir))


def missing_cycle_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of cycles that the stored history lacks, for replay."""
    return history.missing_cycles(_silver(spark, data_dir))


def wear_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycle at which each engine's readings shift most clearly."""
    return wear.wear_onset(_silver(spark, data_dir))


# Gold views ------------------------------------------------------------------


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers: engines, readings, engines per grade."""
    return views.fleet_kpis(_gold(spark, data_dir))


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engines per health grade, largest group first."""
    return views.health_distribution(_gold(spark, data_dir))


def grade_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine's grade with the grading branch that decided it."""
    return summary.grade_reasons(_gold(spark, data_dir))


def health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-engine health table ordered by engine id."""
    return views.health_overview(_gold(spark, data_dir))


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-engine label counts with anomaly total and grade."""
    return views.anomaly_breakdown(_gold(spark, data_dir))


def anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three anomaly counts per engine, one column each."""
    return views.anomaly_series(_gold(spark, data_dir))


def anomaly_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three anomaly counts per engine, one row per anomaly type."""
    return views.anomaly_series_long(_gold(spark, data_dir))


# Jobs that write ---------------------------------------------------------------


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with each reading once, written to a folder of its own."""
    root = new_work_dir(spark, "clean-history")
    return rebuild_clean_history(spark, tables.processed_readings_path(data_dir), f"{root}/clean", f"{root}/set-aside")


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings that the topic has and the stored history lacked, as added to it.

    They are written to a folder of their own, as the data folder is only read.
    """
    repairs = new_work_dir(spark, "history-repairs")
    return repair_history(tables.read_messages(spark, data_dir), tables.processed_readings_path(data_dir), repairs)


def channel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly percentiles of each channel from daily summaries, which are stored first."""
    summaries = new_work_dir(spark, "daily-summaries")
    add_daily_summaries(_silver(spark, data_dir), summaries)
    return monthly_percentiles(spark, summaries)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated rebuild of Gold from the stored history; returns Gold as written."""
    root = new_work_dir(spark, "gold-refresh")
    return refresh_gold(spark, tables.processed_readings_path(data_dir), f"{root}/gold")


def gold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold opened leniently after a refresh from the stored history."""
    root = new_work_dir(spark, "gold-scan")
    refresh_gold(spark, tables.processed_readings_path(data_dir), f"{root}/gold")
    return read_gold(spark, f"{root}/gold")


def verify_written_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of Gold read back after a refresh; fails when it is empty."""
    root = new_work_dir(spark, "verify-gold")
    refresh_gold(spark, tables.processed_readings_path(data_dir), f"{root}/gold")
    return verify_gold(spark, f"{root}/gold")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monitoring views of the health page, written in one run."""
    root = new_work_dir(spark, "dashboard")
    silver_path = tables.processed_readings_path(data_dir)
    refresh_gold(spark, silver_path, f"{root}/gold")
    return refresh_dashboard(spark, silver_path, f"{root}/gold", f"{root}/views")


def end_to_end_text_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cycle lines through messages and Silver to Gold."""
    paths = PipelinePaths.under(new_work_dir(spark, "text-to-gold"))
    return text_to_gold(spark, tables.read_cycle_lines(spark, data_dir), paths)


# Streams -------------------------------------------------------------------------


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recorded_stream(spark, tables.messages_path(data_dir))


def ingest_stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message into Silver, then return Silver."""
    root = new_work_dir(spark, "ingest")
    queries = start_ingest(_message_stream(spark, data_dir), f"{root}/silver", f"{root}/checkpoint", AVAILABLE_NOW)
    run_until_caught_up(queries)
    return read_silver(spark, f"{root}/silver")


def chosen_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message into a history that keeps all 21 sensors, then return it."""
    root = new_work_dir(spark, "all-sensors")
    queries = start_ingest(_message_stream(spark, data_dir), f"{root}/silver", f"{root}/checkpoint", AVAILABLE_NOW, channels=ALL_CHANNELS)
    run_until_caught_up(queries)
    return read_silver(spark, f"{root}/silver", channels=ALL_CHANNELS)


def ingest_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message into a history that stores a reading once, however often it is sent."""
    root = new_work_dir(spark, "once")
    queries = start_ingest(_message_stream(spark, data_dir), f"{root}/silver", f"{root}/checkpoint", AVAILABLE_NOW, replays_within=ANY_TIME)
    run_until_caught_up(queries)
    return read_silver(spark, f"{root}/silver")


def silent_engine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts for engines that sent nothing for more than 24 hours while the topic went on."""
    root = new_work_dir(spark, "silence-alerts")
    query = start_silence_stream(_message_stream(spark, data_dir), f"{root}/alerts", f"{root}/checkpoint", AVAILABLE_NOW)
    run_until_caught_up([query])
    return read_silence_alerts(spark, f"{root}/alerts")


def operating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each engine was sending: runs of messages no more than 24 hours apart."""
    return engine_sessions(tables.read_messages(spark, data_dir))


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts that a stream over all messages raises."""
    root = new_work_dir(spark, "health-alerts")
    query = start_alerts_stream(_message_stream(spark, data_dir), f"{root}/alerts", f"{root}/checkpoint", AVAILABLE_NOW)
    run_until_caught_up([query])
    return read_alerts(spark, f"{root}/alerts")


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bounded run over all messages on the topic, then a resume that adds nothing."""
    root = new_work_dir(spark, "backfill")
    for _ in range(2):
        run_until_caught_up(
            start_ingest(_message_stream(spark, data_dir), f"{root}/silver", f"{root}/checkpoint", AVAILABLE_NOW)
        )
    return read_silver(spark, f"{root}/silver")


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver ingest with an untruncated console preview of each micro-batch."""
    root = new_work_dir(spark, "console-preview")
    queries = start_ingest(
        _message_stream(spark, data_dir), f"{root}/silver", f"{root}/checkpoint", AVAILABLE_NOW, console=True
    )
    run_until_caught_up(queries)
    return read_silver(spark, f"{root}/silver")


def streaming_engine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-engine health kept up to date by a stateful stream; final state."""
    root = new_work_dir(spark, "engine-health-stream")
    q = start_engine_health_stream(_message_stream(spark, data_dir), f"{root}/health", f"{root}/checkpoint", AVAILABLE_NOW)
    run_until_caught_up([q])
    return read_engine_health(spark, f"{root}/health")


def stream_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of incoming readings per label; final totals."""
    root = new_work_dir(spark, "label-totals-stream")
    q = start_label_totals_stream(_message_stream(spark, data_dir), f"{root}/totals", f"{root}/checkpoint", AVAILABLE_NOW)
    run_until_caught_up([q])
    return read_label_totals(spark, f"{root}/totals")


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable messages diverted by a stream to their own folder."""
    root = new_work_dir(spark, "quarantine-stream")
    q = start_quarantine_stream(_message_stream(spark, data_dir), f"{root}/quarantine", f"{root}/checkpoint", AVAILABLE_NOW)
    run_until_caught_up([q])
    return read_quarantine(spark, f"{root}/quarantine")


def silver_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the Silver transform over the message table."""
    return to_silver(tables.read_messages(spark, data_dir))


def local_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted cycle lines whose local engine id lies outside 1..1000.

    Such ids collide with the next file's range once offset by 1000 x file
    position, silently merging two engines in every downstream report.
    """
    lines = tables.read_cycle_lines(spark, data_dir)
    return raw.check_local_ids(raw.parse_lines(lines)).select(
        "file_name", "line_no", raw.position_from_name().alias("position"), F.col("engine_id").alias("local_id"), "cycle"
    )


def raw_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw cycle file: lines, blanks, accepted and rejected lines, engines, last cycle."""
    return raw.file_quality(tables.read_cycle_lines(spark, data_dir))


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold kept by a stateful stream over the stored history's files, then read back."""
    root = new_work_dir(spark, "incremental-gold")
    query = start_gold_stream(spark, tables.processed_readings_path(data_dir), f"{root}/gold", f"{root}/checkpoint")
    run_until_caught_up([query])
    return read_gold(spark, f"{root}/gold")
