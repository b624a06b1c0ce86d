"""Monitoring views over Silver and Gold, as lazy DataFrames.

Each view is a small plan over the stored tables; nothing is collected, so
filters and projections reach the Parquet scan and the cluster does the work.
Views read labels afresh with the current rule (``display_anomaly_status``),
never the label stored at write time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.functions.labels import DEFAULT_RULES, Rule, anomaly_label
from turbofleet.schemas import (
    ANOMALY_LABELS,
    CHANNEL_NAMES,
    CRITICAL,
    DISPLAY_COLUMNS,
    HEALTHY,
    LABEL_COUNT_COLUMNS,
    WARNING,
)

DISPLAY_LABEL = "display_anomaly_status"


def with_display_label(silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``display_anomaly_status``, the current label of each reading."""
    return silver.withColumn(DISPLAY_LABEL, anomaly_label(rules))


def by_engine(df: DataFrame) -> DataFrame:
    """Order by ascending engine id, the NULL-id row last."""
    return df.orderBy(F.asc_nulls_last("engine_id"))


def fleet_kpis(gold: DataFrame) -> DataFrame:
    """One row: engines (distinct non-NULL ids), readings, and engines per grade.

    Empty Gold gives one row of zeros.
    """
    return gold.agg(
        F.count_distinct("engine_id").cast(T.LongType()).alias("total_engines"),
        F.coalesce(F.sum("total_records"), F.lit(0)).cast(T.LongType()).alias("total_records"),
        F.count_if(F.col("health_status") == CRITICAL).cast(T.LongType()).alias("critical_count"),
        F.count_if(F.col("health_status") == WARNING).cast(T.LongType()).alias("warning_count"),
        F.count_if(F.col("health_status") == HEALTHY).cast(T.LongType()).alias("healthy_count"),
    )


def health_distribution(gold: DataFrame) -> DataFrame:
    """Engines per grade, largest group first; grades with no engine have no row."""
    return (
        gold.groupBy("health_status")
        .agg(F.count(F.lit(1)).alias("engine_count"))
        .orderBy(F.desc("engine_count"), F.asc("health_status"))
    )


def engine_list(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL engine ids with stored readings, ascending."""
    return silver.select("engine_id").where(F.col("engine_id").isNotNull()).distinct().orderBy("engine_id")


def latest_snapshot(silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Each engine's most recent reading with its current label, by engine id.

    The most recent reading is the greatest by (cycle, processed_at, then the
    four channels), NULLs lowest and NaN highest, which is exactly Spark's
    ordering of a struct; ``max`` over that struct is aggregated partially in
    every task, so a hot engine never lands whole in one task.  NULL ids are
    left out.
    """
    key = F.struct(
        F.col("cycle").alias("cycle"),
        F.col("processed_at").alias("processed_at"),
        *[F.col(c).alias(c) for c in CHANNEL_NAMES],
    )
    latest = (
        silver.where(F.col("engine_id").isNotNull())
        .groupBy("engine_id")
        .agg(F.max(key).alias("_latest"))
        .select("engine_id", "_latest.*")
    )
    return with_display_label(latest, rules).select(*DISPLAY_COLUMNS).orderBy("engine_id")


def engine_trend(silver: DataFrame, engine_id: int) -> DataFrame:
    """One engine's (cycle, temperature) readings in ascending cycle order, NULL cycles last."""
    return (
        silver.where(F.col("engine_id") == F.lit(int(engine_id)))
        .select("cycle", "temperature_sensor")
        .orderBy(F.asc_nulls_last("cycle"))
    )


HEALTH_OVERVIEW_COLUMNS = [
    "engine_id",
    "total_records",
    "first_cycle",
    "latest_cycle",
    "avg_temperature",
    "max_temperature",
    "avg_pressure",
    "avg_rpm",
    "avg_fuel_flow",
    "total_anomaly_count",
    "health_status",
]

ANOMALY_BREAKDOWN_COLUMNS = [
    "engine_id",
    *LABEL_COUNT_COLUMNS.values(),
    "total_anomaly_count",
    "health_status",
]

ANOMALY_SERIES_COLUMNS = ["engine_id", *[LABEL_COUNT_COLUMNS[lbl] for lbl in ANOMALY_LABELS]]


def health_overview(gold: DataFrame) -> DataFrame:
    """The 11-column per-engine health table, NULL id last."""
    return by_engine(gold.select(*HEALTH_OVERVIEW_COLUMNS))


def anomaly_breakdown(gold: DataFrame) -> DataFrame:
    """Per-engine label counts, anomaly total and grade, NULL id last."""
    return by_engine(gold.select(*ANOMALY_BREAKDOWN_COLUMNS))


def anomaly_series(gold: DataFrame) -> DataFrame:
    """The three anomaly counts per engine, one column each (chart series)."""
    return gold.select(*ANOMALY_SERIES_COLUMNS)


def anomaly_series_long(gold: DataFrame) -> DataFrame:
    """The three anomaly counts per engine, one row per (engine, anomaly type)."""
    wide = gold.select(
        "engine_id", *[F.col(LABEL_COUNT_COLUMNS[lbl]).alias(lbl) for lbl in ANOMALY_LABELS]
    )
    return wide.unpivot("engine_id", ANOMALY_LABELS, "anomaly_type", "anomaly_count").select(
        "engine_id", "anomaly_type", F.col("anomaly_count").cast(T.LongType())
    )


def recent_readings(
    silver: DataFrame, n: int = 200, rules: Sequence[Rule] = DEFAULT_RULES, prune: bool = True
) -> DataFrame:
    """The newest ``n`` stored readings with their current labels.

    A whole micro-batch shares one ``processed_at``, so ties are broken by
    engine id, cycle and the channel values, making the result independent of
    partitioning.  The ordered take keeps at most ``n`` rows per task.

    With ``prune`` (the default) the view first reads only ``processed_at``
    to find the time of the ``n``-th newest reading (one small job), then
    keeps rows at or after it.  That cutoff is a literal, so it reaches the
    Parquet scan, and since Silver files are written in batch order the scan
    skips the row groups of all older history.
    """
    if prune and n > 0:
        newest = silver.select("processed_at").orderBy(F.desc_nulls_last("processed_at")).limit(n)
        cut = newest.agg(
            F.unix_micros(F.min("processed_at")).alias("t"), F.count("processed_at").alias("k")
        ).first()
        if cut is not None and cut["k"] == n and cut["t"] is not None:
            # Microseconds since the epoch: no time-zone or daylight-saving reading involved.
            silver = silver.where(F.col("processed_at") >= F.timestamp_micros(F.lit(cut["t"])))
    ordered = with_display_label(silver, rules).orderBy(
        F.desc("processed_at"),
        F.asc_nulls_last("engine_id"),
        F.desc_nulls_last("cycle"),
        *[F.desc_nulls_last(c) for c in CHANNEL_NAMES],
    )
    return ordered.limit(n).select(*DISPLAY_COLUMNS)
