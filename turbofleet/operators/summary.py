"""Per-engine summary and health grade (the Gold table).

One ``groupBy('engine_id')`` pass computes the extent, the rounded channel
statistics, the label counts and the freshness of every engine.  Spark splits
it into a partial aggregate before the shuffle and a final one after, so a
hot engine holding a large share of all readings costs one partial row per
task, not a skewed partition.  Readings with a NULL id form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.functions.grading import DEFAULT_POLICY, GradePolicy, grade_reason, health_status
from turbofleet.functions.labels import DEFAULT_RULES, Rule, anomaly_label, is_anomaly
from turbofleet.functions.numeric import finish_mean, mean_parts, mean_total, round_half_up
from turbofleet.schemas import (
    HIGH_FUEL_FLOW,
    HIGH_TEMPERATURE,
    LABEL_COUNT_COLUMNS,
    LOW_PRESSURE,
    SUMMARY_SCHEMA,
)

LABEL_COLUMN = "computed_anomaly_status"

# Gold mean column -> Silver channel it averages.
MEAN_COLUMNS = {
    "avg_temperature": "temperature_sensor",
    "avg_pressure": "pressure_sensor",
    "avg_rpm": "rpm_sensor",
    "avg_fuel_flow": "fuel_flow_sensor",
}


def relabel(readings: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, output: str = LABEL_COLUMN) -> DataFrame:
    """Add the current label of every reading; the stored label plays no part."""
    return readings.withColumn(output, anomaly_label(rules))


def summary_aggregates(label: str = LABEL_COLUMN, with_freshness: bool = True) -> list[Column]:
    """The aggregate expressions of one engine's summary (before finishing).

    ``label`` names a column holding each reading's current label.
    """
    aggs = [
        F.count(F.lit(1)).alias("total_records"),
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("latest_cycle"),
        F.max("temperature_sensor").alias("_max_temperature"),
    ]
    for channel in MEAN_COLUMNS.values():
        aggs += mean_parts(channel)
    aggs += [F.expr(f"count_if(`{label}` = '{lbl}') AS `{col}`") for lbl, col in LABEL_COUNT_COLUMNS.items()]
    if with_freshness:
        aggs.append(F.max("processed_at").alias("last_processed_at"))
    return aggs


def labelled_channels(readings: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, with_freshness: bool = True) -> DataFrame:
    """The columns a summary reads, plus each reading's current label."""
    cols = ["engine_id", "cycle", *MEAN_COLUMNS.values()]
    if with_freshness:
        cols.append("processed_at")
    return readings.select(*cols, anomaly_label(rules).alias(LABEL_COLUMN))


def finish_summary(aggregated: DataFrame, with_freshness: bool = True) -> DataFrame:
    """Rounded statistics in Gold column order and types from ``summary_aggregates`` output."""
    types = {f.name: f.dataType.simpleString() for f in SUMMARY_SCHEMA.fields}
    exprs = {
        "engine_id": "engine_id",
        "total_records": "total_records",
        "first_cycle": "first_cycle",
        "latest_cycle": "latest_cycle",
        "max_temperature": "round(_max_temperature, 2)",
        **{c: f"`{c}`" for c in LABEL_COUNT_COLUMNS.values()},
        "last_processed_at": "last_processed_at",
    }
    totals = aggregated.select("*", *[mean_total(c) for c in MEAN_COLUMNS.values()])
    cols = []
    for name in SUMMARY_SCHEMA.fieldNames():
        if name == "last_processed_at" and not with_freshness:
            continue
        if name in MEAN_COLUMNS:
            cols.append(finish_mean(MEAN_COLUMNS[name]).alias(name))
        else:
            cols.append(F.expr(f"CAST({exprs[name]} AS {types[name]}) AS `{name}`"))
    return totals.select(*cols)


def summarize_engines(readings: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row per engine: extent, rounded statistics, label counts, freshness."""
    aggregated = labelled_channels(readings, rules).groupBy("engine_id").agg(*summary_aggregates())
    return finish_summary(aggregated)


ANOMALY_TOTAL_SQL = " + ".join(f"`{LABEL_COUNT_COLUMNS[lbl]}`" for lbl in (HIGH_TEMPERATURE, LOW_PRESSURE, HIGH_FUEL_FLOW))


def anomaly_total() -> Column:
    """HIGH_TEMPERATURE + LOW_PRESSURE + HIGH_FUEL_FLOW counts."""
    return F.expr(f"CAST({ANOMALY_TOTAL_SQL} AS BIGINT)")


def grade(summary: DataFrame, policy: GradePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``total_anomaly_count`` and ``health_status`` to a summary."""
    with_total = summary.select("*", anomaly_total().alias("total_anomaly_count"))
    return with_total.select("*", health_status(policy).alias("health_status"))


def engine_health(
    readings: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    policy: GradePolicy = DEFAULT_POLICY,
    updated_at: Column | None = None,
) -> DataFrame:
    """The Gold table: graded summary of every engine, stamped with the run time.

    ``updated_at`` defaults to ``current_timestamp()``, which Spark fixes once
    per query, so every row carries the same value.
    """
    stamp = F.current_timestamp() if updated_at is None else updated_at.cast(T.TimestampType())
    graded = grade(summarize_engines(readings, rules), policy)
    return graded.select(
        *SUMMARY_SCHEMA.fieldNames(), "total_anomaly_count", "health_status", stamp.alias("analytics_updated_at")
    )


def grade_reasons(gold: DataFrame, policy: GradePolicy = DEFAULT_POLICY) -> DataFrame:
    """Each engine's grade with the grading branch that decided it."""
    return gold.select("engine_id", "health_status", grade_reason(policy).alias("grade_reason"))


def threshold_what_if(
    readings: DataFrame,
    proposed_rules: Sequence[Rule],
    rules: Sequence[Rule] = DEFAULT_RULES,
    policy: GradePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Grades under the current and a proposed rule set, in one aggregation pass."""
    labels = readings.select(
        "engine_id",
        "temperature_sensor",
        is_anomaly(rules).alias("_current"),
        is_anomaly(proposed_rules).alias("_proposed"),
    )
    agg = labels.groupBy("engine_id").agg(
        F.count_if("_current").alias("_current_anomalies"),
        F.count_if("_proposed").alias("_proposed_anomalies"),
        round_half_up(F.max("temperature_sensor")).alias("_max_temperature"),
    )
    out = agg.select(
        "engine_id",
        health_status(policy, "_current_anomalies", "_max_temperature").alias("current_status"),
        health_status(policy, "_proposed_anomalies", "_max_temperature").alias("proposed_status"),
    )
    return out.withColumn("changed", F.col("current_status") != F.col("proposed_status"))
