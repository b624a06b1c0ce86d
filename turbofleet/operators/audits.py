"""Audits of the stored history: stale labels, replays, late rows, batches, totals.

Every audit is an aggregation keyed so that no single engine or batch has to
fit in one task: partial aggregation runs before each shuffle, and distinct
counts are planned by Spark as a two-level aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.functions.labels import DEFAULT_RULES, Rule, anomaly_label, is_anomaly
from turbofleet.schemas import LABEL_COUNT_COLUMNS

LABEL_COLUMN = "computed_anomaly_status"


def stale_label_audit(silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Cross-count of stored labels against labels under the current rule."""
    return (
        silver.select("anomaly_status", anomaly_label(rules).alias(LABEL_COLUMN))
        .groupBy("anomaly_status", LABEL_COLUMN)
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )


def label_distribution(silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Stored readings per current label; labels with no readings have no row."""
    return (
        silver.select(anomaly_label(rules).alias("anomaly_status"))
        .groupBy("anomaly_status")
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )


def replay_duplicates(silver: DataFrame) -> DataFrame:
    """(engine_id, cycle) pairs stored more than once, with copies and batches."""
    return (
        silver.where(F.col("engine_id").isNotNull() & F.col("cycle").isNotNull())
        .groupBy("engine_id", "cycle")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("processed_at").cast(T.LongType()).alias("batches"),
        )
        .where(F.col("copies") >= 2)
    )


def late_readings(silver: DataFrame) -> DataFrame:
    """Readings stored after a higher cycle of the same engine was already stored.

    The history is first reduced to one row per (engine, batch) with the
    batch's highest cycle; a running maximum over an engine's earlier batches
    gives ``later_cycle_seen``.  That reduced table has one row per batch an
    engine appears in, so even an engine holding a large share of all
    readings is cheap to window over.  Only batches whose lowest cycle is late
    are then matched with their readings, by (engine, batch).
    """
    # A reading without a batch time is never earlier or later than another.
    rows = silver.where(
        F.col("engine_id").isNotNull() & F.col("cycle").isNotNull() & F.col("processed_at").isNotNull()
    ).select("engine_id", "cycle", "processed_at")
    batches = rows.groupBy("engine_id", "processed_at").agg(F.max("cycle").alias("_batch_max"), F.min("cycle").alias("_batch_min"))
    earlier = Window.partitionBy("engine_id").orderBy("processed_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = batches.withColumn("later_cycle_seen", F.max("_batch_max").over(earlier)).where(
        F.col("_batch_min") < F.col("later_cycle_seen")
    )
    return (
        rows.join(seen.select("engine_id", "processed_at", "later_cycle_seen"), ["engine_id", "processed_at"])
        .where(F.col("cycle") < F.col("later_cycle_seen"))
        .select("engine_id", "cycle", "processed_at", "later_cycle_seen")
        .distinct()
    )


def microbatch_sizes(silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows, distinct engines and current anomalies per stored micro-batch."""
    return silver.groupBy("processed_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("engine_id").cast(T.LongType()).alias("engine_count"),
        F.count_if(is_anomaly(rules)).cast(T.LongType()).alias("anomaly_count"),
    )


def approx_engine_count(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL engine ids.

    With a relative standard deviation of 1% the estimate stays well within
    5% of the exact count; small counts are exact and no ids give 0.
    """
    return silver.agg(F.approx_count_distinct("engine_id", relative_sd).cast(T.DoubleType()).alias("engine_estimate"))


def gold_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Check that Gold accounts for every stored reading exactly once.

    Silver's and Gold's totals are two one-row aggregates combined without a
    join.  Evaluating the result fails (``raise_error``) unless
    silver_rows = gold_total_records = label_count_total and gold_rows equals
    the distinct non-NULL ids plus one for a NULL-id group.
    """
    label_total = sum((F.col(c) for c in LABEL_COUNT_COLUMNS.values()), F.lit(0))
    null_long = F.lit(None).cast(T.LongType())
    silver_side = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("engine_id").isNull()).cast(T.LongType()).alias("null_engine_rows"),
        F.count_distinct("engine_id").cast(T.LongType()).alias("_silver_engines"),
    ).select(
        "silver_rows",
        "null_engine_rows",
        "_silver_engines",
        null_long.alias("gold_total_records"),
        null_long.alias("label_count_total"),
        null_long.alias("gold_rows"),
    )
    gold_side = gold.agg(
        F.coalesce(F.sum("total_records"), F.lit(0)).cast(T.LongType()).alias("gold_total_records"),
        F.coalesce(F.sum(label_total), F.lit(0)).cast(T.LongType()).alias("label_count_total"),
        F.count(F.lit(1)).alias("gold_rows"),
    ).select(
        null_long.alias("silver_rows"),
        null_long.alias("null_engine_rows"),
        null_long.alias("_silver_engines"),
        "gold_total_records",
        "label_count_total",
        "gold_rows",
    )
    both = silver_side.unionByName(gold_side).agg(
        *[F.max(c).alias(c) for c in silver_side.columns]
    )
    expected_rows = F.col("_silver_engines") + F.when(F.col("null_engine_rows") > 0, 1).otherwise(0)
    laws = (
        (F.col("silver_rows") == F.col("gold_total_records"))
        & (F.col("gold_total_records") == F.col("label_count_total"))
        & (F.col("gold_rows") == expected_rows)
    )
    # As a filter the check runs whichever columns are asked for.
    checked = F.when(laws, F.lit(True)).otherwise(
        F.raise_error(F.lit("Gold does not reconcile with Silver")).cast(T.BooleanType())
    )
    return both.where(checked).select(
        "silver_rows",
        "gold_total_records",
        "label_count_total",
        "gold_rows",
        "null_engine_rows",
    )
