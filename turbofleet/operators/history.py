"""Questions to the whole stored history: clean readings, scores, grade changes, gaps.

One engine, condition or batch may hold a large share of all readings, so each
job reduces the history inside the reading tasks before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turbofleet.functions.grading import DEFAULT_POLICY, GradePolicy
from turbofleet.functions.labels import DEFAULT_RULES, Rule, anomaly_label, is_anomaly
from turbofleet.functions.numeric import round_half_up
from turbofleet.schemas import CHANNELS, CRITICAL, HEALTHY, SETTING_NAMES, SILVER_COLUMNS, WARNING
from turbofleet.sources.storage import new_work_dir

#: Decimal places to which the three settings are rounded to tell operating conditions apart.
CONDITION_PLACES = (0, 2, 0)
CONDITION_KEYS = ["condition_1", "condition_2", "condition_3"]
#: Cycles that one task looks through for gaps.
GAP_BLOCK_CYCLES = 65536


def has_keys() -> Column:
    """Whether a reading names its engine and cycle."""
    return F.col("engine_id").isNotNull() & F.col("cycle").isNotNull()


def is_finite(column: str) -> Column:
    """True for numbers, false for NULL, NaN and the infinities."""
    return F.coalesce(F.abs(column) < float("inf"), F.lit(False))


def operating_condition() -> list[Column]:
    """The rounded settings as ``CONDITION_KEYS``; all NULL unless all three are finite."""
    known = is_finite(SETTING_NAMES[0]) & is_finite(SETTING_NAMES[1]) & is_finite(SETTING_NAMES[2])
    # Adding zero turns minus zero into zero.
    rounded = [F.when(known, F.round(s, places) + 0.0) for s, places in zip(SETTING_NAMES, CONDITION_PLACES, strict=True)]
    return [setting.alias(key) for setting, key in zip(rounded, CONDITION_KEYS, strict=True)]


def clean_readings(silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Each (engine_id, cycle) once, as the whole row stored last, with its current label.

    Of rows stored at the same time the one with the greatest channels, then
    settings, stays (NULL is smallest, NaN greatest).  Rows without an engine
    or a cycle are left out.
    """
    newest = F.max(F.struct("processed_at", *CHANNELS, *SETTING_NAMES)).alias("_row")
    once = silver.where(has_keys()).groupBy("engine_id", "cycle").agg(newest).select("engine_id", "cycle", "_row.*")
    return once.withColumn("anomaly_status", anomaly_label(rules)).select(*SILVER_COLUMNS)


def readings_not_stored(readings: DataFrame, silver: DataFrame) -> DataFrame:
    """Decoded messages whose (engine_id, cycle) no row of ``silver`` has, each pair once, as sent last.

    ``readings`` also have the broker's timestamp, topic, partition and offset,
    which decide in this order.  Messages without an engine or a cycle are left out.
    """
    sent = [c for c in readings.columns if c not in ("engine_id", "cycle")]
    order = ["timestamp", "topic", "partition", "offset"]
    newest = F.max(F.struct(*order, *(c for c in sent if c not in order))).alias("_row")
    once = readings.where(has_keys()).groupBy("engine_id", "cycle").agg(newest)
    stored = silver.where(has_keys()).select("engine_id", "cycle").distinct()
    return once.join(stored, ["engine_id", "cycle"], "left_anti").select("engine_id", "cycle", "_row.*")


def condition_scores(silver: DataFrame) -> DataFrame:
    """Every reading's channels as standard deviations from the mean of its operating condition.

    The means and deviations cover all finite values of a condition.  A score is
    NULL where the value is not finite or the condition shows no spread, and
    everything is NULL for a reading whose settings are not all finite.
    """
    keys = CONDITION_KEYS
    finite = [F.when(is_finite(c), F.col(c)).alias(c) for c in CHANNELS]
    rows = silver.select("engine_id", "cycle", "processed_at", *operating_condition(), *finite)
    spreads = []
    for c in CHANNELS:
        # Rounding errors must not pass for a spread.
        spread = F.when(F.min(c) < F.max(c), F.stddev_samp(c))
        spreads += [F.avg(c).alias(f"_{c}_mean"), spread.alias(f"_{c}_spread")]
    # Once stored, Spark knows the table's size and sends it to the readings if it is small.
    stored = new_work_dir(silver.sparkSession, "condition-spreads")
    rows.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(*spreads).write.parquet(stored)
    scored = rows.join(silver.sparkSession.read.parquet(stored), keys, "left")
    scores = [((F.col(c) - F.col(f"_{c}_mean")) / F.col(f"_{c}_spread")).alias(c.replace("_sensor", "_score")) for c in CHANNELS]
    return scored.select("engine_id", "cycle", "processed_at", *keys, *scores)


def grade_changes(silver: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, policy: GradePolicy = DEFAULT_POLICY) -> DataFrame:
    """When each engine's grade changed, its first grade included.

    Grades only get worse, and the batch times of an engine's n-th anomalies and
    of its first hot reading decide them.  So a task hands on no more than the
    first few anomalies of each engine.
    """
    rows = silver.where(F.col("processed_at").isNotNull())
    hot = round_half_up(F.col("temperature_sensor")) > policy.max_temperature_above
    starts = rows.groupBy("engine_id").agg(F.min("processed_at").alias("first_at"), F.min(F.when(hot, F.col("processed_at"))).alias("hot_at"))
    nth = F.row_number().over(Window.partitionBy("engine_id").orderBy("processed_at"))
    anomalies = rows.where(is_anomaly(rules)).select("engine_id", "processed_at", nth.alias("_nth"))
    warning, critical = policy.warning_above + 1, policy.critical_above + 1
    limits = anomalies.where(F.col("_nth") <= max(warning, critical)).select(
        "engine_id",
        F.when(F.col("_nth") == warning, F.col("processed_at")).alias("many_at"),
        F.when(F.col("_nth") == critical, F.col("processed_at")).alias("critical_at"),
    )
    times = ["first_at", "hot_at", "many_at", "critical_at"]
    engines = starts.unionByName(limits, allowMissingColumns=True).groupBy("engine_id").agg(*(F.min(t).alias(t) for t in times))
    engines = engines.withColumn("warning_at", F.least("hot_at", "many_at"))
    # A grade shows only if no worse one holds from the same time on.
    steps = F.array(
        _step(HEALTHY, "first_at", F.least("warning_at", "critical_at")),
        _step(WARNING, "warning_at", F.col("critical_at")),
        _step(CRITICAL, "critical_at", F.lit(None).cast("timestamp")),
    )
    shown = engines.select("engine_id", F.array_compact(steps).alias("steps"))
    changes = F.transform(
        "steps",
        lambda step, i: F.struct(
            step["at"].alias("changed_at"), F.get("steps", i - 1)["grade"].alias("previous_status"), step["grade"].alias("health_status")
        ),
    )
    return shown.select("engine_id", F.inline(changes))


def _step(grade: str, at: str, worse_at: Column) -> Column:
    """struct(at, grade), or NULL where the grade is never reached or a worse one comes no later."""
    shows = F.col(at).isNotNull() & (worse_at.isNull() | (worse_at > F.col(at)))
    return F.when(shows, F.struct(F.col(at).alias("at"), F.lit(grade).alias("grade")))


def missing_cycles(silver: DataFrame, block_cycles: int = GAP_BLOCK_CYCLES) -> DataFrame:
    """Unbroken runs of cycles, from 1 to an engine's greatest stored one, that no reading has.

    Cycles are compared with their predecessors in blocks, and each block's
    first one with the last of the block before, so a long-lived engine is
    spread over many tasks.
    """
    stored = silver.where(F.col("engine_id").isNotNull() & (F.col("cycle") >= 1)).select("engine_id", "cycle").distinct()
    stored = stored.withColumn("_block", F.floor(F.col("cycle") / block_cycles))
    inside = Window.partitionBy("engine_id", "_block").orderBy("cycle")
    pairs = stored.select("engine_id", F.lag("cycle").over(inside).alias("_before"), "cycle")
    blocks = stored.groupBy("engine_id", "_block").agg(F.min("cycle").alias("cycle"), F.max("cycle").alias("_last"))
    between = Window.partitionBy("engine_id").orderBy("_block")
    edges = blocks.select("engine_id", F.lag("_last", 1, 0).over(between).alias("_before"), "cycle")
    gaps = pairs.unionByName(edges).where(F.col("cycle") - F.col("_before") > 1)
    return gaps.select(
        "engine_id",
        (F.col("_before") + 1).alias("first_missing"),
        (F.col("cycle") - 1).alias("last_missing"),
        (F.col("cycle") - F.col("_before") - 1).cast("long").alias("missing_count"),
    )
