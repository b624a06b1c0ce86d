"""Warning limits learned from engines that were recorded until they failed.

One operating condition may hold most readings, so tasks first count equal
sensor values, and the running counts over a condition's values are taken in
blocks that hold about equally many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turbofleet.operators.history import CONDITION_KEYS, operating_condition
from turbofleet.operators.raw import parse_lines
from turbofleet.schemas import SENSOR_NAMES
from turbofleet.sources.storage import new_work_dir

#: An engine with fewer cycles than this left is near failure.
NEAR_FAILURE_CYCLES = 30
ABOVE, BELOW = "ABOVE", "BELOW"
#: Blocks into which a condition's values of a sensor are cut.
VALUE_BLOCKS = 64


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back: its size is then known, and small tables are sent to large ones."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def warning_limits(lines: DataFrame, near_failure_cycles: int = NEAR_FAILURE_CYCLES, value_blocks: int = VALUE_BLOCKS) -> DataFrame:
    """For every operating condition and sensor the limit that best tells engines near failure from others.

    Learned from the accepted lines of ``_train_`` files.  A limit is a value that
    the sensor had; ABOVE warns at greater values, BELOW at smaller ones.  The
    best one has the greatest lead of its hit rate (readings near failure that
    warn) over its false alarm rate (others that warn), compared exactly; ties go
    to the fewest warnings, then to ABOVE.  Conditions without readings of both
    kinds have no row.
    """
    readings = parse_lines(lines.where(F.contains("file_name", F.lit("_train_"))))
    ends = readings.groupBy(F.col("file_name").alias("_file"), F.col("engine_id").alias("_engine")).agg(F.max("cycle").alias("_last"))
    same_engine = (F.col("file_name") == F.col("_file")) & F.col("engine_id").eqNullSafe(F.col("_engine"))
    near = F.coalesce(F.col("_last") - F.col("cycle") < near_failure_cycles, F.lit(False)).alias("is_near")
    marked = readings.join(_stored(ends, "engine-ends"), same_engine).select(near, *operating_condition(), F.posexplode(F.array(*SENSOR_NAMES)).alias("_place", "value"))

    sensor = [*CONDITION_KEYS, "sensor"]
    known = marked.where(F.col(CONDITION_KEYS[0]).isNotNull()).withColumn("sensor", F.col("_place") + 1)
    values = _stored(known.groupBy(*sensor, "value").agg(F.count_if("is_near").alias("near"), F.count_if(~F.col("is_near")).alias("other")), "sensor-values")
    cuts = F.percentile_approx("value", [i / value_blocks for i in range(1, value_blocks)]) if value_blocks > 1 else F.array().cast("array<double>")
    totals = values.groupBy(*sensor).agg(cuts.alias("cuts"), F.sum("near").alias("all_near"), F.sum("other").alias("all_other"))
    placed = values.join(_stored(totals.where("all_near > 0 and all_other > 0"), "sensor-totals"), sensor)
    placed = placed.withColumn("block", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")

    def sum_before(name: str, window: Window) -> F.Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    blocks = placed.groupBy(*sensor, "block").agg(F.sum("near").alias("near"), F.sum("other").alias("other"))
    earlier = Window.partitionBy(*sensor).orderBy("block")
    starts = blocks.select(*sensor, "block", sum_before("near", earlier).alias("near_before"), sum_before("other", earlier).alias("other_before"))
    smaller = Window.partitionBy(*sensor, "block").orderBy("value")
    sums = placed.withColumns({"near_inside": sum_before("near", smaller), "other_inside": sum_before("other", smaller)}).join(starts, [*sensor, "block"])
    below = F.struct((F.col("near_before") + F.col("near_inside")).alias("hits"), (F.col("other_before") + F.col("other_inside")).alias("alarms"), F.lit(BELOW).alias("direction"))
    above = F.struct(
        (F.col("all_near") - F.col("near") - below["hits"]).alias("hits"), (F.col("all_other") - F.col("other") - below["alarms"]).alias("alarms"), F.lit(ABOVE).alias("direction")
    )
    limits = sums.select(*sensor, "value", "all_near", "all_other", F.inline(F.array(above, below)))
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("hits", "alarms", "all_near", "all_other")}
    lead = exact["hits"] * exact["all_other"] - exact["alarms"] * exact["all_near"]
    order = F.struct(lead.alias("lead"), (-F.col("hits") - F.col("alarms")).alias("fewest"), (F.col("direction") == ABOVE).alias("above"))
    best = limits.groupBy(*sensor).agg(F.max_by(F.struct("direction", "value", "hits", "alarms", "all_near", "all_other"), order).alias("best"))
    return best.select(
        *sensor,
        "best.direction",
        F.col("best.value").alias("warning_limit"),
        (F.col("best.hits") / F.col("best.all_near")).alias("hit_rate"),
        (F.col("best.alarms") / F.col("best.all_other")).alias("false_alarm_rate"),
    )
