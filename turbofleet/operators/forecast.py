"""Forecast how many cycles engines have left, learned from engines recorded until they failed.

Random forests predict the logarithm of the remaining cycles from one reading
alone.  Engines recorded until failure are dealt to a few folds, and each is
judged by a forest that has seen none of its fold, so no forecast knows its own
engine's end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbofleet.operators.raw import ID_STRIDE, fleet_engine_id, parse_lines, position_from_name
from turbofleet.schemas import RAW_FIELD_NAMES
from turbofleet.sources.storage import new_work_dir

#: Part of the names of files that follow their engines until failure.
UNTIL_FAILURE = "_train_"
FOLDS = 4


def _fold(readings: DataFrame, folds: int) -> Column:
    """The fold of a reading's engine; two engines or more are never all in one.

    Engines are parted at the quantiles of their hashes.  Those without a known
    failure go to the last fold, which may hold no other engine.
    """
    ends_known = F.col("remaining_cycles").isNotNull()
    place = F.shiftrightunsigned(F.xxhash64("file_name", "local_id"), 12)  # quantiles are doubles, exact up to 2^53
    places = readings.where(ends_known).select(place.alias("place")).distinct()
    cuts = places.agg(F.percentile_approx("place", [i / folds for i in range(1, folds)], 10000)).first()[0] or []
    return F.when(ends_known, sum(((place > cut).cast("int") for cut in cuts), F.lit(0))).otherwise(folds - 1)


def remaining_life(lines: DataFrame, folds: int = FOLDS, trees: int = 20, depth: int = 8, seed: int = 1) -> DataFrame:
    """One row per accepted cycle line: its known and its predicted number of cycles until failure.

    ``remaining_cycles`` is NULL unless the file follows its engines until
    failure.  ``predicted_cycles`` is NULL only where no other engine's failure
    is known.
    """
    spark = lines.sparkSession
    readings = parse_lines(lines).withColumnRenamed("engine_id", "local_id")
    engine = ["file_name", "local_id"]
    ends = readings.where(F.col("file_name").contains(UNTIL_FAILURE)).groupBy(*engine).agg(F.max("cycle").alias("_end"))
    known = readings.join(ends, engine, "left").withColumn("remaining_cycles", F.col("_end") - F.col("cycle"))
    # Every forest reads the parsed lines again, so they are stored.
    stored = new_work_dir(spark, "life-readings")
    known.drop("_end").write.parquet(stored)
    known = spark.read.parquet(stored)

    inputs = [c for c in RAW_FIELD_NAMES if c != "engine_id"]
    values = {c: F.coalesce(F.when(F.abs(c) < float("inf"), F.col(c)), F.lit(0)).cast("double") for c in inputs}
    kept = known.select(*engine, "line_no", F.col("cycle").alias("_cycle"), "remaining_cycles", _fold(known, folds).alias("_fold"), *(v.alias(c) for c, v in values.items()))
    rows = VectorAssembler(inputCols=inputs, outputCol="_inputs").transform(kept).withColumn("_log", F.log1p("remaining_cycles"))
    # Drawing rows would make a forecast depend on how the table is stored; the trees differ by their columns.
    forest = RandomForestRegressor(
        featuresCol="_inputs", labelCol="_log", predictionCol="_predicted", numTrees=trees, maxDepth=depth, bootstrap=False, seed=seed
    )

    judged = []
    for fold in range(folds):
        others = rows.where((F.col("_fold") != fold) & F.col("_log").isNotNull())
        own = rows.where(F.col("_fold") == fold)
        judged.append(own.withColumn("_predicted", F.lit(None).cast("double")) if others.isEmpty() else forest.fit(others).transform(own))
    return reduce(DataFrame.unionByName, judged).select(
        "file_name",
        "line_no",
        fleet_engine_id(F.col("local_id"), position_from_name(), ID_STRIDE).alias("engine_id"),
        F.col("_cycle").alias("cycle"),
        "remaining_cycles",
        F.expm1("_predicted").alias("predicted_cycles"),
    )
