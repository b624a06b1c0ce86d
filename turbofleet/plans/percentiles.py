"""Percentiles of long periods from small daily summaries of the stored history.

A summary is a KLL sketch: some kilobytes for each day and channel, however many
readings the day has.  Summaries can be merged, so any period is answered without
reading the history again, and later readings of a day are added as one more
summary of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbofleet.operators.history import is_finite
from turbofleet.schemas import CHANNELS

#: Size of a sketch; ranks are then off by about 0.15 % of the values.
SKETCH_SIZE = 2048
SHARES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def add_daily_summaries(silver: DataFrame, path: str) -> None:
    """Append one summary for each day (of ``processed_at``, UTC) and channel to the table at ``path``.

    Values that are NULL, NaN or infinite are left out.  Each reading must be
    added once only.
    """
    day = F.to_date(F.to_utc_timestamp("processed_at", F.current_timezone())).alias("day")
    rows = silver.where(F.col("processed_at").isNotNull()).select(day, *(F.when(is_finite(c), F.col(c)).alias(c) for c in CHANNELS))
    summaries = [F.struct(F.lit(c).alias("channel"), F.count(c).alias("n"), F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias("summary")).alias(c) for c in CHANNELS]
    daily = rows.groupBy("day").agg(*summaries).select("day", F.inline(F.array(*CHANNELS)))
    daily.where("n > 0").drop("n").write.mode("append").parquet(path)


def monthly_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Number of values, median and high percentiles of each month and channel, from the stored summaries alone."""
    stored = spark.read.schema("day date, channel string, summary binary").parquet(path)
    month = F.trunc("day", "month").alias("month")
    merged = stored.groupBy(month, "channel").agg(F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("summary"))
    shares = [F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return merged.select("month", "channel", F.kll_sketch_get_n_double("summary").alias("value_count"), *shares)
