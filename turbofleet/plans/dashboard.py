"""Compute every monitoring view of the fleet health page in one run.

Silver and Gold are opened leniently (a missing table reads as empty), each
view is computed by Spark and written to ``<out>/<view>``, and the run returns
one row per view with its row count.  Gold is small (one row per engine) and
is cached for the run; a view that can't be written keeps its old rows; Silver is not cached, and each view scans only the
columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbofleet.functions.labels import DEFAULT_RULES, Rule
from turbofleet.operators import views
from turbofleet.sources.gold import read_gold
from turbofleet.sources.silver import read_silver
from turbofleet.sources.storage import swap_table


def dashboard_views(
    silver: DataFrame, gold: DataFrame, engine_id: int | None, rules: Sequence[Rule] = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Every view of the health page, by name, as lazy DataFrames."""
    out = {
        "fleet_kpis": views.fleet_kpis(gold),
        "health_distribution": views.health_distribution(gold),
        "health_overview": views.health_overview(gold),
        "anomaly_breakdown": views.anomaly_breakdown(gold),
        "anomaly_series": views.anomaly_series(gold),
        "engine_list": views.engine_list(silver),
        "latest_snapshot": views.latest_snapshot(silver, rules),
        "recent_readings": views.recent_readings(silver, 200, rules),
    }
    if engine_id is not None:
        out["engine_trend"] = views.engine_trend(silver, engine_id)
    else:
        # No engine to show: an empty trend still replaces the previous one.
        out["engine_trend"] = silver.select("cycle", "temperature_sensor").where(F.lit(False))
    return out


def refresh_dashboard(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    out_path: str,
    engine_id: int | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Write all views under ``out_path``; return (view, row_count) per view.

    Without ``engine_id`` the trend shows the first engine of the engine list,
    as the page's selector does.
    """
    silver = read_silver(spark, silver_path)
    gold = read_gold(spark, gold_path).cache()
    try:
        root = out_path.rstrip("/")
        swap_table(views.engine_list(silver), f"{root}/engine_list")
        engines = spark.read.parquet(f"{root}/engine_list")
        counts = [("engine_list", engines.count())]
        if engine_id is None:
            engine_id = engines.agg(F.min("engine_id")).first()[0]
        for name, df in dashboard_views(silver, gold, engine_id, rules).items():
            if name != "engine_list":
                swap_table(df, f"{root}/{name}")
                counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    finally:
        gold.unpersist()
    return spark.createDataFrame(counts, "view string, row_count bigint").withColumn(
        "path", F.concat(F.lit(root + "/"), F.col("view"))
    )
