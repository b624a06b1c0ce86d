"""Remaining-life forecasts: accuracy on engines not learned from, and what they may rest on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from turbofleet import queries as q
from turbofleet.operators.forecast import remaining_life
from turbofleet.operators.raw import fleet_union
from turbofleet.sources.tables import CYCLE_LINES_SCHEMA, read_cycle_lines


def test_forecast_beats_the_mean(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = q.remaining_life_forecast(spark, data_dir).toPandas()
    fleet = fleet_union(read_cycle_lines(spark, data_dir)).select("file_name", "line_no", "engine_id", "cycle").toPandas()
    keys = ["file_name", "line_no"]
    assert rows[fleet.columns].sort_values(keys).reset_index(drop=True).equals(fleet.sort_values(keys).reset_index(drop=True))
    assert rows.predicted_cycles.between(0, 1e6).all()
    known = rows[rows.remaining_cycles.notna()]
    error = (known.predicted_cycles - known.remaining_cycles).abs().mean()
    assert error < 0.5 * (known.remaining_cycles - known.remaining_cycles.mean()).abs().mean()


def _lines(spark, engines):
    """Made-up readings: (file, engine, cycles) with one sensor that rises."""
    rows = [(f, 1000 * e + c, " ".join(map(str, [e, c, 0, 0, 0, c, *[1] * 20]))) for f, e, cycles in engines for c in range(1, cycles + 1)]
    return spark.createDataFrame(rows, CYCLE_LINES_SCHEMA)


def test_one_known_engine_serves_all_but_itself(spark):
    found = remaining_life(_lines(spark, [("00001_train_a", 1, 9), ("00000_test_a", 1, 4)]), folds=3)
    assert {r.engine_id for r in found.where("predicted_cycles is null").collect()} == {1001}
    assert found.where("predicted_cycles is not null").count() == 4


def test_later_readings_do_not_change_earlier_forecasts(spark):
    others = [("00001_train_a", 1, 30), ("00001_train_a", 2, 20), ("00001_train_a", 3, 25)]
    whole, cut = (remaining_life(_lines(spark, [*others, ("00002_train_b", 1, n)])).where("engine_id = 2001 and cycle <= 8") for n in (24, 8))
    first, second = (dict(d.select("cycle", F.round("predicted_cycles", 9)).collect()) for d in (whole, cut))
    assert first == second and len(first) == 8


def test_no_lines(spark):
    assert remaining_life(_lines(spark, []).limit(0)).isEmpty()
