"""Wear onset, survival curves, joint sensor scores and stored percentiles."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from turbofleet import queries as q
from turbofleet.operators import joint_scores, reference_sql, wear
from turbofleet.operators.history import operating_condition
from turbofleet.operators.raw import fleet_union
from turbofleet.plans.percentiles import SHARES, add_daily_summaries, monthly_percentiles
from turbofleet.schemas import CHANNELS, SENSOR_NAMES, SILVER_SCHEMA
from turbofleet.sources.tables import read_cycle_lines, read_processed_readings

FOLDERS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("block_cycles", [65536, 7])
def test_wear_onset_matches_reference_sql(spark, request, folder, block_cycles):
    data_dir = request.getfixturevalue(folder)
    found = wear.wear_onset(read_processed_readings(spark, data_dir), block_cycles)
    columns, expected = duckdb_rows(reference_sql("wear_onset"), data_dir)
    assert found.columns == columns
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert rows.keys() == {r[:3] for r in expected}
    for row in expected:
        assert rows[row[:3]] == pytest.approx(row[3:], rel=1e-9)


def readings(spark, *values):
    """Stored readings of made-up (engine, cycle, temperature)."""
    rows = [(e, c, None, None, None, t, None, None, None, "NORMAL", datetime(2026, 9, 1 + i % 9)) for i, (e, c, t) in enumerate(values)]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_wear_onset_of_odd_engines(spark):
    steady, one_cycle = [(1, c, 5.0) for c in range(9)], [(2, 4, 1.0), (2, 4, 2.0)]
    tied = [(3, 1, 0.0), (3, 2, 1.0), (3, 3, 0.0)]  # both splits explain the same
    odd = [(4, 1, 1.0), (4, 2, math.nan), (4, 3, None), (4, 4, math.inf), (4, 5, 3.0), (4, None, 9.0), (None, 1, 9.0)]
    found = wear.wear_onset(readings(spark, *steady, *one_cycle, *tied, *odd)).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(3, "temperature_sensor", 2), (4, "temperature_sensor", 5)]
    assert next(r for r in found if r.engine_id == 4)[3:] == (1.0, 3.0, 1.0)


@pytest.mark.parametrize("block_cycles", [65536, 3])
def test_wear_onset_of_channels_with_values_at_other_cycles(spark, block_cycles):
    # Made-up temperature, pressure, rpm and fuel flow of one engine; its last reading is stored twice.
    values = [(1.0, 7.0, None, None), (1.0, 7.0, None, None), (5.0, 7.0, None, None), (5.0, None, math.nan, None), *[(None, None, 2.0, None)] * 3, *[(None, None, 8.0, None)] * 2]
    rows = [(1, min(i, 8), None, None, None, *channels, "NORMAL", datetime(2026, 9, 1)) for i, channels in enumerate(values, 1)]
    found = wear.wear_onset(spark.createDataFrame(rows, SILVER_SCHEMA), block_cycles).collect()
    onsets = {r.channel: tuple(r)[2:] for r in found}
    assert len(found) == 2 and onsets == {"temperature_sensor": pytest.approx((3, 1.0, 5.0, 1.0)), "rpm_sensor": pytest.approx((8, 2.0, 8.0, 1.0))}
    assert not wear.wear_onset(spark.createDataFrame([], SILVER_SCHEMA), block_cycles).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_survival_curves_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(q.survival_curves(spark, data_dir), reference_sql("survival_curves"), data_dir)


def test_survival_counts_engines_that_are_still_running(spark):
    def line(engine, cycle):
        return " ".join(map(str, [engine, cycle, *[1] * 24]))

    ends = {"00001_train_g1.txt": [3, 3, 5], "00000_test_g1.txt": [2, 3, 9]}
    rows = [(name, i, line(i, c)) for name, last in ends.items() for i, end in enumerate(last) for c in (1, end, end)]
    found = wear.survival_curves(spark.createDataFrame(rows, "file_name string, line_no int, line string")).orderBy("cycle").collect()
    assert [tuple(r)[:4] for r in found] == [("g1", 3, 5, 2), ("g1", 5, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([3 / 5, 3 / 10])


@pytest.mark.parametrize("folder", FOLDERS)
def test_joint_scores_equal_numpy(spark, request, folder):
    lines = read_cycle_lines(spark, request.getfixturevalue(folder))
    conditions = defaultdict(list)
    for row in fleet_union(lines).select("file_name", "line_no", F.array(*operating_condition()), F.array(*SENSOR_NAMES)).collect():
        conditions[tuple(row[2])].append(row)
    # Lines can share a name and number, but then they are equal.
    found = {(r.file_name, r.line_no): r.distance for r in joint_scores.joint_sensor_scores(lines).collect()}
    checked = 0
    for rows in conditions.values():
        x = np.array([r[3] for r in rows])
        x = x[:, x.min(0) < x.max(0)]
        n, p = x.shape
        distances = [found[r[0], r[1]] for r in rows]
        if not p or n <= p:
            assert distances == [None] * n
            continue
        x = (x - x.mean(0)) / x.std(0)
        if p > 1 and np.linalg.cond(np.corrcoef(x, rowvar=False)) > 1e10:
            continue
        exact = np.sqrt(np.einsum("ij,jk,ik->i", x, np.linalg.inv(np.atleast_2d(np.cov(x, rowvar=False))), x))
        np.testing.assert_allclose(np.array(distances, float), exact, rtol=1e-5, atol=1e-7)
        assert np.square(exact).sum() == pytest.approx((n - 1) * p)
        checked += n
    assert checked


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_stay_within_their_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = defaultdict(list)
    for row in read_processed_readings(spark, data_dir).select("processed_at", *CHANNELS).collect():
        for channel in CHANNELS:
            if row[channel] is not None and math.isfinite(row[channel]):
                values[row.processed_at.date().replace(day=1), channel].append(row[channel])
    found = {(r.month, r.channel): r for r in q.channel_percentiles(spark, data_dir).collect()}
    assert found.keys() == values.keys()
    for key, all_values in values.items():
        all_values.sort()
        n, row = len(all_values), found[key]
        assert row.value_count == n and row.p50 <= row.p95 <= row.p99
        for name, share in SHARES.items():
            assert bisect_left(all_values, row[name]) / n <= share + 0.005
            assert bisect_right(all_values, row[name]) / n >= share - 0.005


def test_later_readings_are_merged(spark, scratch):
    path = f"{scratch}/summaries"
    for values in ([(1, c, float(c)) for c in range(1000)], [(1, c, float(c)) for c in range(1000, 2000)], []):
        add_daily_summaries(readings(spark, *values), path)
    (row,) = monthly_percentiles(spark, path).collect()
    assert (row.channel, row.value_count) == ("temperature_sensor", 2000)
    assert row.p50 == pytest.approx(1000, abs=10) and row.p99 == pytest.approx(1980, abs=10)
