"""Raw line parsing, id namespacing, the record cap, labels and grades."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from turbofleet.functions.grading import grade_reason, health_status
from turbofleet.functions.labels import DEFAULT_RULES, anomaly_label, with_limit
from turbofleet.operators.raw import (
    check_local_ids,
    first_files,
    fleet_union,
    fleet_union_ordered,
    parse_lines,
    parse_lines_lenient,
    positions_from_list,
    record_cap,
    reject_lines,
)
from turbofleet.sources.raw_files import read_cycle_files
from turbofleet.sources.tables import CYCLE_LINES_SCHEMA


def _line(values):
    return " ".join(str(v) for v in values)


GOOD = [1, 5, -0.0007, 0.0003, 100.0, *[float(1000 * i + 5) / 100 for i in range(1, 22)]]


def _lines(spark, rows):
    return spark.createDataFrame(rows, CYCLE_LINES_SCHEMA)


def test_separators_extras_and_number_forms(spark):
    # Made-up cycle lines, some deliberately malformed.
    base = _line(GOOD)
    rows = [
        ("00000_a.txt", 1, base),
        ("00000_a.txt", 2, "  \t" + base.replace(" ", " \t  ") + " \r"),
        ("00000_a.txt", 3, base + " 7 NaN"),
        ("00000_a.txt", 4, "1.0 5 -7e-04 3.0E-4 1e2 " + _line(GOOD[5:])),
        ("00000_a.txt", 5, "   "),
        ("00000_a.txt", 6, ""),
        ("00000_a.txt", 7, _line(GOOD[:20])),
        ("00000_a.txt", 8, base.replace("100.0", "1,5")),
        ("00000_a.txt", 9, base.replace("100.0", "--")),
        ("00000_a.txt", 10, _line(GOOD[:20]) + " err"),
        ("00000_a.txt", 11, "-3.9 " + _line(GOOD[1:])),
    ]
    parsed = {r.line_no: r for r in parse_lines(_lines(spark, rows)).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 11]
    for n in (1, 2, 3, 4):
        r = parsed[n]
        assert (r.engine_id, r.cycle, r.op_setting_1, r.op_setting_2, r.op_setting_3) == (1, 5, -0.0007, 0.0003, 100.0)
        assert r.sensor_21 == GOOD[-1]
    assert parsed[11].engine_id == -3  # truncated toward zero
    rejects = {r.line_no: (r.reason, r.field_count) for r in reject_lines(_lines(spark, rows)).collect()}
    assert rejects == {7: ("SHORT", 20), 8: ("NON_NUMERIC", 26), 9: ("NON_NUMERIC", 26), 10: ("SHORT", 21)}
    lenient = {r.line_no: r for r in parse_lines_lenient(_lines(spark, rows)).collect()}
    assert sorted(lenient) == [1, 2, 3, 4, 7, 8, 9, 10, 11]
    assert lenient[7].sensor_15 == GOOD[19] and lenient[7].sensor_16 is None
    assert lenient[8].op_setting_3 is None and lenient[8].sensor_1 == GOOD[5]


def test_fleet_ids_follow_file_position(spark):
    rows = [(f"0000{p}_x.txt", 1, _line(GOOD)) for p in range(3)]
    ids = sorted(r.engine_id for r in fleet_union(_lines(spark, rows)).collect())
    assert ids == [1, 1001, 2001]
    ordered = fleet_union_ordered(
        _lines(spark, [("test_FD001.txt", 1, _line(GOOD)), ("train_FD001.txt", 1, _line(GOOD))]),
        positions_from_list(spark, ["test_FD001.txt", "train_FD001.txt"]),
    )
    assert sorted(r.engine_id for r in ordered.collect()) == [1, 1001]
    big = _lines(spark, [("00000_x.txt", 1, "1001 " + _line(GOOD[1:]))])
    assert check_local_ids(parse_lines(big)).count() == 1


def test_record_cap_is_global_in_file_then_line_order(spark):
    rows = [(f"0000{p}_x.txt", n, _line([n, n, *GOOD[2:]])) for p in (1, 0) for n in (3, 1, 2)]
    fleet = fleet_union(_lines(spark, rows))
    capped = [(r.position, r.line_no) for r in record_cap(fleet, 4).collect()]
    assert sorted(capped) == [(0, 1), (0, 2), (0, 3), (1, 1)]
    assert record_cap(fleet, 100).count() == 6
    assert record_cap(fleet, None).count() == 6


def test_cycle_files_keep_line_numbers(spark, scratch):
    paths = []
    for name, lines in [("00000_a.txt", [_line(GOOD), "", _line(GOOD[:3])]), ("00001_b.txt", [_line(GOOD)] * 2)]:
        path = os.path.join(scratch, name)
        with open(path, "w") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
        paths.append(path)
    got = sorted((r.file_name, r.line_no, r.line.strip()) for r in read_cycle_files(spark, paths).collect())
    assert [(f, n) for f, n, _ in got] == [("00000_a.txt", 1), ("00000_a.txt", 2), ("00000_a.txt", 3), ("00001_b.txt", 1), ("00001_b.txt", 2)]
    assert got[1][2] == "" and got[2][2] == _line(GOOD[:3])


def test_cycle_files_split_across_tasks_keep_line_numbers(spark, scratch):
    path = os.path.join(scratch, "00000_big.txt")
    with open(path, "w") as fh:
        for n in range(1, 20001):
            fh.write(_line([1, n, *GOOD[2:]]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        df = read_cycle_files(spark, [path])
        bad = parse_lines(df).where(F.col("cycle") != F.col("line_no")).count()
        assert df.count() == 20000 and bad == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


NAN = float("nan")
# temperature, pressure, fuel flow, expected label
LABEL_CASES = [
    (642.0, 554.0, 521.0, "NORMAL"),
    (643.0, 553.0, 522.0, "NORMAL"),
    (643.01, 554.0, 521.0, "HIGH_TEMPERATURE"),
    (642.0, 552.99, 521.0, "LOW_PRESSURE"),
    (642.0, 554.0, 522.01, "HIGH_FUEL_FLOW"),
    (644.0, 552.0, 523.0, "HIGH_TEMPERATURE"),
    (642.0, 552.0, 523.0, "LOW_PRESSURE"),
    (None, 552.0, 521.0, "LOW_PRESSURE"),
    (None, None, None, "NORMAL"),
    (NAN, 554.0, 521.0, "HIGH_TEMPERATURE"),
    (642.0, NAN, 521.0, "NORMAL"),
    (642.0, 554.0, NAN, "HIGH_FUEL_FLOW"),
    (float("inf"), 554.0, 521.0, "HIGH_TEMPERATURE"),
    (642.0, float("-inf"), 521.0, "LOW_PRESSURE"),
]


def test_label_rules(spark):
    df = spark.createDataFrame(
        [(i, t, p, f) for i, (t, p, f, _) in enumerate(LABEL_CASES)],
        "i int, temperature_sensor double, pressure_sensor double, fuel_flow_sensor double",
    )
    got = {r.i: r.label for r in df.select("i", anomaly_label().alias("label")).collect()}
    assert got == {i: c[3] for i, c in enumerate(LABEL_CASES)}
    proposed = with_limit(DEFAULT_RULES, "HIGH_TEMPERATURE", 642.9)
    assert df.where(F.col("i") == 1).select(anomaly_label(proposed)).first()[0] == "HIGH_TEMPERATURE"


# anomalies, maximum temperature before rounding, expected grade, expected reason
GRADE_CASES = [
    (0, 642.0, "HEALTHY", "WITHIN_LIMITS"),
    (5, 643.5, "HEALTHY", "WITHIN_LIMITS"),
    (6, 642.0, "WARNING", "ANOMALIES_OVER_5"),
    (20, 642.0, "WARNING", "ANOMALIES_OVER_5"),
    (21, 642.0, "CRITICAL", "ANOMALIES_OVER_20"),
    (21, 650.0, "CRITICAL", "ANOMALIES_OVER_20"),
    (1, 643.504, "HEALTHY", "WITHIN_LIMITS"),
    (1, 643.505, "WARNING", "MAX_TEMPERATURE_OVER_643_5"),
    (0, None, "HEALTHY", "WITHIN_LIMITS"),
    (1, NAN, "WARNING", "MAX_TEMPERATURE_OVER_643_5"),
]


def test_grades_use_rounded_maximum(spark):
    df = spark.createDataFrame(
        [(i, n, t) for i, (n, t, _, _) in enumerate(GRADE_CASES)], "i int, total_anomaly_count bigint, raw_max double"
    ).withColumn("max_temperature", F.round("raw_max", 2))
    got = {r.i: (r.g, r.why) for r in df.select("i", health_status().alias("g"), grade_reason().alias("why")).collect()}
    assert got == {i: (c[2], c[3]) for i, c in enumerate(GRADE_CASES)}


@pytest.mark.parametrize("values,expected", [
    ([1.0, 2.0], 1.5),
    ([0.005, 0.0], 0.0),  # mean 0.0025 rounds to 0.0
    ([0.015, 0.0], 0.01),  # mean 0.0075 rounds half up to 0.01
    ([643.505], 643.51),
    ([1.0, float("nan")], NAN),
    ([1.0, float("inf")], float("inf")),
    ([float("-inf"), float("inf")], NAN),
    ([None, 2.0], 2.0),
    ([None], None),
    ([-0.015, 0.0], -0.01),  # half away from zero, like ROUND
    ([-1.0, -2.0], -1.5),
    ([250000.005, 250000.015], 250000.01),  # values beyond the integer fast path
    ([250000.005, 0.005], 125000.01),
    ([643.495, 643.515, 643.505], 643.51),
])
def test_exact_means(spark, values, expected):
    from turbofleet.functions.numeric import finish_mean, mean_parts, mean_total

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(*mean_parts("x")).select("*", mean_total("x")).select(finish_mean("x").alias("m")).first().m
    if expected is None:
        assert got is None
    elif expected != expected:
        assert got != got
    else:
        assert got == expected


@pytest.mark.parametrize("n,block,by_name", [(1, 2, False), (7, 3, True), (1000, 2, False), (1000, 64, True), (1387, 5, True), (5000, 2, False)])
def test_record_cap_matches_a_sorted_take(spark, sf001, n, block, by_name):
    from turbofleet import queries as q

    fleet = q.fleet_union(spark, sf001)
    keys = sorted((r.position, r.file_name, r.line_no) for r in fleet.select("position", "file_name", "line_no").collect())
    got = sorted((r.position, r.file_name, r.line_no) for r in record_cap(fleet, n, block, by_name).collect())
    assert got == keys[:n]


def test_record_cap_puts_files_without_a_position_last(spark):
    rows = [("notes.txt", 1, _line(GOOD)), ("00001_x.txt", 1, _line(GOOD)), ("00001_x.txt", 2, _line(GOOD))]
    fleet = fleet_union(_lines(spark, rows))
    assert sorted(r.file_name for r in record_cap(fleet, 2).collect()) == ["00001_x.txt", "00001_x.txt"]
    assert sorted(r.file_name for r in record_cap(fleet, 3).collect())[-1] == "notes.txt"


def test_first_files_bound_what_a_cap_reads(spark):
    rows = [(f"0000{f}_x.txt", i, _line(GOOD) if i % 3 == 0 else "bad") for f in range(1, 6) for i in range(1, 7)]
    lines = _lines(spark, [*rows, ("-notes.txt", 1, _line(GOOD))])
    for n, files in ((1, 1), (2, 1), (3, 2), (10, 5)):
        some = first_files(lines, n)
        kept = {r.file_name for r in some.select("file_name").distinct().collect()} - {"-notes.txt"}
        # A look ahead may double what was read, never less than the cap needs.
        assert files <= len(kept) <= max(2 * files, 2) and kept == {f"0000{i}_x.txt" for i in range(1, len(kept) + 1)}
        key = lambda df: sorted((r.file_name, r.line_no) for r in record_cap(fleet_union(df), n, 4, True).collect())
        assert key(some) == key(lines)
    assert first_files(lines, 11).count() == lines.count()


def test_unnumbered_lines_are_read_once(spark, scratch):
    with open(f"{scratch}/00000_x.txt", "w") as f:
        f.write("a\nb\n")
    lines = read_cycle_files(spark, f"{scratch}/00000_x.txt", numbered=False)
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(map(tuple, lines.collect())) == [("00000_x.txt", None, "a"), ("00000_x.txt", None, "b")]


def test_huge_and_overflowing_values(spark):
    from turbofleet.functions.numeric import finish_mean, mean_parts, mean_total

    df = spark.createDataFrame([(600.0,), (1e30,)], "x double")
    got = df.agg(*mean_parts("x")).select("*", mean_total("x")).select(finish_mean("x").alias("m")).first().m
    assert got == pytest.approx(5e29)
    rows = [("00001_x.txt", 1, "2147483000 " + _line(GOOD[1:]))]
    assert [r.engine_id for r in fleet_union(_lines(spark, rows)).collect()] == [None]


def test_long_bad_lines_are_rejected_quickly(spark):
    import time

    # Made-up lines built to make a backtracking pattern explode.
    rows = [("00000_x.txt", i, " ".join(["123"] * 25 + ["x"] * i)) for i in range(1, 4)]
    start = time.perf_counter()
    assert reject_lines(_lines(spark, rows)).count() == 3
    assert time.perf_counter() - start < 30


def test_large_readings_and_rule_edges(spark):
    from turbofleet.functions.labels import Rule
    from turbofleet.functions.numeric import finish_mean, mean_parts, mean_total

    for values, expected in (([1e23, 2e23], 1.5e23), ([5e26, 5e26], 5e26), ([9e26] * 20, 9e26), ([123456.785, 0.005], 61728.4)):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        got = df.agg(*mean_parts("x")).select("*", mean_total("x")).select(finish_mean("x").alias("m")).first().m
        assert got == pytest.approx(expected, rel=1e-12)
    off = with_limit(DEFAULT_RULES, "HIGH_FUEL_FLOW", float("inf"))
    row = spark.createDataFrame([(642.0, 554.0, 1e9)], "temperature_sensor double, pressure_sensor double, fuel_flow_sensor double")
    assert row.select(anomaly_label(off)).first()[0] == "NORMAL"
    with pytest.raises(ValueError):
        Rule("O'RING", "temperature_sensor", ">", 1.0)


def test_line_terminator_characters_are_not_whitespace(spark):
    # Made-up lines ending in Unicode line terminators.
    rows = [("00000_x.txt", i, " ".join(["1"] * 25 + ["2" + end])) for i, end in enumerate(["\u0085", "\u2028", ""], 1)]
    reasons = {r.line_no: r.reason for r in reject_lines(_lines(spark, rows)).collect()}
    assert reasons == {1: "NON_NUMERIC", 2: "NON_NUMERIC"}
    assert [r.line_no for r in parse_lines(_lines(spark, rows)).collect()] == [3]
