"""Learned warning limits, and readings added to the stored history."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, normalize
from turbofleet import queries as q
from turbofleet.cli import main
from turbofleet.operators import reference_sql
from turbofleet.operators.warning_limits import warning_limits
from turbofleet.plans.refresh import refresh_gold
from turbofleet.plans.repair_history import repair_history
from turbofleet.sources.broker import read_recorded_stream
from turbofleet.sources.silver import read_silver
from turbofleet.sources.tables import CYCLE_LINES_SCHEMA, messages_path, read_cycle_lines, read_messages, read_processed_readings
from turbofleet.streaming.ingest import AVAILABLE_NOW, run_until_caught_up, start_ingest

FOLDERS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_warning_limits_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(q.warning_limits(spark, data_dir), reference_sql("warning_limits"), data_dir)


def test_blocks_of_values_change_no_limit(spark, sf0001):
    lines = read_cycle_lines(spark, sf0001)
    assert normalize(warning_limits(lines, value_blocks=1).collect()) == normalize(warning_limits(lines, value_blocks=7).collect())


def test_a_limit_warns_of_failure(spark):
    # Made up: sensor 1 rises in the last two of ten cycles, sensor 2 falls in the last one, all others stay.
    def line(cycle):
        return " ".join(map(str, ["1", cycle, 0, 0, 100, 5 + (cycle > 8), 7 - (cycle > 9), *[1] * 19]))

    lines = spark.createDataFrame([("00001_train_g1.txt", c, line(c)) for c in range(1, 11)] + [("00002_test_g1.txt", 1, line(1))], CYCLE_LINES_SCHEMA)
    found = {r.sensor: tuple(r)[4:] for r in warning_limits(lines, near_failure_cycles=2).collect()}
    assert found[1] == ("ABOVE", 5.0, 1.0, 0.0)
    assert found[2] == ("BELOW", 7.0, 0.5, 0.0)
    assert found[3] == ("ABOVE", 1.0, 0.0, 0.0)
    assert len(found) == 21
    assert warning_limits(lines, near_failure_cycles=10).count() == 0  # no reading is far from failure


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_adds_what_the_history_lacks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    times = {(r.topic, r.partition, r.offset): r.timestamp for r in read_messages(spark, data_dir).drop("value").collect()}
    stored = {(r.engine_id, r.cycle) for r in read_processed_readings(spark, data_dir).collect()}
    newest = {}
    for r in q.anomaly_labels(spark, data_dir).collect():
        key, message = (r.engine_id, r.cycle), (r.topic, r.partition, r.offset)
        if None not in key and key not in stored and (key not in newest or (times[message], *message) > newest[key][0]):
            newest[key] = (times[message], *message), r
    added = q.history_repair(spark, data_dir)
    columns = [c for c in added.columns if c != "processed_at"]
    assert newest
    assert normalize(added.select(*columns).collect()) == normalize([[r[c] for c in columns] for _, r in newest.values()])
    assert added.select("processed_at").distinct().count() == 1


def test_readers_see_repairs_and_a_second_one_adds_nothing(spark, sf0001, scratch, capsys):
    messages, silver = read_messages(spark, sf0001), f"{scratch}/silver"
    first = messages.where("partition = 0")
    first.write.parquet(f"{scratch}/topic")
    run_until_caught_up(start_ingest(read_recorded_stream(spark, f"{scratch}/topic"), silver, f"{scratch}/checkpoint", AVAILABLE_NOW))
    before = read_silver(spark, silver)
    stored = normalize(before.collect())
    added = normalize(repair_history(messages, silver).collect())
    assert added
    after = read_silver(spark, silver)
    assert normalize(after.collect()) == stored + added
    assert repair_history(messages, silver).count() == 0
    assert normalize(read_silver(spark, silver).collect()) == stored + added
    main(["repair-history", "--topic-folder", messages_path(sf0001), "--silver", silver], spark)
    assert capsys.readouterr().out == "Readings added: 0\n"
    gold = refresh_gold(spark, silver, f"{scratch}/gold")
    assert gold.agg({"total_records": "sum"}).first()[0] == after.count()
    # The ingest goes on as before.
    messages.where("partition = 1").write.mode("append").parquet(f"{scratch}/topic")
    run_until_caught_up(start_ingest(read_recorded_stream(spark, f"{scratch}/topic"), silver, f"{scratch}/checkpoint", AVAILABLE_NOW))
    assert read_silver(spark, silver).count() == after.count() + messages.where("partition = 1").count()
