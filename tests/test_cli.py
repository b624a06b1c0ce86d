"""Command-line jobs, run in-process on the test session."""

from __future__ import annotations

import os

import pytest

from turbofleet.cli import build_parser, main
from turbofleet.sources.gold import read_gold
from turbofleet.sources.silver import read_silver


def test_parser_defaults_follow_the_streaming_job():
    args = build_parser().parse_args(["ingest", "--servers", "b:9092", "--silver", "s", "--checkpoint", "c"])
    assert (args.topic, args.trigger, args.starting_offsets, args.console) == (
        "turbofan-telemetry", "5 seconds", None, False,
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["refresh-gold", "--silver", "s"])


def test_publish_ingest_refresh_verify(spark, sf0001, scratch, capsys):
    lines = os.path.join(sf0001, "cycle_text_lines.parquet")
    topic, silver, cp, gold = (f"{scratch}/{n}" for n in ("topic", "silver", "cp", "gold"))
    assert main(["publish", "--lines-table", lines, "--topic-folder", topic, "--records", "0"], spark) == 0
    main(["backfill", "--topic-folder", topic, "--silver", silver, "--checkpoint", cp], spark)
    main(["ingest", "--topic-folder", topic, "--silver", silver, "--checkpoint", cp, "--trigger", "available-now"], spark)
    from turbofleet import queries as q

    assert read_silver(spark, silver).count() == q.fleet_union(spark, sf0001).count()
    main(["refresh-gold", "--silver", silver, "--gold", gold], spark)
    main(["verify-gold", "--gold", gold], spark)
    out = capsys.readouterr().out
    assert f"Gold rows: {read_gold(spark, gold).count()}" in out
    assert f"Gold written to {gold}: {read_gold(spark, gold).count()} rows" in out


def test_publish_caps_records(spark, sf0001, scratch):
    lines = os.path.join(sf0001, "cycle_text_lines.parquet")
    main(["publish", "--lines-table", lines, "--topic-folder", f"{scratch}/topic", "--records", "25",
          "--rejects", f"{scratch}/rejects"], spark)
    assert spark.read.parquet(f"{scratch}/topic").count() == 25
    from turbofleet import queries as q

    assert spark.read.parquet(f"{scratch}/rejects").count() == q.raw_line_rejects(spark, sf0001).count()


def test_health_job_writes_gold(spark, sf0001, scratch):
    main(["health", "--data-dir", sf0001, "--out", f"{scratch}/gold"], spark)
    assert read_gold(spark, f"{scratch}/gold").count() > 0


def test_publish_from_text_files_uses_list_positions(spark, scratch):
    good = " ".join(["1", "1"] + ["0.5"] * 24)
    paths = []
    for name in ("test_FD001.txt", "train_FD001.txt"):
        path = os.path.join(scratch, name)
        with open(path, "w") as fh:
            fh.write(good + "\n\n" + good.replace("1 1 ", "2 1 ", 1) + "\n")
        paths.append(path)
    main(["publish", "--files", *paths, "--topic-folder", f"{scratch}/topic", "--records", "0"], spark)
    import json

    ids = sorted(json.loads(r.value.decode())["engine_id"] for r in spark.read.parquet(f"{scratch}/topic").collect())
    assert ids == [1, 2, 1001, 1002]


def test_gold_stream_job(spark, sf0001, scratch, capsys):
    silver = os.path.join(sf0001, "processed_readings.parquet")
    main(["gold-stream", "--silver", silver, "--gold", f"{scratch}/gold", "--checkpoint", f"{scratch}/cp"], spark)
    from turbofleet.sources.gold import read_gold
    from turbofleet import queries as q

    got = read_gold(spark, f"{scratch}/gold").drop("analytics_updated_at")
    want = q.engine_health_summary(spark, sf0001).drop("analytics_updated_at")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_repeated_publishing_keeps_message_keys_unique(spark, sf0001, scratch):
    lines = os.path.join(sf0001, "cycle_text_lines.parquet")
    for _ in range(2):
        main(["publish", "--lines-table", lines, "--topic-folder", f"{scratch}/topic", "--records", "0"], spark)
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.count() == topic.select("topic", "partition", "offset").distinct().count()
    per_partition = topic.groupBy("partition").agg({"offset": "max", "*": "count"}).collect()
    assert all(r["max(offset)"] == r["count(1)"] - 1 for r in per_partition)  # dense from 0


def test_publish_cap_follows_list_order_not_name_order(spark, scratch):
    paths = []
    for name, ids in (("b.txt", (1, 2)), ("a.txt", (1, 2, 3))):
        path = os.path.join(scratch, name)
        with open(path, "w") as fh:
            fh.write("\n".join(" ".join([str(i), "1"] + ["0.5"] * 24) for i in ids) + "\n")
        paths.append(path)
    main(["publish", "--files", *paths, "--topic-folder", f"{scratch}/topic", "--records", "3"], spark)
    import json

    ids = sorted(json.loads(r.value.decode())["engine_id"] for r in spark.read.parquet(f"{scratch}/topic").collect())
    assert ids == [1, 2, 1001]


def test_broker_only_options_are_refused_for_a_topic_folder(spark, scratch):
    with pytest.raises(SystemExit):
        main(["ingest", "--topic-folder", f"{scratch}/t", "--silver", f"{scratch}/s", "--checkpoint", f"{scratch}/c",
              "--starting-offsets", "latest"], spark)
