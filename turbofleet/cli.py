"""Command-line jobs: ``python -m turbofleet <job> ...``.

Jobs
  publish        raw cycle files -> one JSON message per accepted reading, to Kafka or a topic folder
  ingest         message stream -> Silver (runs until stopped; --trigger available-now to catch up and stop)
  backfill       every message already on the topic -> Silver, in one bounded run
  repair-history add to Silver the readings that the topic has and Silver lacks
  refresh-gold   Silver -> gated Gold rebuild and verification
  gold-stream    Silver -> Gold kept incrementally (only new Silver files are read)
  verify-gold    read Gold back and report its row count; fails when it is empty
  health         print or write the graded per-engine summary of a data folder
  dashboard      write every monitoring view from Silver and Gold

Paths may be any Hadoop-supported URI.  Submit with ``spark-submit`` on a
cluster; locally, ``--master local[8]`` starts an in-process session.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turbofleet.schemas import DEFAULT_TOPIC
from turbofleet.streaming.ingest import AVAILABLE_NOW, DEFAULT_TRIGGER, PREVIEW_ROWS

SHOWN_ROWS = 20


def _show_by_engine(df: DataFrame) -> None:
    """Print the first rows in engine order, cells untruncated, and how many there are."""
    from turbofleet.operators.views import by_engine

    total = df.count()
    if total > SHOWN_ROWS:
        print(f"{SHOWN_ROWS} of {total} engines:")
    by_engine(df).show(SHOWN_ROWS, truncate=False)


def _stream_source(spark: SparkSession, args: argparse.Namespace, starting_offsets: str) -> DataFrame:
    from turbofleet.sources.broker import read_kafka_stream, read_recorded_stream

    if args.topic_folder:
        if getattr(args, "starting_offsets", None) or args.max_offsets_per_trigger:
            raise SystemExit("--starting-offsets and --max-offsets-per-trigger apply to Kafka; "
                             "a recorded-topic folder is always read from its first file")
        return read_recorded_stream(spark, args.topic_folder)
    if not args.servers:
        raise SystemExit("give --servers (Kafka) or --topic-folder (recorded broker records)")
    return read_kafka_stream(spark, args.servers, args.topic, starting_offsets, args.max_offsets_per_trigger)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    from turbofleet.operators.messages import encode_messages
    from turbofleet.operators.raw import first_files, fleet_union, position_from_name, record_cap, reject_lines
    from turbofleet.plans.end_to_end import load_fleet
    from turbofleet.sources.broker import publish_to_folder, write_kafka
    from turbofleet.sources.raw_files import read_cycle_files
    from turbofleet.sources.storage import replace_table
    from turbofleet.sources.tables import CYCLE_LINES_SCHEMA

    if not (args.servers or args.topic_folder):
        raise SystemExit("give --servers (Kafka) or --topic-folder (recorded broker records)")
    if args.lines_table:
        lines = spark.read.schema(CYCLE_LINES_SCHEMA).parquet(args.lines_table)
        unnumbered = lines.select("file_name").distinct().where(position_from_name().isNull()).limit(5).collect()
        if unnumbered:
            names = ", ".join(str(r.file_name) for r in unnumbered)
            raise SystemExit(f"file names need a five-digit position prefix to namespace engine ids: {names}")
        fleet = fleet_union(first_files(lines, args.records))
    else:
        # Positions follow the order of the files on the command line.
        fleet = load_fleet(spark, args.files, numbered=bool(args.records))
    if args.rejects:
        source = lines if args.lines_table else read_cycle_files(spark, args.files)
        replace_table(reject_lines(source), args.rejects)
    capped = record_cap(fleet, args.records or None, positions_from_names=bool(args.lines_table))
    messages = encode_messages(capped).select("value")
    if args.topic_folder:
        publish_to_folder(messages, args.topic_folder, args.topic)
    else:
        write_kafka(messages, args.servers, args.topic)


def _ingest(spark: SparkSession, args: argparse.Namespace, backfill: bool = False) -> None:
    from turbofleet.streaming.ingest import run_until_caught_up, run_until_one_ends, start_ingest

    offsets = "earliest" if backfill else (args.starting_offsets or "latest")
    trigger = AVAILABLE_NOW if backfill else args.trigger
    queries = start_ingest(
        _stream_source(spark, args, offsets), args.silver, args.checkpoint, trigger, console=getattr(args, "console", False),
        console_rows=getattr(args, "console_rows", PREVIEW_ROWS),
    )
    if trigger == AVAILABLE_NOW:
        run_until_caught_up(queries)
    else:
        run_until_one_ends(queries)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    from turbofleet.plans.repair_history import repair_history
    from turbofleet.schemas import BROKER_RECORD_SCHEMA
    from turbofleet.sources.broker import read_kafka

    if args.topic_folder:
        messages = spark.read.schema(BROKER_RECORD_SCHEMA).parquet(args.topic_folder)
    elif args.servers:
        messages = read_kafka(spark, args.servers, args.topic)
    else:
        raise SystemExit("give --servers (Kafka) or --topic-folder (recorded broker records)")
    print(f"Readings added: {repair_history(messages, args.silver).count()}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    from turbofleet.plans.refresh import refresh_gold

    gold = refresh_gold(spark, args.silver, args.gold)
    print(f"Gold written to {args.gold}: {gold.count()} rows")
    _show_by_engine(gold)


def _gold_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from turbofleet.sources.gold import read_gold
    from turbofleet.streaming.gold_stream import start_gold_stream
    from turbofleet.streaming.ingest import run_until_caught_up

    query = start_gold_stream(spark, args.silver, args.gold, args.checkpoint, args.trigger)
    if args.trigger == AVAILABLE_NOW:
        run_until_caught_up([query])
        _show_by_engine(read_gold(spark, args.gold))
    else:
        query.awaitTermination()


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    from turbofleet.sources.gold import verify_gold

    print(f"Gold rows: {verify_gold(spark, args.gold).first()['gold_rows']}")


def _health(spark: SparkSession, args: argparse.Namespace) -> None:
    from turbofleet.queries import engine_health_summary
    from turbofleet.sources.gold import write_gold

    gold = engine_health_summary(spark, args.data_dir)
    if args.out:
        write_gold(gold, args.out)
    else:
        _show_by_engine(gold)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    from turbofleet.plans.dashboard import refresh_dashboard

    refresh_dashboard(spark, args.silver, args.gold, args.out, args.engine_id).show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The argument parser of all jobs."""
    parser = argparse.ArgumentParser(prog="turbofleet", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    def topic_args(p: argparse.ArgumentParser) -> None:
        p.add_argument("--servers", help="Kafka bootstrap servers")
        p.add_argument("--topic", default=DEFAULT_TOPIC)
        p.add_argument("--topic-folder", help="folder of recorded broker records instead of Kafka")

    p = jobs.add_parser("publish", help="raw cycle files -> telemetry messages")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--files", nargs="+", help="cycle text files, in file-position order")
    src.add_argument("--lines-table", help="Parquet table of (file_name, line_no, line)")
    p.add_argument("--records", type=int, help="publish only the first so many readings; without it, or with 0, all of them")
    p.add_argument("--rejects", help="write unreadable lines (with the reason) to this Parquet folder")
    topic_args(p)

    for name, help_text in (("ingest", "message stream -> Silver"), ("backfill", "all messages -> Silver, then stop")):
        p = jobs.add_parser(name, help=help_text)
        topic_args(p)
        p.add_argument("--silver", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--max-offsets-per-trigger", type=int, help="bound each micro-batch (Kafka)")
        if name == "ingest":
            p.add_argument("--trigger", default=DEFAULT_TRIGGER, help=f"interval, or {AVAILABLE_NOW}")
            p.add_argument("--starting-offsets", help="Kafka only: latest (default) or earliest")
            p.add_argument("--console", action="store_true", help="also print each micro-batch")
            p.add_argument("--console-rows", type=int, default=PREVIEW_ROWS, help="rows printed of each micro-batch")

    p = jobs.add_parser("repair-history", help="add to Silver what only the topic has")
    topic_args(p)
    p.add_argument("--silver", required=True)

    p = jobs.add_parser("refresh-gold", help="Silver -> Gold behind quality gates")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)

    p = jobs.add_parser("gold-stream", help="keep Gold up to date from new Silver files")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default=AVAILABLE_NOW, help=f"{AVAILABLE_NOW} (default) or an interval")

    p = jobs.add_parser("verify-gold", help="report Gold's row count; fail when empty")
    p.add_argument("--gold", required=True)

    p = jobs.add_parser("health", help="graded per-engine summary of a data folder")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--out", help="write Parquet here instead of printing")

    p = jobs.add_parser("dashboard", help="write all monitoring views")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--engine-id", type=int)
    return parser


JOBS = {
    "publish": _publish,
    "ingest": _ingest,
    "backfill": lambda spark, args: _ingest(spark, args, backfill=True),
    "repair-history": _repair,
    "refresh-gold": _refresh,
    "gold-stream": _gold_stream,
    "verify-gold": _verify,
    "health": _health,
    "dashboard": _dashboard,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job; ``spark`` reuses an existing session."""
    args = build_parser().parse_args(argv)
    if spark is None:
        from turbofleet.session import create_session

        spark = create_session(f"turbofleet-{args.job}", master=args.master)
    JOBS[args.job](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
