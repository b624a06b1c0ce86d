"""Raw cycle files -> messages -> Silver -> Gold, as one workload.

Accepted lines of every file become fleet readings with namespaced ids, are
encoded as JSON messages and published to the topic, streamed into Silver
through the checkpointed ingest job, and summarised into Gold by the gated
refresh.  With a broker, publish with ``sources.broker.write_kafka`` and
subscribe with ``read_kafka_stream``; without one, the topic is a folder of
recorded broker records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from turbofleet.operators.messages import encode_messages
from turbofleet.operators.raw import fleet_union, fleet_union_ordered, positions_from_list
from turbofleet.plans.refresh import refresh_gold
from turbofleet.sources.broker import publish_to_folder, read_recorded_stream
from turbofleet.sources.raw_files import read_cycle_files
from turbofleet.sources.storage import is_file
from turbofleet.streaming.ingest import AVAILABLE_NOW, run_until_caught_up, start_ingest


@dataclass(frozen=True)
class PipelinePaths:
    topic: str
    silver: str
    silver_checkpoint: str
    gold: str

    @classmethod
    def under(cls, root: str) -> PipelinePaths:
        root = root.rstrip("/")
        return cls(f"{root}/topic", f"{root}/silver", f"{root}/checkpoints/silver", f"{root}/gold")


def load_fleet(spark: SparkSession, paths: Sequence[str], numbered: bool = True) -> DataFrame:
    """Accepted readings of an ordered list of raw cycle files, ids namespaced.

    The file at list position ``p`` adds ``1000 * p`` to its local engine ids
    (for example test then train files for each condition group, in turn).
    Without ``numbered`` the lines have no numbers and the files are read once.
    """
    for path in paths:
        if not is_file(spark, path):
            raise ValueError(f"{path} is not a single existing file; list each cycle file in its position")
    names = [path.rstrip("/").rsplit("/", 1)[-1] for path in paths]
    if len(set(names)) != len(names):
        raise ValueError("file names must be distinct to take their list positions")
    return fleet_union_ordered(read_cycle_files(spark, list(paths), numbered), positions_from_list(spark, names))


def publish_fleet(lines: DataFrame, topic_path: str) -> None:
    """Publish one message per accepted reading of the raw lines."""
    publish_to_folder(encode_messages(fleet_union(lines)).select("value"), topic_path)


def text_to_gold(spark: SparkSession, lines: DataFrame, paths: PipelinePaths) -> DataFrame:
    """Publish the raw lines, stream them into Silver, refresh Gold; return Gold."""
    publish_fleet(lines, paths.topic)
    stream = read_recorded_stream(spark, paths.topic)
    run_until_caught_up(start_ingest(stream, paths.silver, paths.silver_checkpoint, AVAILABLE_NOW))
    return refresh_gold(spark, paths.silver, paths.gold)
