"""Tables that a stream keeps up to date.

A stateful aggregation in complete mode hands over its whole result after every
micro-batch, one row per group, and the table is replaced by it.  A batch that is
run again after a failure writes the same table, and a new checkpoint builds it
anew.  Readers see an ordinary Parquet table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turbofleet.functions.grading import GradePolicy
from turbofleet.functions.labels import Rule
from turbofleet.sources.storage import list_children, path_exists, read_text, swap_table, write_text
from turbofleet.streaming.ingest import apply_trigger

#: Files of a table; the state behind it has far more partitions.
TABLE_FILES = 4
# Version of the summary parts kept as streaming state; a change of the parts
# makes earlier checkpoints unreadable, so it is part of the recorded settings.
STATE_FORMAT = "summary-parts-2"


def keep_table(
    aggregate: DataFrame, finish: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, trigger: str, settings: str
) -> StreamingQuery:
    """Start a stream that keeps the table at ``path`` equal to ``finish`` of the streamed ``aggregate``.

    ``settings`` describes the rules behind the aggregate; its checkpoint
    refuses others later.
    """
    _check_settings(aggregate.sparkSession, checkpoint, settings)

    def replace(result: DataFrame, batch_id: int) -> None:
        swap_table(finish(result).repartition(TABLE_FILES), path)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return apply_trigger(writer, trigger).start()


def settings_text(rules: Sequence[Rule], policy: GradePolicy | None = None) -> str:
    """A canonical one-line description of the rules (and policy) a table is built under."""
    parts = [STATE_FORMAT]
    parts += [f"{r.label}:{r.column}{r.comparison}{float(r.limit)!r}" for r in rules]
    if policy is not None:
        parts.append(
            f"critical>{int(policy.critical_above)} warning>{int(policy.warning_above)} "
            f"max_temperature>{float(policy.max_temperature_above)!r}"
        )
    return "; ".join(parts)


def _check_settings(spark: SparkSession, checkpoint: str, settings: str) -> None:
    """Record the settings beside the state that is built under them; refuse different ones later.

    Until the checkpoint has committed a batch nothing has been built, so the
    recorded settings may still be replaced.
    """
    root = checkpoint.rstrip("/")
    marker = f"{root}/settings"
    if path_exists(spark, marker):
        recorded = read_text(spark, marker)
        if recorded == settings:
            return
        if list_children(spark, f"{root}/commits"):
            raise RuntimeError(f"{checkpoint} was built under other rules ({recorded}); use a new checkpoint for {settings}")
    write_text(spark, marker, settings)
