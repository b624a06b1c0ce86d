"""Gold maintained incrementally from Silver.

The scheduled refresh (``plans.refresh``) rebuilds Gold from all of Silver,
so its cost grows with the whole history.  Every summary part is additive
(counts, extremes, exact long sums), so the same table can instead be kept by
a stateful stream that reads Silver's committed files as they appear: each
run touches only new files, and the per-engine state lives in the
checkpointed state store.

The labelling rule is fixed for the life of a checkpoint.  Because Gold
relabels all history with the current rule, changing a limit means starting
a new checkpoint, which rebuilds Gold like the batch refresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turbofleet.functions.grading import DEFAULT_POLICY, GradePolicy
from turbofleet.functions.labels import DEFAULT_RULES, Rule
from turbofleet.operators.summary import finish_summary, grade, labelled_channels, summary_aggregates
from turbofleet.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from turbofleet.sources.storage import file_source_path
from turbofleet.streaming.ingest import AVAILABLE_NOW
from turbofleet.streaming.kept_table import keep_table, settings_text


def silver_stream(spark: SparkSession, silver_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver's committed rows as a stream (the file source reads the sink's log)."""
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_source_path(spark, silver_path))


def _finish(policy: GradePolicy):
    def finish(parts: DataFrame) -> DataFrame:
        graded = grade(finish_summary(parts), policy)
        return graded.withColumn("analytics_updated_at", F.current_timestamp()).select(
            *[F.col(f.name).cast(f.dataType) for f in GOLD_SCHEMA.fields]
        )

    return finish


def start_gold_stream(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    rules: Sequence[Rule] = DEFAULT_RULES,
    policy: GradePolicy = DEFAULT_POLICY,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Fold new Silver files into per-engine state and replace Gold by the result.

    ``available-now`` (the default) suits a scheduled run: it processes the
    files committed since the last run and stops.  Without new files Gold stays
    as it is.
    """
    rows = labelled_channels(silver_stream(spark, silver_path, max_files_per_trigger), rules)
    summary = rows.groupBy("engine_id").agg(*summary_aggregates())
    return keep_table(summary, _finish(policy), gold_path, checkpoint, trigger, settings_text(rules, policy))
