"""Rebuild the stored history as a clean table, beside the history itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turbofleet.functions.labels import DEFAULT_RULES, Rule
from turbofleet.operators.history import clean_readings, has_keys
from turbofleet.sources.silver import read_silver, require_silver
from turbofleet.sources.storage import swap_table


def rebuild_clean_history(
    spark: SparkSession, silver_path: str, clean_path: str, set_aside_path: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Write each reading once to ``clean_path`` and return that table as written.

    Rows without an engine or a cycle go to ``set_aside_path`` as they are.  The
    stored history is only read.
    """
    silver = require_silver(spark, silver_path)
    swap_table(silver.where(~has_keys()), set_aside_path)
    swap_table(clean_readings(silver, rules), clean_path)
    return read_silver(spark, clean_path, missing_ok=False)
