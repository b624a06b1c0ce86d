"""Counting words."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Runs of characters other than ASCII white space; a null text has none."""
    return pc.fill_null(pc.count_substring_regex(texts, r"[^\x20\x09-\x0D]+"), 0).cast(pa.int64())
