"""The gated Gold refresh: Silver -> checks -> Gold -> verification.

1. ``require_silver`` fails before Gold is touched when Silver is missing,
   has no data files or has no rows, so a failed gate leaves the previous Gold
   intact.
2. All Silver history is relabelled with the current rule and summarised in
   one aggregation (one shuffle on ``engine_id``).
3. The new Gold is written beside the old one, read back and counted.  Only if it
   has rows does it take the old one's place.

The returned DataFrame is Gold as read back from storage, so callers see the
stored ``analytics_updated_at`` rather than a recomputation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turbofleet.functions.grading import DEFAULT_POLICY, GradePolicy
from turbofleet.functions.labels import DEFAULT_RULES, Rule
from turbofleet.operators.summary import engine_health
from turbofleet.sources.gold import read_gold, write_gold
from turbofleet.sources.silver import require_silver

log = logging.getLogger(__name__)


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    policy: GradePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Rebuild Gold at ``gold_path`` from all Silver history; return it as written."""
    silver = require_silver(spark, silver_path)
    write_gold(engine_health(silver, rules, policy), gold_path, require_rows=True)
    log.info("Gold at %s written and verified", gold_path)
    return read_gold(spark, gold_path, missing_ok=False)
