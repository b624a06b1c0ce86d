"""Health grading of an engine from its lifetime anomaly count.

First match wins: more than 20 anomalies is CRITICAL, more than 5 is WARNING,
a rounded maximum temperature above 643.5 is WARNING, anything else HEALTHY.
The temperature test reads the maximum after rounding to two places, so
643.504 (643.50) does not warn and 643.505 (643.51) does; NaN is greater than
any limit and warns.  Counts are lifetime totals, so an engine never recovers
and replayed readings count again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from turbofleet.functions.labels import double_sql
from turbofleet.schemas import CRITICAL, HEALTHY, WARNING

# Reasons, one per grading branch, in branch order.
REASON_CRITICAL = "ANOMALIES_OVER_20"
REASON_WARNING_COUNT = "ANOMALIES_OVER_5"
REASON_WARNING_TEMPERATURE = "MAX_TEMPERATURE_OVER_643_5"
REASON_HEALTHY = "WITHIN_LIMITS"


@dataclass(frozen=True)
class GradePolicy:
    """Limits of the grading branches."""

    critical_above: int = 20
    warning_above: int = 5
    max_temperature_above: float = 643.5


DEFAULT_POLICY = GradePolicy()


def _branches(policy: GradePolicy, anomalies: str, max_temperature: str):
    return [
        (f"`{anomalies}` > {int(policy.critical_above)}", CRITICAL, REASON_CRITICAL),
        (f"`{anomalies}` > {int(policy.warning_above)}", WARNING, REASON_WARNING_COUNT),
        (
            f"`{max_temperature}` > {double_sql(policy.max_temperature_above)}",
            WARNING,
            REASON_WARNING_TEMPERATURE,
        ),
    ]


def health_status(
    policy: GradePolicy = DEFAULT_POLICY,
    anomalies: str = "total_anomaly_count",
    max_temperature: str = "max_temperature",
) -> Column:
    """Grade column from an anomaly total and a rounded maximum temperature."""
    cases = " ".join(f"WHEN {test} THEN '{grade}'" for test, grade, _ in _branches(policy, anomalies, max_temperature))
    return F.expr(f"CASE {cases} ELSE '{HEALTHY}' END")


def grade_reason(
    policy: GradePolicy = DEFAULT_POLICY,
    anomalies: str = "total_anomaly_count",
    max_temperature: str = "max_temperature",
) -> Column:
    """The grading branch that decided the grade."""
    cases = " ".join(f"WHEN {test} THEN '{why}'" for test, _, why in _branches(policy, anomalies, max_temperature))
    return F.expr(f"CASE {cases} ELSE '{REASON_HEALTHY}' END")
