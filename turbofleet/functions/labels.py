"""Threshold rules that label a reading.

The rule list is ordered and the first rule a reading breaks gives its label;
a reading that breaks none is NORMAL.  Comparisons are strict, a NULL channel
fails every test, and NaN follows Spark's ordering (greater than any number),
so a NaN temperature is HIGH_TEMPERATURE while a NaN pressure is not low.

The rule is defined once here and used by the stream, the Gold refresh and
every monitoring view, so changing a limit regrades all stored history on the
next read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from turbofleet.schemas import HIGH_FUEL_FLOW, HIGH_TEMPERATURE, LOW_PRESSURE, NORMAL


_NAME = re.compile(r"[A-Za-z0-9_]+")


def double_sql(value: float) -> str:
    """A DOUBLE literal in SQL text, infinities and NaN included."""
    value = float(value)
    if math.isnan(value):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(value):
        return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"CAST({value!r} AS DOUBLE)"


@dataclass(frozen=True)
class Rule:
    """One threshold test: ``column <comparison> limit`` gives ``label``."""

    label: str
    column: str
    comparison: str  # ">" or "<"
    limit: float

    def __post_init__(self) -> None:
        if self.comparison not in (">", "<"):
            raise ValueError(f"unsupported comparison {self.comparison!r}")
        if not _NAME.fullmatch(self.label) or not _NAME.fullmatch(self.column):
            raise ValueError(f"labels and columns are letters, digits and underscores: {self.label!r}, {self.column!r}")

    def test_sql(self) -> str:
        """The test as a SQL predicate (the limit as a DOUBLE literal)."""
        return f"`{self.column}` {self.comparison} {double_sql(self.limit)}"

    def test(self) -> Column:
        return F.expr(self.test_sql())


# Default limits: temperature above 643.0, pressure below 553.0,
# fuel flow above 522.0, tested in this order.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule(HIGH_TEMPERATURE, "temperature_sensor", ">", 643.0),
    Rule(LOW_PRESSURE, "pressure_sensor", "<", 553.0),
    Rule(HIGH_FUEL_FLOW, "fuel_flow_sensor", ">", 522.0),
)


def with_limit(rules: Sequence[Rule], label: str, limit: float) -> tuple[Rule, ...]:
    """Return ``rules`` with the limit of the rule for ``label`` replaced."""
    if not any(r.label == label for r in rules):
        raise KeyError(label)
    return tuple(replace(r, limit=limit) if r.label == label else r for r in rules)


def anomaly_label_sql(rules: Sequence[Rule] = DEFAULT_RULES) -> str:
    """The labelling rule as one SQL CASE expression."""
    branches = " ".join(f"WHEN {r.test_sql()} THEN '{r.label}'" for r in rules)
    return f"CASE {branches} ELSE '{NORMAL}' END" if rules else f"'{NORMAL}'"


def anomaly_label(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """A string column naming the first rule the row breaks, else NORMAL.

    Built as one SQL expression, so composing it costs a single call into
    the JVM however many rules there are.
    """
    return F.expr(anomaly_label_sql(rules))


def is_anomaly(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """True when the row breaks any rule (its label is not NORMAL)."""
    if not rules:
        return F.lit(False)
    return F.expr(" OR ".join(f"coalesce({r.test_sql()}, false)" for r in rules))
