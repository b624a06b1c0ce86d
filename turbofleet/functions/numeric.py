"""Exact, order-independent means rounded half up.

A floating-point average depends on summation order, which depends on how
rows happen to be partitioned; on a rounding tie that moves the second
decimal.  Means here are computed exactly instead, without a per-row decimal
conversion (which would build a ``BigDecimal`` for every value):

* a finite value below 1e5 in magnitude is scaled to an integer number of
  1e-10 units with ``rint(x * 1e10)``, exact for such values, and split into
  three signed parts below 1e6 that are summed as plain longs, so a group can
  hold trillions of readings before any part could overflow;
* larger finite values (normally none) are converted to the same units as
  decimals and summed, and values beyond 1e15 are summed as doubles;
* non-finite values are summed as doubles, which gives IEEE semantics for
  free: any NaN, or both infinities, is NaN; one infinity is itself.

The final mean is rounded half up with integer arithmetic on the exact sum.
The aggregate is split into parts (``mean_parts``) and a finishing expression
(``finish_mean``) so the same parts serve batch aggregation and the stateful
streaming aggregation, where the finish runs after the state update.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values are exact to ten decimal places.
SCALE_DIGITS = 10
SMALL_LIMIT = "100000"
# From here on a value's 1e-10 units no longer leave room to sum billions of
# them in DECIMAL(38,0); such values are summed as doubles (the mean is then
# as exact as doubles allow).
HUGE_LIMIT = "1e15"
_PART = "1000000"
_INF = "CAST('Infinity' AS DOUBLE)"


def _names(column: str, prefix: str | None) -> dict[str, str]:
    p = prefix or column
    return {k: f"_{p}_{k}" for k in ("hi", "mid", "lo", "big", "huge", "nonfinite", "n")}


def mean_parts(column: str, prefix: str | None = None) -> list[Column]:
    """Aggregate expressions whose combination ``finish_mean`` turns into a mean."""
    n = _names(column, prefix)
    c = f"`{column}`"
    units = f"CASE WHEN abs({c}) < {SMALL_LIMIT} THEN CAST(rint({c} * 1e{SCALE_DIGITS}) AS BIGINT) END"
    finite = f"(NOT isnan({c}) AND abs({c}) != {_INF})"
    return [
        F.expr(f"sum(({units}) div {_PART}{_PART[1:]}) AS `{n['hi']}`"),
        F.expr(f"sum((({units}) div {_PART}) % {_PART}) AS `{n['mid']}`"),
        F.expr(f"sum(({units}) % {_PART}) AS `{n['lo']}`"),
        F.expr(
            f"sum(CASE WHEN abs({c}) >= {SMALL_LIMIT} AND abs({c}) < {HUGE_LIMIT} AND {finite} "
            f"THEN CAST(CAST({c} AS DECIMAL(38,{SCALE_DIGITS})) * 1{'0' * SCALE_DIGITS} AS DECIMAL(38,0)) END) "
            f"AS `{n['big']}`"
        ),
        F.expr(f"sum(CASE WHEN abs({c}) >= {HUGE_LIMIT} AND {finite} THEN {c} END) AS `{n['huge']}`"),
        F.expr(f"sum(CASE WHEN NOT {finite} THEN {c} END) AS `{n['nonfinite']}`"),
        F.expr(f"count(CASE WHEN {finite} THEN 1 END) AS `{n['n']}`"),
    ]


def mean_part_names(column: str, prefix: str | None = None) -> list[str]:
    """Column names of ``mean_parts`` for one channel."""
    return list(_names(column, prefix).values())


def mean_total(column: str, prefix: str | None = None) -> Column:
    """The exact sum of the finite values, in 1e-10 units (first finishing step)."""
    n = _names(column, prefix)
    dec = "DECIMAL(38,0)"
    zero = f"CAST(0 AS {dec})"

    def part(name: str) -> str:
        return f"coalesce(CAST(`{n[name]}` AS {dec}), {zero})"

    return F.expr(
        f"{part('hi')} * 1{'0' * 12} + {part('mid')} * {_PART} + {part('lo')} + {part('big')} "
        f"AS `_{prefix or column}_total`"
    )


def finish_mean(column: str, prefix: str | None = None, scale: int = 2) -> Column:
    """Mean of the non-NULL values, rounded half up (away from zero) to ``scale`` places.

    Reads the parts and the ``mean_total`` column of the same channel.
    """
    n = _names(column, prefix)
    total = f"`_{prefix or column}_total`"
    half = f"(CAST(`{n['n']}` AS DECIMAL(38,0)) * 1{'0' * (SCALE_DIGITS - int(scale))})"
    return F.expr(
        f"CASE WHEN `{n['nonfinite']}` IS NOT NULL THEN `{n['nonfinite']}` "
        f"WHEN `{n['n']}` = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN `{n['huge']}` IS NOT NULL THEN round((CAST({total} AS DOUBLE) / 1e{SCALE_DIGITS} + `{n['huge']}`) "
        f"/ `{n['n']}`, {int(scale)}) "
        f"ELSE sign({total}) * CAST((2 * abs({total}) + {half}) div (2 * {half}) AS DOUBLE) / 1{'0' * int(scale)} END"
    )


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a double half up on its shortest decimal spelling (643.505 -> 643.51)."""
    return F.round(value, scale)
