"""Column expressions for headerless, whitespace-separated cycle lines.

A field is a maximal run of characters other than space, tab, CR and LF, so
leading, trailing, doubled and mixed separators never shift columns (the CSV
reader and ``trim`` both get this wrong).  A field counts as numeric when it is
a plain decimal number with optional sign, point and exponent; ``NaN``,
``1,5``, ``--`` and the like are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.schemas import RAW_FIELD_COUNT, RAW_FIELD_NAMES

FIELD_PATTERN = r"[^ \t\r\n]+"
# A decimal number with optional sign, point and exponent (no backslashes,
# so the same text works inside SQL string literals).
# Written so that every text has at most one way to match (digits, then an
# optional point and digits): no backtracking blow-up on long bad lines.
NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
# "(?!.)" under the (?s) flag is the very end of the text; "$" would also
# match before a final line terminator such as U+0085 or U+2028.
_END = "(?!.)"
DECIMAL_PATTERN = rf"(?s)^{NUMBER}{_END}"
_SEP = r"[ \t\r\n]"
# The first 26 fields of a line are all decimal numbers.  Atomic groups and
# possessive separators stop the engine from retrying earlier fields when a
# later one fails, so a bad line costs time linear in its length.
LEADING_NUMBERS_PATTERN = (
    rf"(?s)^{_SEP}*+(?>(?>{NUMBER}){_SEP}++){{{RAW_FIELD_COUNT - 1}}}(?>{NUMBER})(?:{_SEP}|{_END})"
)

SHORT = "SHORT"
NON_NUMERIC = "NON_NUMERIC"


def split_fields(line: Column) -> Column:
    """Array of the line's fields; empty for a blank or whitespace-only line."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 0)


def is_decimal(field: Column) -> Column:
    """True when the field is a decimal number (sign, point, exponent optional)."""
    return field.rlike(DECIMAL_PATTERN)


def leading_fields_numeric(line: Column) -> Column:
    """True when the line has at least 26 fields and the first 26 are decimal numbers.

    One anchored pattern over the line, evaluated in generated code, instead
    of a per-field check.
    """
    return line.rlike(LEADING_NUMBERS_PATTERN)


def reject_reason(line: Column, fields: Column) -> Column:
    """SHORT, NON_NUMERIC or NULL for a readable line (SHORT wins)."""
    return (
        F.when(F.size(fields) == 0, F.lit(None).cast(T.StringType()))
        .when(F.size(fields) < RAW_FIELD_COUNT, F.lit(SHORT))
        .when(~leading_fields_numeric(line), F.lit(NON_NUMERIC))
    )


def _field_sql(fields: str, index: int, checked: bool) -> str:
    token = f"get(`{fields}`, {index})"
    as_double = f"try_cast({token} AS DOUBLE)"
    return as_double if checked else f"CASE WHEN {token} RLIKE '{DECIMAL_PATTERN}' THEN {as_double} END"


def typed_fields(fields: str, checked: bool) -> list[Column]:
    """The 26 raw columns from the array column ``fields``, typed and named by position.

    ``checked`` says the first 26 fields are already known to be decimal
    numbers; otherwise a field that is absent or not numeric gives NULL.
    Ids and cycles are truncated toward zero, so ``12.0`` reads as 12.
    """
    cols = []
    for i, name in enumerate(RAW_FIELD_NAMES):
        value = _field_sql(fields, i, checked)
        if i < 2:
            value = f"try_cast({value} AS INT)"
        cols.append(F.expr(f"{value} AS `{name}`"))
    return cols
