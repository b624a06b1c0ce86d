"""Column expressions that read and write telemetry message payloads.

Reading is lenient, field by field:

* the payload is decoded as UTF-8 with invalid bytes replaced;
* it must be one complete JSON object (surrounding whitespace allowed);
  anything else, including a readable prefix of a truncated object, yields
  all-NULL fields;
* inside a readable object a field is NULL when it is missing, null or of the
  wrong type (an INT needs a JSON integer in 32-bit range, so ``12.0`` and
  ``"12"`` give NULL; a DOUBLE takes numbers, NaN and the infinities) while the
  other fields survive.

The parse is Spark's ``from_json`` in permissive mode, which keeps the good
fields of an object with a mistyped one.  Spark reads only the first JSON
value of a text, so the payload is parsed wrapped in ``[`` ``]``: trailing
content then breaks the parse instead of being ignored (``parse_payload``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.schemas import CHANNELS, MESSAGE_SCHEMA, SENSOR_NAMES, SETTING_NAMES

CORRUPT_COLUMN = "_corrupt_record"
# Standard JSON only: Spark's reader would otherwise accept single quotes.
_STRICT = {"allowSingleQuotes": "false"}
_JSON_WHITESPACE = " \t\r\n"

# An object read without fields, as the only field of a wrapper object.
_WRAPPED = T.StructType(
    [T.StructField("_", T.StructType([])), T.StructField(CORRUPT_COLUMN, T.StringType())]
)


def payload_text(value: Column) -> Column:
    """The payload bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast(T.StringType()))


def message_schema(sensors: Iterable[str] | None = None) -> T.StructType:
    """The message schema, optionally narrowed to the sensors actually used.

    Narrowing saves the parser from materialising sensors nobody reads; it
    does not change the values of the sensors that are kept.
    """
    if sensors is None:
        return MESSAGE_SCHEMA
    keep = [s for s in SENSOR_NAMES if s in set(sensors)]
    fields = [f for f in MESSAGE_SCHEMA.fields if f.name != "sensors"]
    sensor_struct = T.StructType([T.StructField(s, T.DoubleType()) for s in keep])
    return T.StructType([*fields, T.StructField("sensors", sensor_struct)])


def parse_payload(text: Column, schema: T.StructType) -> Column:
    """The payload read as an array of ``schema`` objects, by wrapping it in ``[`` ``]``.

    One permissive parse gives both the values and the shape check: a single
    complete object yields a one-element array whose mistyped fields are NULL
    while the others survive; anything after the first object (another value,
    a stray brace) or a truncated object breaks the array and yields NULL.
    ``first_object`` takes the values, ``is_json_object`` the verdict.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _STRICT)


def first_object(parsed: Column) -> Column:
    """The parsed object of ``parse_payload`` (NULL when there is none)."""
    return F.get(parsed, 0)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object (whitespace around allowed).

    ``parsed`` is ``parse_payload`` of the same text.  It must hold exactly one
    non-NULL object and the text must end with that object's brace.  A ``]``
    inside the text could close the wrapping array early and hide trailing
    content, so only texts containing one are read again, wrapped as a field
    of an object.
    """
    one_object = parsed.isNotNull() & (F.size(parsed) == 1) & first_object(parsed).isNotNull()
    as_field = F.from_json(
        F.concat(F.lit('{"_":'), text, F.lit("}")), _WRAPPED, {**_STRICT, "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    )
    field_ok = as_field.isNotNull() & as_field["_"].isNotNull() & as_field[CORRUPT_COLUMN].isNull()
    no_early_close = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(field_ok)
    return F.coalesce(
        text.isNotNull() & one_object & F.rtrim(text, F.lit(_JSON_WHITESPACE)).endswith("}") & no_early_close,
        F.lit(False),
    )


def decoded_fields(parsed: Column, readable: Column, channels: dict[str, str] | None = None) -> list[Column]:
    """Keys, settings and the channels of a parsed payload; all NULL if unreadable."""
    channels = CHANNELS if channels is None else channels

    def keep(c: Column, dtype: T.DataType) -> Column:
        return F.when(readable, c).otherwise(F.lit(None).cast(dtype))

    cols = [
        keep(parsed["engine_id"], T.IntegerType()).alias("engine_id"),
        keep(parsed["cycle"], T.IntegerType()).alias("cycle"),
    ]
    cols += [keep(parsed[s], T.DoubleType()).alias(s) for s in SETTING_NAMES]
    cols += [keep(parsed["sensors"][sensor], T.DoubleType()).alias(name) for name, sensor in channels.items()]
    return cols


def encode_reading(engine_id: Column, cycle: Column, settings: list[Column], sensors: list[Column]) -> Column:
    """One JSON object with the keys, settings and a nested ``sensors`` object.

    Every key is always written (a NULL as JSON null), so each message has
    exactly the same fields.
    """
    return F.to_json(
        F.struct(
            engine_id.alias("engine_id"),
            cycle.alias("cycle"),
            *[c.alias(n) for c, n in zip(settings, SETTING_NAMES, strict=True)],
            F.struct(*[c.alias(n) for c, n in zip(sensors, SENSOR_NAMES, strict=True)]).alias("sensors"),
        ),
        {"ignoreNullFields": "false"},
    )
