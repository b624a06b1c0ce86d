"""Telemetry messages: decode, project channels, quarantine and encode.

All of these are row-local projections, so they run identically on a batch
table and inside a streaming micro-batch, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.functions.payload import (
    decoded_fields,
    encode_reading,
    first_object,
    is_json_object,
    message_schema,
    parse_payload,
    payload_text,
)
from turbofleet.schemas import CHANNELS, SENSOR_NAMES, SETTING_NAMES

NOT_JSON = "NOT_JSON"
BAD_ENGINE_ID = "BAD_ENGINE_ID"
BAD_CYCLE = "BAD_CYCLE"

KEY_COLUMNS = ["topic", "partition", "offset"]

_TEXT = "_payload_text"
_PARSED = "_parsed"
_READABLE = "_readable"


def _parsed(messages: DataFrame, sensors: Iterable[str] | None, keep: list[str]) -> DataFrame:
    schema = message_schema(sensors)
    text = messages.select(*keep, payload_text(F.col("value")).alias(_TEXT))
    parsed = text.withColumn(_PARSED, parse_payload(F.col(_TEXT), schema))
    checked = parsed.withColumn(_READABLE, is_json_object(F.col(_TEXT), F.col(_PARSED)))
    return checked.withColumn(_PARSED, first_object(F.col(_PARSED)))


def _present(messages: DataFrame, candidates: list[str]) -> list[str]:
    return [c for c in candidates if c in messages.columns]


def decode_messages(
    messages: DataFrame, channels: dict[str, str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """One reading per message: keys, settings and the channels by name.

    ``keep`` lists input columns to carry along (by default the broker key
    columns that exist).  Only the sensors feeding ``channels`` are parsed.
    """
    channels = CHANNELS if channels is None else channels
    keep = _present(messages, KEY_COLUMNS) if keep is None else keep
    parsed = _parsed(messages, channels.values(), keep)
    return parsed.select(*keep, *decoded_fields(F.col(_PARSED), F.col(_READABLE), channels))


def quarantine_reason(parsed: Column, readable: Column) -> Column:
    """NOT_JSON, BAD_ENGINE_ID, BAD_CYCLE (first failing check) or NULL."""
    return (
        F.when(~readable, F.lit(NOT_JSON))
        .when(parsed["engine_id"].isNull(), F.lit(BAD_ENGINE_ID))
        .when(parsed["cycle"].isNull(), F.lit(BAD_CYCLE))
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload or identifying fields cannot be read, with the reason.

    Missing sensors or mistyped sensor values do not quarantine a message;
    its reading is kept with NULL channels.
    """
    keep = _present(messages, KEY_COLUMNS)
    parsed = _parsed(messages, [], keep)
    # A filter can't move below the explode, where Spark would repeat the whole parse for it.
    reason = F.explode_outer(F.array(quarantine_reason(F.col(_PARSED), F.col(_READABLE)))).alias("reason")
    return parsed.select(*keep, reason, F.col(_TEXT).alias("payload")).where(F.col("reason").isNotNull())


def encode_messages(fleet: DataFrame) -> DataFrame:
    """One JSON message per reading with the 21 sensors nested under ``sensors``."""
    value = encode_reading(
        F.col("engine_id"),
        F.col("cycle"),
        [F.col(s) for s in SETTING_NAMES],
        [F.col(s) for s in SENSOR_NAMES],
    )
    keep = _present(fleet, ["file_name", "line_no"])
    return fleet.select(*keep, "engine_id", "cycle", value.cast(T.StringType()).alias("value"))
