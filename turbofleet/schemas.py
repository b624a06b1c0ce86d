"""Fixed schemas of the telemetry pipeline's datasets.

Raw cycle files carry 26 positional fields, messages nest the 21 sensors,
Silver keeps one row per received message with the four monitored channels,
and Gold keeps one row per engine.  Every reader passes these schemas
explicitly, so an empty or idle folder still has a well-defined shape.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

SENSOR_COUNT = 21
SETTING_COUNT = 3

SENSOR_NAMES = [f"sensor_{i}" for i in range(1, SENSOR_COUNT + 1)]
SETTING_NAMES = [f"op_setting_{i}" for i in range(1, SETTING_COUNT + 1)]

# Positional names of the 26 fields of a raw cycle line.
RAW_FIELD_NAMES = ["engine_id", "cycle", *SETTING_NAMES, *SENSOR_NAMES]
RAW_FIELD_COUNT = len(RAW_FIELD_NAMES)

# Monitored channels: Silver column name -> sensor it is read from.
CHANNELS = {
    "temperature_sensor": "sensor_2",
    "pressure_sensor": "sensor_7",
    "rpm_sensor": "sensor_11",
    "fuel_flow_sensor": "sensor_12",
}
CHANNEL_NAMES = list(CHANNELS)
# Every sensor, the monitored ones first and under their channel names.
ALL_CHANNELS = {**CHANNELS, **{s: s for s in SENSOR_NAMES if s not in CHANNELS.values()}}

# Label values, in rule order after the default.
NORMAL = "NORMAL"
HIGH_TEMPERATURE = "HIGH_TEMPERATURE"
LOW_PRESSURE = "LOW_PRESSURE"
HIGH_FUEL_FLOW = "HIGH_FUEL_FLOW"
ANOMALY_LABELS = [HIGH_TEMPERATURE, LOW_PRESSURE, HIGH_FUEL_FLOW]

# Health grades.
HEALTHY = "HEALTHY"
WARNING = "WARNING"
CRITICAL = "CRITICAL"

DEFAULT_TOPIC = "turbofan-telemetry"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("engine_id", T.IntegerType()),
        T.StructField("cycle", T.IntegerType()),
        *[T.StructField(n, T.DoubleType()) for n in SETTING_NAMES + SENSOR_NAMES],
    ]
)

SENSORS_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in SENSOR_NAMES])

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("engine_id", T.IntegerType()),
        T.StructField("cycle", T.IntegerType()),
        *[T.StructField(n, T.DoubleType()) for n in SETTING_NAMES],
        T.StructField("sensors", SENSORS_SCHEMA),
    ]
)

# What a message broker source hands to the stream (keyless topic).
BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)



def silver_schema(channels: Iterable[str]) -> T.StructType:
    """The stored history's schema with the given channels."""
    return T.StructType(
        [
            T.StructField("engine_id", T.IntegerType()),
            T.StructField("cycle", T.IntegerType()),
            *[T.StructField(n, T.DoubleType()) for n in (*SETTING_NAMES, *channels)],
            T.StructField("anomaly_status", T.StringType()),
            T.StructField("processed_at", T.TimestampType()),
        ]
    )


SILVER_SCHEMA = silver_schema(CHANNEL_NAMES)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("engine_id", T.IntegerType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("first_cycle", T.IntegerType()),
        T.StructField("latest_cycle", T.IntegerType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("avg_pressure", T.DoubleType()),
        T.StructField("avg_rpm", T.DoubleType()),
        T.StructField("avg_fuel_flow", T.DoubleType()),
        T.StructField("normal_count", T.LongType()),
        T.StructField("high_temperature_count", T.LongType()),
        T.StructField("low_pressure_count", T.LongType()),
        T.StructField("high_fuel_flow_count", T.LongType()),
        T.StructField("last_processed_at", T.TimestampType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        *SUMMARY_SCHEMA.fields,
        T.StructField("total_anomaly_count", T.LongType()),
        T.StructField("health_status", T.StringType()),
        T.StructField("analytics_updated_at", T.TimestampType()),
    ]
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()

# Label -> Gold count column.
LABEL_COUNT_COLUMNS = {
    NORMAL: "normal_count",
    HIGH_TEMPERATURE: "high_temperature_count",
    LOW_PRESSURE: "low_pressure_count",
    HIGH_FUEL_FLOW: "high_fuel_flow_count",
}

# The eight columns the monitoring views show for a single reading.
DISPLAY_COLUMNS = [
    "engine_id",
    "cycle",
    *CHANNEL_NAMES,
    "display_anomaly_status",
    "processed_at",
]
