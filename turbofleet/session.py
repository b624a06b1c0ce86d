"""A SparkSession configured for the telemetry jobs.

Adaptive query execution re-plans shuffles at run time (coalescing small
partitions, splitting skewed join partitions), the session time zone is UTC
so processing times read the same everywhere, and streaming state lives in
RocksDB so per-engine state is not bounded by executor heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session(app_name: str = "turbofleet", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the pipeline's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.ui.enabled", "false")
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
