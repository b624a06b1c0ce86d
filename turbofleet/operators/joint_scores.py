"""How unusual the 21 sensors of a reading are together.

The Mahalanobis distance from the mean of the reading's operating condition: a
reading may be far off although each of its sensors looks normal by itself.
Every task sums the products of its own readings' deviations for each condition,
so only small matrices are shuffled, however many readings a condition has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from turbofleet.operators.history import CONDITION_KEYS, operating_condition
from turbofleet.operators.raw import fleet_union
from turbofleet.schemas import SENSOR_COUNT, SENSOR_NAMES
from turbofleet.sources.storage import new_work_dir

#: Conditions whose sums a task holds at a time.
HELD_CONDITIONS = 1000


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each condition the sums of products of all pairs of deviations, as one array."""
    held: dict[tuple, np.ndarray] = {}

    def rows() -> pa.RecordBatch:
        columns = [pa.array(c, pa.float64()) for c in zip(*held, strict=True)]
        return pa.record_batch([*columns, pa.array([m.ravel() for m in held.values()], pa.list_(pa.float64()))], [*CONDITION_KEYS, "products"])

    for batch in batches:
        off = batch.column("off").flatten().to_numpy(zero_copy_only=False).reshape(-1, SENSOR_COUNT)
        conditions, member = np.unique(np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in CONDITION_KEYS]), axis=0, return_inverse=True)
        order = np.argsort(member.ravel(), kind="stable")
        for key, own in zip(conditions.tolist(), np.split(order, np.cumsum(np.bincount(member.ravel()))[:-1]), strict=True):
            held[tuple(key)] = held.get(tuple(key), 0) + off[own].T @ off[own]
        if len(held) > HELD_CONDITIONS:
            yield rows()
            held.clear()
    if held:
        yield rows()


@F.arrow_udf(ArrayType(ArrayType(DoubleType())))
def _scales(products: pa.Array, varies: pa.Array, lines: pa.Array) -> pa.Array:
    """The matrix that turns deviations into independent ones of variance 1; null where there are too few lines.

    Sensors are brought to one scale first, so that their units don't matter.
    """
    out = []
    for flat, keep, n in zip(products.to_pylist(), varies.to_pylist(), lines.to_pylist(), strict=True):
        used = np.flatnonzero(keep)
        if not len(used) or n <= len(used):
            out.append(None)
            continue
        covariance = np.reshape(flat, (SENSOR_COUNT, SENSOR_COUNT))[np.ix_(used, used)] / (n - 1)
        spread = np.sqrt(np.diag(covariance))
        values, vectors = np.linalg.eigh(covariance / np.outer(spread, spread))
        # Sensors that follow exactly from others add nothing.
        free = values > len(used) * np.finfo(float).eps * values[-1]
        scale = np.zeros((int(free.sum()), SENSOR_COUNT))
        scale[:, used] = (vectors[:, free] / np.sqrt(values[free])).T / spread
        out.append(scale.tolist())
    return pa.array(out, pa.list_(pa.list_(pa.float64())))


def joint_sensor_scores(lines: DataFrame) -> DataFrame:
    """Every accepted cycle line's distance from its operating condition, all sensors taken together.

    Columns: file_name, line_no, engine_id, cycle, distance.  Means and covariances
    cover all lines of a condition, repeated ones included.  Sensors that never
    change in a condition are left out.  The distance is NULL where none remains
    or the condition has no more lines than sensors.
    """
    spark = lines.sparkSession
    readings = fleet_union(lines).select("file_name", "line_no", "engine_id", "cycle", *operating_condition(), *SENSOR_NAMES)
    centers = readings.groupBy(*CONDITION_KEYS).agg(
        F.count("*").alias("lines"), F.array(*(F.avg(s) for s in SENSOR_NAMES)).alias("mean"), F.array(*(F.min(s) < F.max(s) for s in SENSOR_NAMES)).alias("varies")
    )
    # Once stored, Spark knows the tables' sizes and sends them to the readings if they are small.
    stored = new_work_dir(spark, "condition-centers")
    centers.where(F.col(CONDITION_KEYS[0]).isNotNull()).write.parquet(stored)
    centers = spark.read.parquet(stored)

    def deviations(table: DataFrame, how: str) -> DataFrame:
        off = F.zip_with(F.array(*SENSOR_NAMES), "mean", lambda x, m: x - m)
        return readings.join(table, CONDITION_KEYS, how).withColumn("off", off)

    keys = ", ".join(f"{k} double" for k in CONDITION_KEYS)
    parts = deviations(centers, "inner").select(*CONDITION_KEYS, "off").mapInArrow(_products, f"{keys}, products array<double>")
    sums = parts.select(*CONDITION_KEYS, F.posexplode("products").alias("at", "part")).groupBy(*CONDITION_KEYS, "at").agg(F.sum("part").alias("total"))
    matrices = sums.groupBy(*CONDITION_KEYS).agg(F.sort_array(F.collect_list(F.struct("at", "total")))["total"].alias("products"))
    scales = matrices.join(centers, CONDITION_KEYS).select(*CONDITION_KEYS, "mean", _scales("products", "varies", "lines").alias("scale"))
    stored = new_work_dir(spark, "condition-scales")
    scales.write.parquet(stored)

    def total(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    independent = F.transform("scale", lambda row: F.pow(total(F.zip_with(row, "off", lambda a, b: a * b)), 2))
    return deviations(spark.read.parquet(stored), "left").select("file_name", "line_no", "engine_id", "cycle", F.sqrt(total(independent)).alias("distance"))
