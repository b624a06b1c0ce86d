"""When wear begins and how long engines last.

Both jobs first reduce the readings inside the reading tasks, to one row for each
cycle or engine, so an engine with a large share of all readings costs no more
than its cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turbofleet.operators.history import GAP_BLOCK_CYCLES, has_keys, is_finite
from turbofleet.operators.raw import parse_lines
from turbofleet.schemas import CHANNELS

#: Splits of an engine's history that explain almost the same share of its spread tie.
TIE = 1e-9


def wear_onset(silver: DataFrame, block_cycles: int = GAP_BLOCK_CYCLES) -> DataFrame:
    """The cycle at which each engine's channels shift most clearly.

    One row per engine and channel with two different values and cycles: the
    cycle that splits the values into earlier and later ones so that they
    deviate least from the means of their sides, both means, and the share of the
    whole spread that the split explains.  The lowest cycle wins a tie.

    Every split is judged from running sums.  These run within blocks of cycles,
    which start from the totals of the blocks before, so a long-lived engine is
    spread over many tasks.  A cycle's channels share one row until the best
    splits of its block are known, as every row is sorted and shuffled.
    """
    rows = silver.where(has_keys()).select("engine_id", "cycle", F.floor(F.col("cycle") / block_cycles).alias("block"), *(F.when(is_finite(c), F.col(c)).alias(c) for c in CHANNELS))

    def measured(keys: list[str], measures: dict) -> DataFrame:
        """One column for each measure and channel, such as ``rpm_sensor_total``."""
        return rows.groupBy(*keys).agg(*(of(c).alias(f"{c}_{name}") for name, of in measures.items() for c in CHANNELS))

    blocks = measured(["engine_id", "block"], {"n": F.count, "total": F.sum, "variance": F.var_pop, "least": F.min, "greatest": F.max})
    engine = Window.partitionBy("engine_id")
    starts = blocks.withColumns({f"{c}_mean": F.try_divide(F.sum(f"{c}_total").over(engine), F.sum(f"{c}_n").over(engine)) for c in CHANNELS})
    starts = starts.select("engine_id", "block", *(column for c in CHANNELS for column in _block_start(c, engine)))

    cycles = measured(["engine_id", "block", "cycle"], {"n": F.count, "total": F.sum})
    block = Window.partitionBy("engine_id", "block")
    earlier = block.orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    inside = {f"{c}_{name}_inside": F.coalesce(F.sum(f"{c}_{name}").over(earlier), F.lit(0)) for name in ("n", "total") for c in CHANNELS}
    splits = cycles.withColumns(inside).join(starts, ["engine_id", "block"])
    judged = splits.select("engine_id", "block", "cycle", *(column for c in CHANNELS for column in _judged_split(c)))
    # The best of each block are few, so that an engine's best are found among few rows.
    near = [F.when(F.col(f"{c}_explained") >= F.max(f"{c}_explained").over(block) - TIE, _as_row(c)).alias(c) for c in CHANNELS]
    best = judged.select("engine_id", *near).select("engine_id", F.inline(F.array_compact(F.array(*CHANNELS))))
    channel = Window.partitionBy("engine_id", "channel")
    best = best.withColumn("_best", F.max("explained").over(channel)).where(F.col("explained") >= F.col("_best") - TIE)
    first = F.min(F.struct("onset_cycle", "mean_before", "mean_after", "explained")).alias("first")
    return best.groupBy("engine_id", "channel").agg(first).select("engine_id", "channel", "first.*")


def _block_start(c: str, engine: WindowSpec) -> list[Column]:
    """What a block needs to know of channel ``c`` in the engine's other blocks; ``spread`` is NULL if all values are equal."""
    n, total, mean = F.col(f"{c}_n"), F.col(f"{c}_total"), F.col(f"{c}_mean")
    before = engine.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    off_mean = n * (F.col(f"{c}_variance") + F.pow(F.try_divide(total, n) - mean, 2))
    varies = F.min(f"{c}_least").over(engine) < F.max(f"{c}_greatest").over(engine)
    return [
        mean,
        F.sum(n).over(engine).alias(f"{c}_all_n"),
        F.when(varies, F.sum(off_mean).over(engine)).alias(f"{c}_spread"),
        F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{c}_n_before"),
        F.coalesce(F.sum(total).over(before), F.lit(0.0)).alias(f"{c}_total_before"),
    ]


def _judged_split(c: str) -> list[Column]:
    """Both means of channel ``c`` and the share that the split explains; NULL where the cycle does not split its values."""
    mean, left = F.col(f"{c}_mean"), F.col(f"{c}_n_before") + F.col(f"{c}_n_inside")
    right, shift = F.col(f"{c}_all_n") - left, F.col(f"{c}_total_before") + F.col(f"{c}_total_inside") - left * mean
    splits = (F.col(f"{c}_n") > 0) & (left > 0)
    return [
        F.when(splits, mean + shift / left).alias(f"{c}_mean_before"),
        F.when(splits, mean - shift / right).alias(f"{c}_mean_after"),
        F.when(splits, shift * shift * F.col(f"{c}_all_n") / (left * right) / F.col(f"{c}_spread")).alias(f"{c}_explained"),
    ]


def _as_row(c: str) -> Column:
    return F.struct(F.lit(c).alias("channel"), F.col("cycle").alias("onset_cycle"), *(F.col(f"{c}_{name}").alias(name) for name in ("mean_before", "mean_after", "explained")))


def file_group() -> Column:
    """The part of a file's name between its last underscore and ``.txt``."""
    return F.regexp_extract("file_name", r"_([^_]*)\.txt$", 1)


def survival_curves(lines: DataFrame) -> DataFrame:
    """The share of each file group's engines that is still running after each cycle with a failure.

    The Kaplan-Meier estimate from raw cycle lines: engines in ``_train_`` files
    fail at their last cycle, the others were still running after theirs and count
    as long as they were watched.
    """
    engines = parse_lines(lines).groupBy("file_name", "engine_id").agg(F.max("cycle").alias("cycle"))
    fails = F.contains("file_name", F.lit("_train_"))
    ends = engines.where("cycle is not null").groupBy(file_group().alias("file_group"), "cycle").agg(F.count("*").alias("ended"), F.count_if(fails).alias("failed"))
    group = Window.partitionBy("file_group")
    at_risk = F.sum("ended").over(group.orderBy(F.desc("cycle")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    so_far = group.orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = ends.withColumn("at_risk", at_risk).withColumn("survival", F.product(1 - F.col("failed") / F.col("at_risk")).over(so_far))
    return curve.where("failed > 0").select("file_group", "cycle", "at_risk", "failed", "survival")
