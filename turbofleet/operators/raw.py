"""Raw cycle lines -> typed readings, rejects, fleet union and record cap.

Input is a DataFrame of (file_name, line_no, line), one row per physical line
(see ``sources.raw_files`` or ``sources.tables``).  Everything here is a narrow
projection except ``record_cap``, so a scan of any size streams through in one
pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turbofleet.functions.text import leading_fields_numeric, reject_reason, split_fields, typed_fields
from turbofleet.schemas import RAW_FIELD_NAMES

ID_STRIDE = 1000
_FIELDS = "_fields"


def _tokenized(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", "line", split_fields(F.col("line")).alias(_FIELDS))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as 26 typed columns, keyed by (file_name, line_no).

    A line is accepted when it has at least 26 fields and the first 26 are
    decimal numbers; extra fields are ignored.  Repeated lines are kept.
    ``engine_id`` is the local id as written in the file.
    """
    tok = _tokenized(lines)
    accepted = tok.where(leading_fields_numeric(F.col("line")))
    return accepted.select("file_name", "line_no", *typed_fields(_FIELDS, checked=True))


def parse_lines_lenient(lines: DataFrame) -> DataFrame:
    """Every non-blank line, with NULL in each column whose field is absent or not numeric."""
    tok = _tokenized(lines)
    return tok.where(F.size(_FIELDS) > 0).select("file_name", "line_no", *typed_fields(_FIELDS, checked=False))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as a reading: reason SHORT or NON_NUMERIC."""
    tok = _tokenized(lines).withColumn("reason", reject_reason(F.col("line"), F.col(_FIELDS)))
    return tok.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason", F.size(_FIELDS).cast(T.IntegerType()).alias("field_count")
    )


def position_from_name(file_name_col: str = "file_name") -> F.Column:
    """File position: the five-digit number that starts the file name."""
    return F.regexp_extract(F.col(file_name_col), r"^([0-9]{5})", 1).try_cast(T.IntegerType())


def namespace_ids(readings: DataFrame, position: F.Column, stride: int = ID_STRIDE) -> DataFrame:
    """Add ``stride * position`` to ``engine_id`` so ids from different files stay apart."""
    return readings.withColumn("position", position.cast(T.IntegerType())).withColumn(
        "engine_id", fleet_engine_id(F.col("engine_id"), F.col("position"), stride)
    )


def fleet_engine_id(local_id: F.Column, position: F.Column, stride: int = ID_STRIDE) -> F.Column:
    """``local_id + stride * position``; NULL where that leaves the 32-bit range."""
    wide = local_id.cast(T.LongType()) + position.cast(T.LongType()) * F.lit(stride).cast(T.LongType())
    return wide.try_cast(T.IntegerType())


def fleet_union(lines: DataFrame, stride: int = ID_STRIDE) -> DataFrame:
    """All accepted readings of every file with fleet-wide engine ids.

    The file position comes from the five-digit prefix of the file name.  Ids
    above ``stride`` would collide with the next file; they are kept as
    computed (``check_local_ids`` reports them).
    """
    readings = parse_lines(lines)
    out = namespace_ids(readings, position_from_name(), stride)
    return out.select("file_name", "line_no", "position", *RAW_FIELD_NAMES)


def positions_from_list(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """(file_name, position) for an explicit ordered list of file names."""
    return spark.createDataFrame(list(enumerate(file_names)), "position int, file_name string")


def fleet_union_ordered(lines: DataFrame, positions: DataFrame, stride: int = ID_STRIDE) -> DataFrame:
    """Like ``fleet_union`` with positions from an explicit (file_name, position) list.

    The list has one row per input file, so it is broadcast to the scan.
    A reading of a file that is not on the list fails the job.
    """
    listed = F.broadcast(positions.select("file_name", F.col("position").alias("_listed")))
    unlisted = F.raise_error(F.concat(F.lit("file without a position: "), F.col("file_name"))).cast(T.IntegerType())
    readings = parse_lines(lines).join(listed, "file_name", "left").withColumn("position", F.coalesce("_listed", unlisted))
    out = readings.withColumn("engine_id", fleet_engine_id(F.col("engine_id"), F.col("position"), stride))
    return out.select("file_name", "line_no", "position", *RAW_FIELD_NAMES)


def check_local_ids(readings: DataFrame, stride: int = ID_STRIDE) -> DataFrame:
    """Rows whose local id lies outside 1..stride and would collide across files."""
    return readings.where((F.col("engine_id") < 1) | (F.col("engine_id") > stride))


def first_files(lines: DataFrame, n: int | None) -> DataFrame:
    """``lines`` of as many files, in the order of their five-digit prefixes, as hold the first ``n`` readings.

    Files are sized by their physical lines, without reading these.  Only the
    lines of the files in question are then parsed to count the accepted ones;
    each look ahead at least doubles what was read, so there are few.
    """
    if n is None or n <= 0:
        return lines
    placed = lines.where(position_from_name().isNotNull())
    files = placed.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    through = F.sum("_lines").over(Window.orderBy("file_name"))
    accepted, read, last = 0, 0, ""
    while accepted < n:
        enough = max(n - accepted, read)
        edge = files.where(F.col("file_name") > last).withColumn("_through", through).where(F.col("_through") >= enough).orderBy("file_name").first()
        if edge is None:
            return lines
        accepted += parse_lines(placed.where((F.col("file_name") > last) & (F.col("file_name") <= edge["file_name"]))).count()
        read += edge["_through"]
        last = edge["file_name"]
    return lines.where(F.col("file_name") <= last)


CAP_BLOCK_LINES = 65536


def record_cap(
    fleet: DataFrame, n: int | None = 50000, block_lines: int = CAP_BLOCK_LINES, positions_from_names: bool = False
) -> DataFrame:
    """The first ``n`` readings in file-position order, then line order.

    The cap is global and can cut an engine short.  It is cut exactly
    without a global sort or an ordered take through one task:

    1. accepted readings are counted per (file, block of ``block_lines`` line
       numbers) -- a table about ``block_lines`` times smaller than the fleet;
    2. a running total over that table finds the block holding the n-th
       reading (a single row, read on the driver);
    3. every reading before that block is kept with one range filter, and only
       the readings of that one block are ranked by line number.

    ``n=None`` returns every reading.  Set ``positions_from_names`` when the
    positions are the five-digit name prefixes (``fleet_union``): positions
    then order files exactly as their names sort, and the kept rows are also
    bounded by file name, a filter that reaches the scan.
    """
    if n is None:
        return fleet
    if n <= 0:
        return fleet.limit(0)
    # Files without a position, and lines without a number, sort last.
    pos = F.coalesce(F.col("position").cast(T.LongType()), F.lit(2**40))
    line = F.coalesce(F.col("line_no").cast(T.LongType()), F.lit(2**62))
    keyed = (
        fleet.withColumn("_pos", pos)
        .withColumn("_file", F.coalesce(F.col("file_name"), F.lit("\uffff")))
        .withColumn("_line", line)
        .withColumn("_block", F.floor(F.col("_line") / F.lit(block_lines)))
    )
    blocks = keyed.groupBy("_pos", "_file", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_pos", "_file", "_block").rowsBetween(Window.unboundedPreceding, 0)
    edge = (
        blocks.withColumn("_through", F.sum("_rows").over(running))
        .where(F.col("_through") >= F.lit(n))
        .orderBy("_through")
        .first()
    )
    if edge is None:
        return fleet
    needed = n - (edge["_through"] - edge["_rows"])
    in_edge_file = F.lit(True)
    if positions_from_names and edge["_pos"] < 2**40:
        # Zero-padded name prefixes order files exactly as the names sort, so
        # everything kept has a name up to the edge file's.
        keyed = keyed.where(F.col("file_name") <= F.lit(edge["_file"]))
        in_edge_file = F.col("file_name") == F.lit(edge["_file"])
        if (edge["_block"] + 1) * block_lines < 2**31:
            first_line = edge["_block"] * block_lines
            in_edge_file &= F.col("line_no").between(first_line, first_line + block_lines - 1)
    same_file = (F.col("_pos") == F.lit(edge["_pos"])) & (F.col("_file") == F.lit(edge["_file"]))
    before = (
        (F.col("_pos") < F.lit(edge["_pos"]))
        | ((F.col("_pos") == F.lit(edge["_pos"])) & (F.col("_file") < F.lit(edge["_file"])))
        | (same_file & (F.col("_block") < F.lit(edge["_block"])))
    )
    head = keyed.where(before)
    in_block = Window.orderBy("_line")
    tail = (
        keyed.where(in_edge_file & same_file & (F.col("_block") == F.lit(edge["_block"])))
        .withColumn("_rank", F.row_number().over(in_block))
        .where(F.col("_rank") <= F.lit(needed))
    )
    return head.select(*fleet.columns).unionByName(tail.select(*fleet.columns))


def file_quality(lines: DataFrame) -> DataFrame:
    """Per raw file: physical lines, blank lines, accepted and rejected lines, engines, last cycle.

    One aggregation keyed by file; partial aggregation before the shuffle keeps
    a very large file from landing whole in one task.
    """
    engine_id, cycle = typed_fields(_FIELDS, checked=False)[:2]
    tok = _tokenized(lines).select(
        "file_name",
        F.size(_FIELDS).alias("_n"),
        reject_reason(F.col("line"), F.col(_FIELDS)).alias("_reason"),
        engine_id,
        cycle,
    )
    accepted = (F.col("_n") > 0) & F.col("_reason").isNull()
    return tok.groupBy("file_name").agg(
        F.first(position_from_name()).alias("position"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_n") == 0).alias("blank_lines"),
        F.count_if(accepted).alias("accepted_lines"),
        F.count_if(F.col("_reason") == "SHORT").alias("short_lines"),
        F.count_if(F.col("_reason") == "NON_NUMERIC").alias("non_numeric_lines"),
        F.count_distinct(F.when(accepted, F.col("engine_id"))).cast(T.LongType()).alias("engines"),
        F.max(F.when(accepted, F.col("cycle"))).alias("max_cycle"),
    )
