"""Small file-system checks and the shared work folder.

Paths may use any scheme the cluster's Hadoop configuration knows (``hdfs://``,
``s3a://``, ``file:``), so checks go through Hadoop's FileSystem rather than
the local disk.

Jobs that need intermediate storage (stream sinks and checkpoints, rebuilt
tables) put it under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Only a local-mode session without that
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing file."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text marker (one line) as a folder at ``path``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a marker written by ``write_text``."""
    row = spark.read.text(path).first()
    return "" if row is None else row[0]


def file_source_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: folders and globs as they are,
    a single file as a glob that matches only that file."""
    if is_file(spark, path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def has_children(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder with at least one entry."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    return len(fs.listStatus(hpath)) > 0


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    In local mode without that setting a temporary folder is created and set
    as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="turbofleet-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work root (not yet created)."""
    root = shared_work_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def check_replaceable(df: DataFrame, path: str) -> None:
    """Fail unless ``path`` is free or holds a table with the columns of ``df``."""
    spark = df.sparkSession
    # An interrupted write leaves only _temporary (and checksum dot-files);
    # such a folder may be replaced.  Anything else, a sink's _spark_metadata
    # log included, must be a table of the same shape.
    leftovers = ("_temporary", "_SUCCESS")
    entries = list_children(spark, path)
    if "_spark_metadata" in entries:
        raise ValueError(f"{path} is a streaming sink (it has a sink log); not overwriting it")
    if any(name not in leftovers and not name.startswith(".") for name in entries):
        try:
            same = spark.read.parquet(path).columns == df.columns
        except AnalysisException:
            same = False
        if not same:
            raise ValueError(f"{path} holds something other than this table; not overwriting it")


def replace_table(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``.

    Only a table with the same columns is replaced; a folder holding anything
    else is left alone and the write fails, so a wrong path cannot wipe
    unrelated data.
    """
    check_replaceable(df, path)
    df.write.mode("overwrite").parquet(path)


def swap_table(df: DataFrame, path: str, check: Callable[[str], object] | None = None) -> None:
    """Put ``df`` in place of the Parquet table at ``path`` once it is written and checked.

    The new table is written beside the old one, over the copy that the last swap
    left there, and ``check`` gets its folder and may raise.  Only then do the two
    change places, so exactly one old table remains, as ``<path>.previous``.  A
    failure at any point leaves the old table at ``path``.
    """
    spark = df.sparkSession
    place = path.rstrip("/")
    previous, aside = f"{place}.previous", f"{place}.aside-{uuid.uuid4().hex[:12]}"
    check_replaceable(df, place)
    replace_table(df, previous)
    if check is not None:
        check(previous)
    had_table = path_exists(spark, place)
    if had_table:
        _rename(spark, place, aside)
    try:
        _rename(spark, previous, place)
    except Exception:
        if had_table:
            _rename(spark, aside, place)
        raise
    if had_table:
        _rename(spark, aside, previous)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, old = _fs_and_path(spark, source)
    if not fs.rename(old, _fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
