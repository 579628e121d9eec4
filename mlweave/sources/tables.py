"""Locating the Parquet tables a job reads."""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession) -> str:
    """A new path in the shared checkpoint folder, removed when the session's
    JVM ends."""
    path = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LatestTable:
    """Keeps the newest of a series of tables, each made from the one before.

    ``store`` writes the next table and then deletes the last one it wrote, so an
    iteration holds two copies at most.  Frames that still read the deleted table
    must not be used again."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        spark, path = df.sparkSession, scratch_path(df.sparkSession)
        df.write.parquet(path)
        if self._path:
            last = spark._jvm.org.apache.hadoop.fs.Path(self._path)
            last.getFileSystem(spark._jsc.hadoopConfiguration()).delete(last, True)
        self._path = path
        return spark.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker
    exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a complete write is already there.

    A finished earlier write (say, of a replayed stream batch) is kept and the
    call returns False.  Every attempt writes to a folder of its own beside
    ``path``, which readers pass over, and takes the name ``path`` once it is
    complete, so rows never appear in part or twice.  A folder that holds an
    incomplete write is set aside there, never deleted."""
    spark = df.sparkSession
    if is_complete(spark, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(attempt)
    _publish(spark, attempt, path)
    return True


def _publish(spark: SparkSession, attempt: str, path: str) -> None:
    """Give a complete attempt its final name; an incomplete write there is set aside."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(to_path(path)):
        files.rename(to_path(path), to_path(f"{attempt}-unfinished"))
    if not files.rename(to_path(attempt), to_path(path)):
        raise OSError(f"could not publish {attempt} as {path}")


def write_each_once(df: DataFrame, folder: str, name: Column) -> None:
    """Write the rows of every ``name`` to a folder of that name below ``folder``,
    as ``write_once`` would one after the other, but all in one job."""
    spark, folder = df.sparkSession, folder.rstrip("/")
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    files = to_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def below(path: str) -> list[str]:
        return [found.getPath().getName() for found in files.listStatus(to_path(path)) if found.isDirectory()]

    earlier = below(folder) if files.exists(to_path(folder)) else []
    complete = [(kept,) for kept in earlier if files.exists(to_path(f"{folder}/{kept}/_SUCCESS"))]
    new = df.withColumn("_name", name).join(spark.createDataFrame(complete, "_name string"), "_name", "left_anti")
    attempt = f"{folder}/_attempts/{uuid.uuid4().hex}"
    new.hint("rebalance", F.col("_name")).write.partitionBy("_name").parquet(attempt)

    def publish(written: str) -> None:
        files.create(to_path(f"{attempt}/{written}/_SUCCESS")).close()
        _publish(spark, f"{attempt}/{written}", f"{folder}/{unquote(written.partition('=')[2])}")

    with ThreadPool(16) as pool:  # each waits for the file system
        pool.map(publish, below(attempt))


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a folder that must not exist yet (never replaces)."""
    df.write.mode("errorifexists").format(fmt).save(path)
