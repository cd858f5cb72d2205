"""Scratch space on storage shared by all executors.

Intermediate tables are stored under ``spark.checkpoint.dir``, so they survive executor loss.
Paths go through Hadoop's file system API and may be on HDFS, an object store or a local disk.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BYTES_PER_TASK = 4 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root().name


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="priceloupe-", ignore_cleanup_errors=True)


class Folder:
    """A folder on any file system that Spark can access. ``folder / name`` is a path inside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        return self

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def count(self, pattern: str = "*") -> int:
        """Count the entries whose names match a glob pattern."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return (
            len(self._files.listStatus(self._location, glob_filter))
            if self.exists()
            else 0
        )

    def touch(self, name: str) -> Callable[[], None]:
        """Create an empty file, failing if it exists, and return a function that deletes it."""
        file = self._hadoop_path(self / name)
        self._files.create(file, False).close()
        return lambda: self._files.delete(file, False)


class WorkFolder(Folder):
    """A new, uniquely named scratch folder. The library never deletes any other kind of folder.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent or shared_root(spark)}/{self.name}")
        self.create()

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> WorkFolder:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
        return self

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if not self._files.rename(source, target):
            raise OSError(f"cannot move {self / name} to {self / new_name}")


def require_replaceable(spark: SparkSession, path: str, pattern: str) -> None:
    """Raise if ``path`` contains anything but Spark metadata and entries matching ``pattern``.

    Spark empties a folder before overwriting it, so a mistyped path could delete unrelated files.
    """
    folder = Folder(spark, path)
    if folder.count() > folder.count(f"{{{pattern},_*,.*.crc,.spark-staging-*}}"):
        raise FileExistsError(
            f"{path} holds other files than {pattern}, so it is not overwritten"
        )


def replace_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a Parquet table, overwriting any existing table at ``path``."""
    require_replaceable(df.sparkSession, path, "part-*.parquet")
    df.write.parquet(path, mode="overwrite")


_results_folder: ContextVar[WorkFolder | None] = ContextVar("results", default=None)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files backing the DataFrames created in this context.

    Otherwise they are kept until the application exits, and accumulate in long-running sessions.
    """
    with WorkFolder(spark, "results") as folder:
        token = _results_folder.set(folder)
        try:
            yield
        finally:
            _results_folder.reset(token)


def create_session_folder(spark: SparkSession, prefix: str) -> WorkFolder:
    """Create a folder for files that back a DataFrame returned to the caller."""
    if results_folder := _results_folder.get():
        return WorkFolder(spark, prefix, results_folder.path)
    return WorkFolder(spark, prefix).remove_at_exit()


def create_table_folder(
    spark: SparkSession, work_dir: WorkFolder | None = None
) -> WorkFolder:
    """Create a folder for one table, scoped to ``work_dir`` if given or else to the application."""
    return (
        WorkFolder(spark, "table", work_dir.path)
        if work_dir
        else create_session_folder(spark, "table")
    )


def write_and_reopen(df: DataFrame, folder: WorkFolder, **options: str) -> DataFrame:
    """Write a DataFrame as Parquet to an empty folder and read it back."""
    df.write.options(**options).mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame, work_dir: WorkFolder | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet.

    Unlike a cache, the stored table survives executor loss. Unlike a checkpoint, it supports
    column pruning and gives the planner accurate size statistics.
    """
    return write_and_reopen(df, create_table_folder(df.sparkSession, work_dir))


def materialize_compactly(
    df: DataFrame, work_dir: WorkFolder | None = None
) -> DataFrame:
    """Like :func:`materialize`, but coalesce the result by size to avoid small output files."""
    folder = create_table_folder(df.sparkSession, work_dir)
    return write_and_reopen(df, folder).coalesce(folder.size() // _BYTES_PER_TASK + 1)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the planner recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
