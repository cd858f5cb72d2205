"""Checkpoint pipeline stages so that a new Spark application can resume a previous run."""

import hashlib
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from priceloupe.storage import Folder, WorkFolder, temporary_results, write_and_reopen

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_COMPLETION_MARKER = "_FINISHED"


def resume_stages(
    stages: Iterable[tuple[str, Stage]], df: DataFrame, data_dir: str, work_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and result, running only stages with no checkpoint in ``work_dir``.

    A checkpoint's name includes a hash of its lineage: the dataset's URI and table sizes, or the
    previous checkpoint. Deleting one therefore recomputes that stage and all downstream stages.
    Code and configuration changes do not invalidate checkpoints. Checkpoints are never cleaned up,
    and incomplete attempts are ignored.
    """
    spark = df.sparkSession
    data_folder = Folder(spark, data_dir)
    work_folder = Folder(spark, work_dir)
    tables = (name for name in data_folder.names() if name.endswith(".parquet"))
    lineage = f"{data_folder.uri()} {[(name, Folder(spark, data_folder / name).size()) for name in tables]}"
    for name, stage in stages:
        prefix = f"{name}-{hashlib.sha256(lineage.encode()).hexdigest()[:12]}"
        attempts = (
            attempt for attempt in work_folder.names() if attempt.startswith(prefix)
        )
        completed = (
            attempt
            for attempt in attempts
            if Folder(spark, work_folder / attempt).count(_COMPLETION_MARKER)
        )
        lineage = next(completed, "")
        if not lineage:
            checkpoint_folder = WorkFolder(spark, prefix, work_dir)
            with temporary_results(spark):
                write_and_reopen(stage(spark, df, data_dir), checkpoint_folder)
            checkpoint_folder.touch(_COMPLETION_MARKER)
            lineage = checkpoint_folder.name
        df = spark.read.parquet(work_folder / lineage)
        yield name, df
