"""Parallel reads of CSV files of any size, with support for multiline fields.

A task that starts in the middle of a file cannot tell whether a line break ends a record or is
inside quotes, which is why Spark's own reader assigns each multiline file to a single task. Here,
each block first computes its ending quote state for both possible starting states, which usually
requires only its last few lines. A running total over the blocks then gives each block's actual
starting quote state.
"""

import sys
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from priceloupe.functions.csv_text import split_records
from priceloupe.session import (
    FILE_OPEN_COST_BYTES,
    get_parallelism,
    get_job_settings,
    overridden,
    get_shuffle_partitions,
    get_max_partition_bytes,
)
from priceloupe.sources.csv_records import CODECS, Block, BlockReader, split_columns
from priceloupe.sources.task_files import make_file_opener, make_file_writer
from priceloupe.storage import Folder, WorkFolder, materialize

SHARD_BYTES = 64 * 1024 * 1024

_TAIL_BYTES = 64 * 1024
_BATCH_BYTES = 1024 * 1024

# With fewer tasks per core than this, rebalancing the files costs more than it saves.
_REBALANCE_THRESHOLD_WAVES = 4


def list_files(binary_files: DataFrame) -> DataFrame:
    """Drop ``content`` from a ``binaryFile`` table or stream and add the URI as ``file``."""
    return binary_files.selectExpr("_metadata.file_path AS file", "* EXCEPT (content)")


def rebalance_files(files: DataFrame, work_dir: WorkFolder | None = None) -> DataFrame:
    """Materialize a file list and repartition it evenly, with a partition count based on size.

    By default, Spark starts a task for every few small files and groups the largest files together.
    It also fetches each file's status from the file system every time the list is used.
    """
    parallelism = get_parallelism(files.sparkSession)
    partition_bytes = get_max_partition_bytes(files.sparkSession)
    file_list = materialize(files.coalesce(parallelism), work_dir)
    read_cost = F.least(F.col("length") + FILE_OPEN_COST_BYTES, F.lit(partition_bytes))
    num_files, num_waves = file_list.agg(
        F.count("*"), F.ceil(F.sum(read_cost) / (parallelism * partition_bytes))
    ).first()
    if not num_files:
        return file_list
    return file_list.repartitionByRange(
        min(num_files, num_waves * parallelism), F.xxhash64("file")
    )


def whole_file_blocks(files: DataFrame) -> DataFrame:
    """Return one block per file, covering the whole file."""
    blocks = files.select(
        "file", F.lit(0).cast("long"), F.lit(sys.maxsize), F.lit(False)
    )
    return blocks.toDF(*Block._fields)


def split_into_blocks(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Blocks of the listed files, by default of ``spark.sql.files.maxPartitionBytes``.

    A compressed file cannot be entered in the middle and is one block.
    """
    block_bytes = block_bytes or get_max_partition_bytes(files.sparkSession)
    is_compressed = F.substring_index("file", ".", -1).isin(*CODECS)
    is_single_block = (F.col("length") <= block_bytes) | is_compressed
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes)))
    ranges = files.filter(~is_single_block).select("file", offsets.alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + block_bytes)
    return whole_file_blocks(files.filter(is_single_block)).union(
        _repartition_ranges(_with_quote_state(ranges))
    )


def list_file_blocks(
    spark: SparkSession, path: str, block_bytes: int | None = None
) -> DataFrame:
    """Return the blocks of a file, or of all files in a folder and its subfolders."""
    with overridden(spark, get_job_settings(spark)):
        files = list_files(
            spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        )
    needs_rebalance = (
        files.rdd.getNumPartitions()
        > _REBALANCE_THRESHOLD_WAVES * get_parallelism(spark)
    )
    return split_into_blocks(
        rebalance_files(files) if needs_rebalance else files, block_bytes
    )


def read_blocks(blocks: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Read the fields at the zero-based ``positions`` of each record, skipping headers.

    Returns the source ``file`` and a string column ``_<n>`` for each position n.
    """
    open_file = make_file_opener()
    names = [f"_{position}" for position in positions]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(**row) for batch in batches for row in batch.to_pylist()):
            with open_file(block.file) as file:
                for records in BlockReader(file, block).records():
                    columns = list(split_columns(records, positions))
                    file_column = pa.repeat(block.file, len(columns[0]))
                    yield pa.record_batch([file_column, *columns], ["file", *names])

    fields = blocks.mapInArrow(
        read_partition, ", ".join(["file string", *(f"{n} binary" for n in names)])
    )
    return fields.selectExpr(
        "file", *(f"make_valid_utf8(string({n})) AS {n}" for n in names)
    )


def read_records(blocks: DataFrame) -> DataFrame:
    """Read each raw non-header ``record``, with a ``position`` that orders it in its ``file``."""
    open_file = make_file_opener()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for block in (Block(**row) for batch in batches for row in batch.to_pylist()):
            with open_file(block.file) as file:
                offset = block.start
                for data in BlockReader(file, block).records():
                    buffer.append({"file": block.file, "start": offset, "run": data})
                    offset, buffer_bytes = offset + len(data), buffer_bytes + len(data)
                    if buffer_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    raw_df = blocks.mapInArrow(read_partition, "file string, start long, run binary")
    records = F.posexplode(split_records(F.expr("make_valid_utf8(string(run))")))
    exploded_df = raw_df.select("file", "start", records.alias("number", "record"))
    return exploded_df.selectExpr("file", "start + number AS position", "record")


def shard_csv(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    shard_bytes: int = SHARD_BYTES,
) -> int:
    """Split CSV files into shards in a new folder and return the number of shards.

    Each shard includes the header. Records are copied verbatim and never split across shards.
    """
    if Folder(spark, output_folder).names():
        raise FileExistsError(f"{output_folder} is not empty")
    blocks = list_file_blocks(spark, input_path, shard_bytes)
    open_file = make_file_opener()
    write_file = make_file_writer(spark, output_folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(**row) for batch in batches for row in batch.to_pylist()):
            name = (
                f"{sha256(block.file.encode()).hexdigest()[:32]}-{block.start:015d}.csv"
            )
            with open_file(block.file) as header_file, open_file(block.file) as file:
                records = BlockReader(file, block).records()
                if first := next(records, None):
                    write_file(
                        name,
                        chain(
                            [BlockReader.header(header_file, block.file), first],
                            records,
                        ),
                    )
                    yield pa.record_batch({"name": [name]})

    return blocks.mapInArrow(write_shards, "name string").count()


def _with_quote_state(ranges: DataFrame) -> DataFrame:
    open_file = make_file_opener()

    def scan_block(file: str, start: int, end: int) -> dict[str, bool]:
        for offset in sorted({max(start, end - _TAIL_BYTES), start}, reverse=True):
            with open_file(file) as source:
                end_if_unquoted, end_if_quoted = BlockReader(
                    source, Block(file, offset, end)
                ).ends_quoted()
            if end_if_unquoted == end_if_quoted:
                break
        return {"flips": end_if_unquoted, "settles": end_if_unquoted == end_if_quoted}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | scan_block(**row) for row in batch.to_pylist()]
            )

    schema = "file string, start long, end long, flips boolean, settles boolean"
    preceding = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Ignore flips before the last block whose ending quote state is independent of its start.
    ignored_flips = F.zeroifnull(
        F.max(F.when(F.col("settles"), F.col("flipped"))).over(preceding)
    )
    return (
        _repartition_ranges(ranges)
        .mapInArrow(scan_partition, schema)
        .withColumn("flipped", F.count_if("flips").over(preceding))
        .select(
            "file",
            "start",
            "end",
            ((F.col("flipped") - ignored_flips) % 2 == 1).alias("quoted"),
        )
    )


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce these small but expensive rows."""
    return ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), "file", "start"
    )
