"""Start and stop checkpointed streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceloupe.session import (
    get_parallelism,
    get_job_settings,
    overridden,
    get_shuffle_partitions,
)
from priceloupe.tables.versioned import BatchLabel

# Called with each micro-batch and a label that is unique across batches and queries. A failed
# batch is replayed with the same label, so sinks can use the label as an idempotency key.
Sink = Callable[[DataFrame, str], None]

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# State keyed by brand or day has low cardinality, so it needs few partitions.
_CORES_PER_SMALL_STATE_PARTITION = 4


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and state settings for streaming queries.

    Attributes:
        checkpoint: Durable directory for source offsets and state. A query restarted with the
            same directory resumes where it stopped.
        interval: Trigger interval, such as ``"15 seconds"``. By default, batches run back to back.
        catch_up: Process all available files and then stop, for scheduled runs.
        state_partitions: Number of state store partitions, fixed by the first run. Each partition
            writes files for every batch, so by default there are no more partitions than cores.
    """

    checkpoint: str
    interval: str | None = None
    catch_up: bool = False
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.catch_up and self.interval:
            raise ValueError(
                "a stream either catches up and stops, or runs at an interval"
            )


def start_query(
    stream_df: DataFrame,
    name: str,
    output_mode: str,
    sink: Sink,
    settings: StreamSettings,
    large_state: bool = False,
) -> StreamingQuery:
    """Start writing micro-batches to ``sink``, checkpointing to ``<checkpoint>/<name>``.

    Set ``large_state`` when the number of state keys grows with the number of listings. State is
    then stored in RocksDB rather than on the heap.
    """
    spark = stream_df.sparkSession
    query_id: Future[str] = Future()
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{settings.checkpoint}/{name}")
        .foreachBatch(
            lambda df, batch_id: sink(df, BatchLabel.of(query_id.result(), batch_id))
        )
    )
    if settings.catch_up:
        writer = writer.trigger(availableNow=True)
    elif settings.interval:
        writer = writer.trigger(processingTime=settings.interval)

    query_conf = get_job_settings(spark) | (
        _ROCKSDB_STATE_STORE_CONF if large_state else {}
    )
    is_aggregation = output_mode != "append"
    if is_aggregation or settings.state_partitions:
        num_partitions = settings.state_partitions or _get_state_partition_count(
            spark, large_state
        )
        query_conf["spark.sql.shuffle.partitions"] = str(num_partitions)
    # A query copies the session config on start, so the overrides are only needed until then.
    with overridden(spark, query_conf):
        query = writer.start()
    query_id.set_result(query.id)
    return query


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    """Stop the queries when the ``with`` block exits, even on error."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopping(queries):
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]


def _get_state_partition_count(spark: SparkSession, large_state: bool) -> int:
    """Derive the count from cluster cores, or from shuffle partitions under dynamic allocation."""
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    parallelism = (
        get_shuffle_partitions(spark) if is_dynamic else get_parallelism(spark)
    )
    return (
        parallelism
        if large_state
        else max(parallelism // _CORES_PER_SMALL_STATE_PARTITION, 2)
    )
