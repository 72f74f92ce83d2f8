"""Start and stop the streaming queries of a job together."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brewflow.functions.times import format_interval
from brewflow.session import (
    SHUFFLE_PARTITIONS,
    session_settings,
    get_shuffle_partitions,
)
from brewflow.sources.topics import Topics
from brewflow.storage import SharedPath, scratch_scope

log = logging.getLogger(__name__)

# Default trigger interval. All changes to a key within one interval are published as a single update.
PUBLISH_INTERVAL = timedelta(seconds=30)

# How long a graceful shutdown waits for in-flight batches. An interrupted batch is retried on restart.
STOP_TIMEOUT = timedelta(seconds=20)

_START_LOCK = threading.Lock()
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# The defaults below apply unless set on the session. No job here relies on no-data micro-batches to emit output.
_DEFAULTS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# RocksDB supports state larger than memory and can keep both sides of a join in one state store.
_STATE_STORE_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On local disk, the default checkpoint file manager spawns several subprocesses for each file rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class StreamingQuerySpec:
    """A configured streaming query that is ready to start."""

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    state_partitions: int | None = None

    def start(self, **trigger) -> StreamingQuery:
        log.info("Starting the query with checkpoint %s", self.checkpoint)
        # A query copies the session config on start, so the original values can be restored immediately afterwards.
        with _START_LOCK, session_settings(self.spark, self._settings()):
            return (
                self.writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _settings(self) -> dict[str, str]:
        defaults = dict(_DEFAULTS)
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            defaults |= _STATE_STORE_DEFAULTS
        if SharedPath(self.spark, self.checkpoint).is_on_local_disk():
            defaults |= _LOCAL_DISK_DEFAULTS
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        return missing_settings | {
            SHUFFLE_PARTITIONS: str(
                self.state_partitions or get_shuffle_partitions(self.spark)
            )
        }


@dataclass(frozen=True)
class StreamingJob:
    """A group of streaming queries that all stop if any one fails. Combine jobs with ``+``.

    A job resumes from its checkpoint on restart.
    """

    outputs: tuple[StreamingQuerySpec, ...]

    def __add__(self, other: "StreamingJob") -> "StreamingJob":
        return StreamingJob(self.outputs + other.outputs)

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        with self._started(availableNow=True) as queries:
            await_queries(queries)

    @contextmanager
    def running(
        self, interval: timedelta = PUBLISH_INTERVAL
    ) -> Iterator[list[StreamingQuery]]:
        """Run the queries with a processing-time trigger. On exit, stop them gracefully between micro-batches."""
        with self._started(processingTime=format_interval(interval)) as queries:
            yield queries
            deadline = time.monotonic() + STOP_TIMEOUT.total_seconds()
            for query in queries:
                while _is_processing_batch(query) and time.monotonic() < deadline:
                    time.sleep(0.05)
                query.stop()

    @contextmanager
    def _started(self, **trigger) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            queries = []
            for spec in self.outputs:
                queries.append(spec.start(**trigger))
                stack.callback(queries[-1].stop)
            yield queries


def await_queries(
    queries: Sequence[StreamingQuery], should_stop: Callable[[], bool] = lambda: False
) -> None:
    """Block until all queries terminate or ``should_stop`` returns true. Raise the first failure immediately."""
    while queries and not should_stop():
        queries = [query for query in queries if not query.awaitTermination(0.25)]


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingJob:
    """Build a job that calls ``handler(batch_df, label)`` for each micro-batch. Labels are stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return StreamingJob(
        (StreamingQuerySpec(df.sparkSession, writer, checkpoint, state_partitions),)
    )


def write_to_topics(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingJob:
    """Build a job that publishes a stream of records or, in ``update`` mode, the changed rows of an aggregate."""
    return for_each_batch(records, topics.append, checkpoint, mode, state_partitions)


def write_to_parquet(
    df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamingJob:
    """Build a job that appends a stream to a Parquet folder with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamingJob((StreamingQuerySpec(df.sparkSession, writer, checkpoint),))


def _is_processing_batch(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]
