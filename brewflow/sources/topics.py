"""Topics: append-only logs of keyed records, stored in a folder or in Kafka.

Records are written with ``topic``, ``msg_key``, ``msg_value`` and ``ts``; key and value are nullable. Extra columns
are preserved. On read, records also have ``msg_partition``, ``msg_offset`` and ``seq``. ``seq`` defaults to the
offset, but an existing value is preserved so that forwarded records keep their identity.

If there is no ``ts`` column, each record is timestamped with its processing time as it is written.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from brewflow.functions.times import row_processing_time
from brewflow.schemas import (
    LONG,
    RESULT_RECORD,
    TEXT,
    concat_schemas,
    struct_of,
    select_fields,
)
from brewflow.session import get_shuffle_partitions
from brewflow.storage import CommitFolder, SharedPath, create_empty_df

ENVELOPE_COLUMNS = ("topic", "msg_key", "msg_value", "ts")
STORED_RECORD = concat_schemas(RESULT_RECORD, struct_of(seq=LONG))
NO_EXTRA_FIELDS = StructType()

# ``monotonically_increasing_id`` stores the row number in this many low bits, with the partition ID above them.
_ROW_BITS = 33

# Sequence number in send order: epoch milliseconds, then 11 bits of partition ID and 10 bits of row number. Values
# can only collide for records with the same timestamp, whose relative order does not affect any window.
_SEND_POSITION = f"(unix_millis(ts) << 21) + (((msg_offset >> {_ROW_BITS}) & 2047) << 10) + (msg_offset & 1023)"

# Metadata key on a stream's ``seq`` column. It names the trigger limit option that breaks log order across batches.
TRIGGER_LIMIT_KEY = "file_cap"
_TRIGGER_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")

_Reader = DataFrameReader | DataStreamReader


class Topics(Protocol):
    def append(self, records: DataFrame, label: str | None = None) -> None:
        """Append each record to the topic in its ``topic`` column. ``label`` identifies the write across retries."""

    def read(self, *names: str, extra: StructType = NO_EXTRA_FIELDS) -> DataFrame:
        """Read all records from the given topics, including the ``extra`` columns written with them."""

    def stream(self, *names: str, extra: StructType = NO_EXTRA_FIELDS) -> DataFrame:
        """Read the given topics as a single stream, starting from the earliest offsets."""


class FolderTopics:
    """Topics stored as Parquet files under one folder, for batch pipelines, replays and clusters without a broker.

    Appends are atomic across topics and idempotent per label, giving exactly-once delivery. Each topic has a single
    partition and supports one writer at a time. Tasks within an append write in parallel, so records that are
    timestamped on write also get a ``seq`` ordered by that timestamp.

    ``options`` are passed to Spark's file stream source. ``maxBytesPerTrigger`` and ``maxFilesPerTrigger`` select
    files by modification time, so jobs that depend on log order reject them.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._options = options or {}
        self._spark = spark
        self._folder = CommitFolder(spark, path)

    def append(self, records: DataFrame, label: str | None = None) -> None:
        # Each write task assigns offsets from its own block. The commit number is the last block used, so the next
        # append starts at the following block.
        first_block = self._folder.next_number()
        output_df = records.withColumns(
            {
                "msg_partition": F.lit(0),
                "msg_offset": F.monotonically_increasing_id()
                + (first_block << _ROW_BITS),
            }
        )
        if "ts" not in records.columns:
            output_df = output_df.withColumn("ts", row_processing_time()).withColumn(
                "seq", F.expr(_SEND_POSITION)
            )
        with self._folder.draft() as staging_path:
            output_df.write.partitionBy("topic").parquet(staging_path)
            files = SharedPath(self._spark, f"{staging_path}/topic=*/part-*").matches()
            if files:
                max_partition_id = max(
                    int(file.rpartition("/part-")[2].split("-")[0]) for file in files
                )
                self._folder.commit(staging_path, label, first_block + max_partition_id)

    def read(self, *names: str, extra: StructType = NO_EXTRA_FIELDS) -> DataFrame:
        if not self.appends(*names):
            return create_empty_df(self._spark, concat_schemas(STORED_RECORD, extra))
        return self._load(self._spark.read, names, extra)

    def stream(self, *names: str, extra: StructType = NO_EXTRA_FIELDS) -> DataFrame:
        SharedPath(self._spark, self._folder.path).make_folder()
        records = self._load(
            self._spark.readStream.options(**self._options), names, extra
        )
        limit_options = [
            option
            for option in self._options
            if option.lower() in _TRIGGER_LIMIT_OPTIONS
        ]
        return (
            records.withMetadata("seq", {TRIGGER_LIMIT_KEY: limit_options[0]})
            if limit_options
            else records
        )

    def appends(self, *names: str) -> int:
        """Return the number of committed appends, summed over the given topics."""
        return len(SharedPath(self._spark, self._pattern(names)).matches())

    def next_offset(self) -> int:
        """Return an offset greater than all existing offsets and no greater than any future offset."""
        return self._folder.next_number() << _ROW_BITS

    def _pattern(self, names: Sequence[str]) -> str:
        return f"{self._folder.path}/commit=*/topic={{{_join_topic_names(names)}}}"

    def _load(
        self, reader: _Reader, names: Sequence[str], extra: StructType
    ) -> DataFrame:
        schema = concat_schemas(STORED_RECORD, extra)
        # Put the partition columns last, since Spark moves them there once the first partition folder exists.
        partition_schema = struct_of(commit=TEXT, topic=TEXT)
        data_schema = select_fields(
            schema,
            *[name for name in schema.names if name not in partition_schema.names],
        )
        typed_reader = reader.schema(
            concat_schemas(data_schema, partition_schema)
        ).option("basePath", self._folder.path)
        records = typed_reader.parquet(self._pattern(names)).select(*schema.names)
        return records.withColumn("seq", F.coalesce("seq", "msg_offset"))


@dataclass(frozen=True)
class BrokerTopics:
    """Kafka topics with at-least-once delivery. Requires the Spark Kafka connector on the classpath.

    Extra columns are sent as record headers. ``options`` are passed to the connector.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, records: DataFrame, label: str | None = None) -> None:
        to_broker_rows(records).write.save(**self._connection())

    def read(self, *names: str, extra: StructType = NO_EXTRA_FIELDS) -> DataFrame:
        return self._load(self.spark.read, names, extra)

    def stream(self, *names: str, extra: StructType = NO_EXTRA_FIELDS) -> DataFrame:
        return self._load(self.spark.readStream, names, extra)

    def _connection(self) -> dict[str, str]:
        return {
            "format": "kafka",
            "kafka.bootstrap.servers": self.servers,
            **self.options,
        }

    def _load(
        self, reader: _Reader, names: Sequence[str], extra: StructType
    ) -> DataFrame:
        kafka_reader = reader.options(
            subscribe=_join_topic_names(names),
            startingOffsets="earliest",
            includeHeaders=True,
        )
        # Split offset ranges across tasks so that even a single-partition topic is read in parallel.
        kafka_reader.option("minPartitions", get_shuffle_partitions(self.spark))
        return from_broker_rows(kafka_reader.load(**self._connection()), extra)


def to_broker_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. The sink cannot set timestamps, so they are also sent as headers."""
    header_columns = {
        name: F.col(name) for name in records.columns if name not in ENVELOPE_COLUMNS
    }
    header_columns["ts_ms"] = F.unix_millis(
        "ts" if "ts" in records.columns else row_processing_time()
    )
    headers = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_columns.items()
    ]
    return records.select(
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_broker_rows(df: DataFrame, extra: StructType = NO_EXTRA_FIELDS) -> DataFrame:
    """Convert Kafka rows to records. Without headers, ``ts`` and ``seq`` default to Kafka's timestamp and offset."""

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.coalesce(
            F.timestamp_millis(get_header("ts_ms").try_cast("long")), "timestamp"
        ).alias("ts"),
        F.coalesce(get_header("seq").try_cast("long"), "offset").alias("seq"),
        *[
            get_header(column.name).try_cast(column.dataType).alias(column.name)
            for column in extra
        ],
    )


def _join_topic_names(names: Sequence[str]) -> str:
    if not names or not all(re.fullmatch(r"[A-Za-z0-9._-]+", name) for name in names):
        raise ValueError(
            f"Expected topic names of letters, digits, '.', '_' and '-', not {list(names)}"
        )
    return ",".join(names)
