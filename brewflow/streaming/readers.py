"""Streaming jobs that load the result topics into report tables and latest-value tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.result_keys import extract_trailing_epoch_ms
from brewflow.operators import reports
from brewflow.operators.changelogs import (
    TOPIC_AND_KEY,
    advance_offsets,
    get_latest_records,
    get_unread_records,
)
from brewflow.schemas import (
    INT,
    RESULT_RECORD,
    TEXT,
    concat_schemas,
    struct_of,
    select_fields,
)
from brewflow.sources.day_table import DayPartitionedTable, key_bucket
from brewflow.storage import CommitFolder, materialize
from brewflow.streaming.job import StreamingJob, for_each_batch, write_to_parquet
from brewflow.streaming.log_order import require_log_order
from brewflow.streaming.state import MicroBatchState

LATEST_RESULT = select_fields(
    RESULT_RECORD, *TOPIC_AND_KEY, "msg_value", "msg_offset", "ts"
)
CURRENT_WINDOW = concat_schemas(
    struct_of(window_type=TEXT, msg_key=TEXT), reports.WINDOW_METRICS
)
REPORTED_RECORD = concat_schemas(struct_of(run_no=INT), RESULT_RECORD)


def results_report_job(
    records: DataFrame,
    report: str,
    checkpoint: str,
    source_topics: Sequence[str] = topic_names.REPORT_TOPICS,
    zone: str = "UTC",
) -> StreamingJob:
    """Append one report row per record in ``source_topics``, with window times in the given time zone."""
    return write_to_parquet(
        reports.build_report_rows(
            records.filter(F.col("topic").isin(*source_topics)), zone
        ),
        report,
        checkpoint,
    )


def joined_pairs_report_job(
    records: DataFrame,
    report: str,
    checkpoint: str,
    topic: str = topic_names.JOINED_NUTRITION,
) -> StreamingJob:
    """Append each record of the joined topic to a report, with its decoded pair fields."""
    pairs = records.filter(F.col("topic") == topic).select(
        "topic", "msg_key", "msg_value"
    )
    return write_to_parquet(reports.decode_joined_pairs(pairs), report, checkpoint)


def producer_metrics_report_job(
    records: DataFrame,
    report: str,
    checkpoint: str,
    topic: str = topic_names.PRODUCER_METRICS,
) -> StreamingJob:
    """Append each producer metrics record to a report, with its partition, offset and decoded snapshot fields."""
    snapshots = records.filter(F.col("topic") == topic).select(
        "msg_partition", "msg_offset", "msg_key", "msg_value"
    )
    return write_to_parquet(
        reports.decode_producer_snapshots(snapshots), report, checkpoint
    )


def once_only_reader_job(
    records: DataFrame, report: str, checkpoint: str, run_no: int = 1
) -> StreamingJob:
    """Append each record to a report exactly once, tagged with ``run_no``, even if the source redelivers it.

    The reader tracks its own offset per partition and commits it only after the preceding records are written.
    New records in each partition must arrive in offset order across micro-batches.
    """
    require_log_order(records)
    spark = records.sparkSession
    report_sink = CommitFolder(spark, report)
    offset_state = MicroBatchState(spark, f"{checkpoint}/positions")

    def write_unread_records(batch: DataFrame, label: str) -> None:
        committed_offsets = offset_state.latest(before=label)
        unread_records = get_unread_records(batch, committed_offsets).withColumn(
            "run_no", F.lit(run_no)
        )
        written_records = spark.read.schema(REPORTED_RECORD).parquet(
            report_sink.write(unread_records, label).path
        )
        offset_state.save(label, advance_offsets(written_records, committed_offsets))

    return for_each_batch(
        records.select(*RESULT_RECORD.names), write_unread_records, checkpoint
    )


def open_latest_results_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the output table of :func:`latest_results_job`, partitioned by the key's timestamp and hash bucket."""
    return DayPartitionedTable(
        spark,
        path,
        LATEST_RESULT,
        extract_trailing_epoch_ms(F.col("msg_key")),
        key_bucket(spark, path, "msg_key"),
    )


def latest_results_job(records: DataFrame, path: str, checkpoint: str) -> StreamingJob:
    """Maintain a table of the latest value per topic and key. A tombstone (null value) deletes its key."""
    updates = records.select(
        *RESULT_RECORD.names, F.col("msg_value").isNull().alias("is_withdrawn")
    )
    return _upsert_latest_job(
        updates,
        open_latest_results_table(records.sparkSession, path),
        TOPIC_AND_KEY,
        checkpoint,
    )


def open_current_windows_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the output table of :func:`current_windows_job`, partitioned by the key's timestamp and hash bucket."""
    return DayPartitionedTable(
        spark,
        path,
        CURRENT_WINDOW,
        extract_trailing_epoch_ms(F.col("msg_key")),
        key_bucket(spark, path, "msg_key"),
    )


def current_windows_job(
    records: DataFrame, path: str, rejects_path: str, checkpoint: str
) -> StreamingJob:
    """Maintain a single typed table of the current tumbling, hopping and session metrics.

    Records with a null key, or whose value is neither null nor a JSON object, are written to ``rejects_path``.
    """
    decoded = reports.decode_window_metrics(
        records.filter(F.col("topic").isin(*topic_names.WINDOW_METRICS_TOPICS))
    )
    is_tombstone = F.col("msg_value").isNull()
    reason = F.when(F.col("msg_key").isNull(), "null_key").when(
        ~is_tombstone & ~F.col("is_object"), "not_object"
    )
    rejected = decoded.select(*RESULT_RECORD.names, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    updates = decoded.filter(reason.isNull()).select(
        "msg_partition",
        "msg_offset",
        *CURRENT_WINDOW.names,
        is_tombstone.alias("is_withdrawn"),
    )
    table = open_current_windows_table(records.sparkSession, path)
    job = _upsert_latest_job(
        updates, table, ["window_type", "msg_key"], f"{checkpoint}/table"
    )
    return job + write_to_parquet(rejected, rejects_path, f"{checkpoint}/rejects")


def _upsert_latest_job(
    updates: DataFrame, table: DayPartitionedTable, keys: Sequence[str], checkpoint: str
) -> StreamingJob:
    """Upsert the latest update for each key into the table.

    Spark's state also retains the latest offset of deleted keys, so a stale update cannot reinsert them.
    """

    def upsert_batch(batch: DataFrame, label: str) -> None:
        table.merge(
            materialize(batch), keys, is_delete=F.col("is_withdrawn"), label=label
        )

    latest_updates = get_latest_records(
        updates.filter(F.col("msg_key").isNotNull()), keys
    )
    return for_each_batch(latest_updates, upsert_batch, checkpoint, mode="update")
