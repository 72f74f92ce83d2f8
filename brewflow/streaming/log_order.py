"""Process a stream in log order, for jobs whose results depend on record order.

Spark's file stream source splits a backlog by file modification time, which is unrelated to ``seq``. These jobs
therefore read all available input as one micro-batch and split it into ``seq`` ranges themselves.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.operators.ordered import compute_range_boundaries, split_at_boundaries
from brewflow.sources.topics import TRIGGER_LIMIT_KEY
from brewflow.storage import materialize, materialize_with
from brewflow.streaming.job import StreamingJob, for_each_batch
from brewflow.streaming.state import ProgressMarker

# Approximate number of records processed at a time. After a failure, the job resumes from the interrupted range.
MAX_RECORDS_PER_RANGE = 1_000_000_000


def require_log_order(records: DataFrame) -> None:
    """Raise ``ValueError`` if the topic was opened with ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``."""
    for field in records.schema:
        if limit_option := field.metadata.get(TRIGGER_LIMIT_KEY):
            raise ValueError(
                f"{limit_option} takes files by age, not in the order of the log, and this job would lose records"
            )


def for_each_range(
    records: DataFrame,
    handler: Callable[..., None],
    checkpoint: str,
    range_records: int = MAX_RECORDS_PER_RANGE,
    **count_conditions: Column,
) -> StreamingJob:
    """Build a job that calls ``handler(range_df, label)`` for each consecutive ``seq`` range.

    The data is materialized, so it can be read repeatedly. A range retried after a failure has the same rows and label.
    The job fails before processing a micro-batch if its ``seq`` values are not all above those of earlier batches, or
    if the records come from multiple topic partitions.

    Rows matching each of the ``count_conditions`` are counted during materialization, and the counts are passed to
    ``handler`` under the same keywords. If a batch has multiple ranges, each count is capped at ``range_records``.
    """
    require_log_order(records)
    progress_marker = ProgressMarker(records.sparkSession, f"{checkpoint}/ranges")
    partition = (
        F.col("msg_partition") if "msg_partition" in records.columns else F.lit(0)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        metrics = {
            "count": F.count("*"),
            "lowest": F.min("seq"),
            "highest": F.max("seq"),
        }
        metrics |= {"partition": F.min(partition), "last_partition": F.max(partition)}
        df, stats = materialize_with(
            batch_df,
            **metrics,
            **{
                name: F.count_if(condition)
                for name, condition in count_conditions.items()
            },
        )
        counts = {name: stats.pop(name) for name in count_conditions}
        if not stats["count"]:
            return
        progress = progress_marker.read()
        if progress.get("batch") != label:
            _validate_seq_order(progress, stats)
            num_ranges = math.ceil(stats["count"] / range_records)
            boundaries = (
                compute_range_boundaries(df, "seq", num_ranges, stats["count"])
                if num_ranges > 1
                else []
            )
            progress_marker.save(
                progress := {**stats, "batch": label, "cuts": boundaries, "done": 0}
            )
        if progress["cuts"]:
            # Range-partition by seq so that each range only scans its own files.
            df = materialize(df.repartitionByRange("seq"))
            counts = {name: min(count, range_records) for name, count in counts.items()}
        for index, range_df in list(
            enumerate(split_at_boundaries(df, "seq", progress["cuts"]))
        )[progress["done"] :]:
            if index > progress["done"]:
                progress_marker.save({**progress, "done": index})
            handler(range_df, f"{label}-{index}" if index else label, **counts)

    return for_each_batch(records, process_batch, checkpoint)


def _validate_seq_order(before: dict, current: dict) -> None:
    if (
        len(
            {
                before.get("partition", current["partition"]),
                current["partition"],
                current["last_partition"],
            }
        )
        > 1
    ):
        raise ValueError(
            "The records come from several partitions, so they have no single order of arrival"
        )
    if before and current["lowest"] <= before["highest"]:
        raise ValueError(
            f"The stream goes backward: seq {current['lowest']} came after seq {before['highest']}"
        )
