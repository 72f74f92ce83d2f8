"""Streaming job that publishes product CSV files as they arrive."""

from pyspark.sql import DataFrame

from brewflow import topic_names
from brewflow.operators.publications import csv_lines_to_records
from brewflow.sources.csv_files import with_line_numbers
from brewflow.sources.topics import Topics
from brewflow.streaming.job import StreamingJob, for_each_batch


def csv_arrivals_job(
    lines: DataFrame,
    topics: Topics,
    checkpoint: str,
    topic: str = topic_names.CSV_PRODUCTS,
) -> StreamingJob:
    """Build a job that publishes the valid lines of each new file and reports invalid lines on the reject topic.

    ``lines`` comes from :func:`brewflow.sources.csv_files.watch_folder` or from a table of lines. After a restart,
    only unpublished files are read.
    """

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        topics.append(csv_lines_to_records(with_line_numbers(batch_df), topic), label)

    return for_each_batch(lines, publish_batch, checkpoint)
