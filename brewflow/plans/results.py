"""Plans that consume the result topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.functions.times import format_local_time
from brewflow.jobs.validation import tabulate_product_windows
from brewflow.operators.changelogs import PARTITION_KEYS
from brewflow.operators.lookups import LookupTable
from brewflow.operators.reports import summarize_daily_traffic, decode_window_keys
from brewflow.plans.workspace import Workspace
from brewflow.schemas import RESULT_RECORD
from brewflow.sources.dataset import read_table, stream_table
from brewflow.streaming import readers

_TABLE = "result_records"


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read eight result topics as one stream and return a report formatted by topic type."""
    workspace = Workspace(spark)
    readers.results_report_job(
        stream_table(spark, data_dir, _TABLE), workspace.output, workspace.checkpoint
    ).catch_up()
    return workspace.read_output()


def joined_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for the joined nutrition topic."""
    workspace = Workspace(spark)
    readers.joined_pairs_report_job(
        stream_table(spark, data_dir, _TABLE), workspace.output, workspace.checkpoint
    ).catch_up()
    return workspace.read_output()


def producer_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for the producer metrics topic."""
    workspace = Workspace(spark)
    readers.producer_metrics_report_job(
        stream_table(spark, data_dir, _TABLE), workspace.output, workspace.checkpoint
    ).catch_up()
    return workspace.read_output()


def results_reader_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reader on the lower offsets, restart it on all records, and summarize each run per partition."""
    workspace = Workspace(spark)
    records = read_table(spark, data_dir, _TABLE)
    for run_no, batch_df in enumerate(
        [_filter_to_middle_offset(records), records], start=1
    ):
        workspace.deliver(batch_df)
        readers.once_only_reader_job(
            workspace.inbox(RESULT_RECORD),
            workspace.output,
            workspace.checkpoint,
            run_no,
        ).catch_up()
    return (
        workspace.read_output()
        .groupBy("run_no", *PARTITION_KEYS)
        .agg(
            F.count("*").alias("record_count"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
    )


def latest_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value of each result key and return the resulting table."""
    workspace = Workspace(spark)
    readers.latest_results_job(
        stream_table(spark, data_dir, _TABLE), workspace.output, workspace.checkpoint
    ).catch_up()
    return readers.open_latest_results_table(spark, workspace.output).read()


def window_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest tumbling, hopping and session metrics into a typed table and return it."""
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, _TABLE)
    readers.current_windows_job(
        records, workspace.output, workspace.rejects, workspace.checkpoint
    ).catch_up()
    return readers.open_current_windows_table(spark, workspace.output).read()


def windowed_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product name and window start from each record key in the per-product window topics."""
    decoded_df = decode_window_keys(read_table(spark, data_dir, _TABLE))
    window_time = format_local_time(F.col("window_start"), "UTC").alias("window_time")
    return decoded_df.select(
        "topic", "msg_key", "product_name", "window_start", window_time, "msg_value"
    )


def windowed_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and window with its latest calorie total and count."""
    return tabulate_product_windows(
        read_table(spark, data_dir, _TABLE), Workspace(spark).rejects
    )


def topic_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of records, bytes, null keys, null values and duplicate deliveries per partition."""
    return summarize_daily_traffic(read_table(spark, data_dir, _TABLE))


def _filter_to_middle_offset(records: DataFrame) -> DataFrame:
    offset = F.col("msg_offset")
    offset_bounds_df = records.groupBy(*PARTITION_KEYS).agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    joined_df = LookupTable(offset_bounds_df, PARTITION_KEYS).join(records)
    return joined_df.filter(offset - F.col("first") <= F.col("last") - offset).select(
        *records.columns
    )
