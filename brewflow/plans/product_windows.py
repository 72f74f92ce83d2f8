"""Plans for per-product window and session aggregates that include all late records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators.decoding import decode_product_calories
from brewflow.operators.windows import rank_products_by_calories
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import read_table, stream_table
from brewflow.streaming.product_windows import (
    product_calories_job,
    product_counts_job,
    open_product_sessions_table,
    product_sessions_job,
)


def product_tumbling_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published calorie totals per product in 5-minute tumbling windows."""
    workspace = Workspace(spark)
    product_calories_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
    ).catch_up()
    return _parse_windowed_records(
        workspace.standing(topic_names.WINDOWED_CALORIES), "total_calories"
    )


def product_hopping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published record counts per product in 5-minute windows with a 1-minute hop."""
    workspace = Workspace(spark)
    product_counts_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
    ).catch_up()
    return _parse_windowed_records(
        workspace.standing(topic_names.WINDOWED_COUNT), "message_count"
    )


def product_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by total calories in each 5-minute window."""
    return rank_products_by_calories(
        decode_product_calories(read_table(spark, data_dir, "drink_records"))
    )


def product_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-product sessions table. An inactivity gap of more than 5 seconds ends a session."""
    workspace = Workspace(spark)
    product_sessions_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.output,
        workspace.checkpoint,
    ).catch_up()
    return open_product_sessions_table(spark, workspace.output).read()


def _parse_windowed_records(records: DataFrame, metric_name: str) -> DataFrame:
    """Split ``{product}@{start}`` keys on the last ``@``, since product names may also contain one."""
    window_key = F.col("msg_key")
    window_start = F.substring_index(window_key, "@", -1)
    return records.select(
        F.left(window_key, F.length(window_key) - F.length(window_start) - 1).alias(
            "msg_key"
        ),
        window_start.cast("long").alias("window_start"),
        window_key.alias("window_key"),
        F.col("msg_value").cast("long").alias(metric_name),
    )
