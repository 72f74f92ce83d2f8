"""Plans for full applications and end-to-end pipelines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import schemas, topic_names
from brewflow.jobs import chains
from brewflow.jobs.replays import replay_rejects
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import read_fields
from brewflow.operators.ordered import split_in_half
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import (
    open_product_table,
    read_table,
    stream_table,
    table_path,
)
from brewflow.sources.tables import FolderTable
from brewflow.streaming.analytics import (
    aggregates_job,
    drink_analytics_job,
    reset_aggregates,
)
from brewflow.streaming.job import PUBLISH_INTERVAL
from brewflow.streaming.routing import high_calorie_routing_job
from brewflow.streaming.totals import totals_job


def drink_analytics_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run drink analytics and return the record count or total per key for all eight output topics."""
    workspace = Workspace(spark)
    drink_analytics_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
    ).catch_up()
    return _snapshot_analytics_outputs(workspace)


def analytics_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the analytics outputs after half of the input, after a reset, and after the full input.

    The reset retains only the routed drinks. The last stage recomputes the aggregates without routing duplicates.
    """
    workspace = Workspace(spark)

    def process_batch(batch_df: DataFrame) -> DataFrame:
        workspace.deliver(batch_df)
        drink_analytics_job(
            workspace.inbox(), workspace.topics, workspace.checkpoint
        ).catch_up()
        return _snapshot_analytics_outputs(workspace)

    first_half, second_half = split_in_half(
        read_table(spark, data_dir, "drink_records"), "seq"
    )
    before_reset = process_batch(first_half)
    reset_aggregates(spark, workspace.topics, workspace.checkpoint)
    snapshots = [
        before_reset,
        _snapshot_analytics_outputs(workspace),
        process_batch(second_half),
    ]
    return union_by_name(
        df.select(F.lit(stage_no).alias("stage_no"), "*")
        for stage_no, df in enumerate(snapshots, start=1)
    )


def live_changelog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming changelog of totals, windows and sessions. Null values are tombstones.

    Each key emits one update per 30-second stream-time interval in which it changed, with its end-of-interval value.
    """
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, "drink_records")
    aggregates_job(
        records, workspace.topics, workspace.checkpoint, update_every=PUBLISH_INTERVAL
    ).catch_up()
    published = workspace.topics.read(
        *topic_names.AGGREGATE_TOPICS,
        extra=schemas.struct_of(interval_start=schemas.LONG),
    )
    return published.select("interval_start", "topic", "msg_key", "msg_value")


def reject_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected drinks with escaped product names and return their repair status, fields and destination topic."""
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, "drink_records")
    routing_job = high_calorie_routing_job(
        records, workspace.topics, f"{workspace.checkpoint}/routing"
    )
    (
        routing_job
        + totals_job(
            records,
            workspace.topics,
            f"{workspace.checkpoint}/totals",
            reject_topic=None,
        )
    ).catch_up()
    is_replayed = F.col("msg_offset") >= workspace.topics.next_offset()
    replay_rejects(workspace.topics.read(topic_names.ROUTING_REJECTS), workspace.topics)

    is_repaired = F.col("topic") == topic_names.REPAIRED_DRINKS
    fields = ["product_name", "milk", "calories"]
    repair_results = workspace.topics.read(
        topic_names.REPAIRED_DRINKS, topic_names.UNREPAIRED_DRINKS
    )
    decoded = read_fields(
        repair_results.withColumn("msg_value", F.when(is_repaired, F.col("msg_value"))),
        schemas.DRINK,
        fields,
    )
    routed = (
        workspace.topics.read(*topic_names.ROUTED_DRINKS)
        .filter(is_replayed)
        .select("seq", "topic")
    )
    return decoded.select(
        "seq", "msg_key", is_repaired.alias("is_repaired"), *fields
    ).join(routed, "seq", "left")


def publish_to_windows_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published product's actual send time, sequence number, running throughput, window and session."""
    workspace = Workspace(spark)
    return chains.publish_to_windows(
        open_product_table(spark, data_dir), workspace.topics, workspace.checkpoint
    )


def csv_to_results_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, publish and analyse the CSV files, then return a summary of the result topics."""
    workspace = Workspace(spark)
    csv_path = table_path(data_dir, "product_csv_lines")
    table = FolderTable(spark, workspace.output)
    return chains.csv_to_results(
        spark,
        csv_path,
        table,
        workspace.topics,
        workspace.rejects,
        workspace.checkpoint,
    )


def csv_stream_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route high-calorie drinks from the CSV stream by milk type, without an intermediate table."""
    workspace = Workspace(spark)
    chains.route_new_csv_files(
        stream_table(spark, data_dir, "product_csv_lines"),
        workspace.topics,
        workspace.checkpoint,
    )
    return chains.read_routed_products(workspace.topics)


def fanout_to_join_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ten products per second, join their readings and return the pairs from the joined topic."""
    workspace = Workspace(spark)
    pairs = chains.fanout_to_pairs(
        open_product_table(spark, data_dir), workspace.topics, workspace.checkpoint
    )
    return pairs.select("msg_key", "high_calorie_value", "low_calorie_value", "ts")


def _snapshot_analytics_outputs(workspace: Workspace) -> DataFrame:
    """Return a point-in-time snapshot of the eight output topics, unaffected by later appends."""
    metrics_schemas = (
        schemas.TUMBLING_METRICS,
        schemas.HOPPING_METRICS,
        schemas.SESSION_METRICS,
    )
    routed_counts = (
        workspace.topics.read(*topic_names.ROUTED_DRINKS)
        .groupBy("topic", "msg_key")
        .agg(F.count("*").alias("amount"))
    )

    def value_for_topics(*topics: str) -> Column:
        return F.when(F.col("topic").isin(*topics), F.col("msg_value"))

    aggregates = workspace.standing(*topic_names.AGGREGATE_TOPICS).withColumn(
        "amount", value_for_topics(*topic_names.TOTALS_TOPICS).cast("long")
    )
    for topic, schema in zip(topic_names.WINDOW_METRICS_TOPICS, metrics_schemas):
        decoded = read_fields(
            aggregates.withColumn("metrics", value_for_topics(topic)),
            schema,
            ["message_count"],
            "metrics",
        )
        aggregates = decoded.withColumn(
            "amount", F.coalesce("amount", "message_count")
        ).select(*aggregates.columns)
    return union_by_name(
        df.select("topic", "msg_key", "amount") for df in (routed_counts, aggregates)
    )
