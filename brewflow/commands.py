"""CLI commands for the jobs. Parameters become options, and the CLI runs or displays the return value."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brewflow import plans, topic_names
from brewflow.functions.drinks import CALORIE_THRESHOLD
from brewflow.jobs import chains, loading, publishing, repairs, replays
from brewflow.operators.metric_records import PRODUCER_LABEL
from brewflow.operators.pairs import FIVE_MINUTE_PAIRS, PairRule
from brewflow.schemas import PRODUCER_LOG_ENTRY
from brewflow.sources.csv_files import watch_folder
from brewflow.sources.tables import Table
from brewflow.sources.topics import Topics
from brewflow.streaming import readers
from brewflow.streaming.analytics import drink_analytics_job, reset_aggregates
from brewflow.streaming.csv_arrivals import csv_arrivals_job
from brewflow.streaming.job import StreamingJob
from brewflow.streaming.log_order import MAX_RECORDS_PER_RANGE
from brewflow.streaming.metering import run_metering_and_finalize, metering_job
from brewflow.streaming.nutrition_join import JOIN_STATE_RETENTION, nutrition_join_job
from brewflow.streaming.product_windows import (
    product_calories_job,
    product_counts_job,
    product_sessions_job,
)
from brewflow.streaming.routing import (
    archive_job,
    high_calorie_routing_job,
    nutrient_lookup_job,
)

COMMANDS: dict[str, Callable[..., StreamingJob | DataFrame | None]] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def load_csv(
    spark: SparkSession, csv: str, table: Table, rejects: str, strict: bool = False
) -> None:
    """Overwrite the product table from CSV files, rejecting any file with an invalid line."""
    loading.load_csv(spark, csv, table, rejects, strict)


@command
def preview_load(spark: SparkSession, csv: str, table: Table) -> DataFrame:
    """Show the servings that load-csv would add, remove or change."""
    return loading.preview_load(spark, csv, table)


@command
def reload_table(table: Table, source: Table) -> None:
    """Truncate the table, keeping its definition, and reload it from the source with ids starting at 1."""
    loading.reload_table(source, table)


@command
def clear_table(table: Table) -> None:
    """Truncate the table, keeping its definition."""
    loading.clear_table(table)


@command
def publish_table(
    table: Table,
    topics: Topics,
    topic: str = topic_names.PRODUCTS,
    instalments: int = 1,
) -> None:
    """Publish every product as a Drink record, with producer metrics."""
    publishing.publish_table(table, topics, topic, instalments)


@command
def publish_fanout(table: Table, topics: Topics, instalments: int = 1) -> None:
    """Publish every product as a Drink and as a Nutrition record, with producer metrics."""
    publishing.publish_fanout(table, topics, instalments=instalments)


@command
def publish_csv(
    spark: SparkSession, csv: str, topics: Topics, topic: str = topic_names.CSV_PRODUCTS
) -> None:
    """Publish each valid line of the CSV files as an unkeyed record."""
    publishing.publish_csv(spark, csv, topics, topic)


@command
def watch_csv(
    spark: SparkSession,
    csv: str,
    topics: Topics,
    checkpoint: str,
    topic: str = topic_names.CSV_PRODUCTS,
) -> StreamingJob:
    """Publish CSV files as they arrive in a directory."""
    return csv_arrivals_job(watch_folder(spark, csv), topics, checkpoint, topic)


@command
def route(
    topics: Topics,
    checkpoint: str,
    topic: str = topic_names.PRODUCTS,
    threshold: int = CALORIE_THRESHOLD,
) -> StreamingJob:
    """Route high-calorie drinks by milk type, without computing totals or window metrics."""
    return high_calorie_routing_job(topics.stream(topic), topics, checkpoint, threshold)


@command
def analytics(
    spark: SparkSession,
    topics: Topics,
    checkpoint: str,
    topic: str = topic_names.PRODUCTS,
    threshold: int = CALORIE_THRESHOLD,
    producer: str = PRODUCER_LABEL,
    strict: bool = False,
    reset: bool = False,
    range_records: int = MAX_RECORDS_PER_RANGE,
    update_every: timedelta | None = None,
) -> StreamingJob:
    """Run the drink analytics job, which writes three routed topics, two totals and three window topics."""
    if reset:
        reset_aggregates(spark, topics, checkpoint)
    drinks = topics.stream(topic)
    return drink_analytics_job(
        drinks,
        topics,
        checkpoint,
        threshold,
        producer,
        strict,
        range_records,
        update_every,
    )


@command
def replay_rejects(
    topics: Topics,
    topic: str = topic_names.ROUTING_REJECTS,
    threshold: int = CALORIE_THRESHOLD,
) -> None:
    """Repair, route and count drinks rejected for an unescaped name. Stop the analytics job first."""
    replays.replay_rejects(topics.read(topic), topics, threshold)


@command
def product_windows(
    topics: Topics,
    checkpoint: str,
    topic: str = topic_names.PRODUCTS,
    retention: timedelta | None = None,
) -> StreamingJob:
    """Publish calories and drink counts per product in 5-minute windows."""
    drinks = topics.stream(topic)
    calories_job = product_calories_job(
        drinks, topics, f"{checkpoint}/calories", retention=retention
    )
    return calories_job + product_counts_job(
        drinks, topics, f"{checkpoint}/counts", retention=retention
    )


@command
def product_sessions(
    topics: Topics, output: str, checkpoint: str, topic: str = topic_names.PRODUCTS
) -> StreamingJob:
    """Maintain a table of session windows per product."""
    return product_sessions_job(topics.stream(topic), output, checkpoint)


@command
def add_nutrients(
    topics: Topics,
    table: Table,
    output: str,
    checkpoint: str,
    topic: str = topic_names.PRODUCTS,
) -> StreamingJob:
    """Enrich the drink stream with nutrients from the product table and write it to a table."""
    return nutrient_lookup_job(topics.stream(topic), table.read(), output, checkpoint)


@command
def join(
    topics: Topics,
    checkpoint: str,
    topic: str = topic_names.NUTRITION_INFO,
    threshold: int = CALORIE_THRESHOLD,
    reach: timedelta = FIVE_MINUTE_PAIRS.reach,
    retention: timedelta = JOIN_STATE_RETENTION,
) -> StreamingJob:
    """Split nutrition records into calorie bands, and join each product's high and low readings."""
    rule = PairRule(reach, threshold)
    return nutrition_join_job(topics.stream(topic), topics, checkpoint, rule, retention)


@command
def meter(
    spark: SparkSession, messages: str, runs: Table, topics: Topics, checkpoint: str
) -> StreamingJob:
    """Publish periodic metric snapshots for each producer run, and a final one when its close marker arrives."""
    return metering_job(
        spark.readStream.schema(PRODUCER_LOG_ENTRY).parquet(messages),
        runs,
        topics,
        checkpoint,
    )


@command
def close_runs(
    spark: SparkSession, messages: str, runs: Table, topics: Topics, checkpoint: str
) -> None:
    """Compute metrics for an entire log that lacks close markers, then finalize runs closed in the runs table."""
    run_metering_and_finalize(
        spark.readStream.schema(PRODUCER_LOG_ENTRY).parquet(messages),
        runs,
        topics,
        checkpoint,
    )


@command
def report_results(
    topics: Topics, output: str, checkpoint: str, zone: str = "UTC"
) -> StreamingJob:
    """Write a report on the routed drinks, totals, product windows and producer metrics."""
    return readers.results_report_job(
        topics.stream(*topic_names.REPORT_TOPICS), output, checkpoint, zone=zone
    )


@command
def report_pairs(
    topics: Topics,
    output: str,
    checkpoint: str,
    topic: str = topic_names.JOINED_NUTRITION,
) -> StreamingJob:
    """Write a report on the joined pairs."""
    return readers.joined_pairs_report_job(
        topics.stream(topic), output, checkpoint, topic
    )


@command
def report_metrics(
    topics: Topics,
    output: str,
    checkpoint: str,
    topic: str = topic_names.PRODUCER_METRICS,
) -> StreamingJob:
    """Write a report on the producer metrics."""
    return readers.producer_metrics_report_job(
        topics.stream(topic), output, checkpoint, topic
    )


@command
def latest_results(topics: Topics, output: str, checkpoint: str) -> StreamingJob:
    """Maintain a table of the latest value for each result key."""
    names = (
        *topic_names.REPORT_TOPICS,
        *topic_names.WINDOW_METRICS_TOPICS,
        topic_names.JOINED_NUTRITION,
    )
    return readers.latest_results_job(topics.stream(*names), output, checkpoint)


@command
def current_windows(
    topics: Topics, output: str, rejects: str, checkpoint: str
) -> StreamingJob:
    """Maintain a typed table of the current window and session metrics."""
    return readers.current_windows_job(
        topics.stream(*topic_names.WINDOW_METRICS_TOPICS), output, rejects, checkpoint
    )


@command
def archive(topics: Topics, output: str, checkpoint: str) -> StreamingJob:
    """Archive both input topics, partitioned by topic and day."""
    names = (topic_names.PRODUCTS, topic_names.NUTRITION_INFO)
    return archive_job(
        {name: topics.stream(name) for name in names}, output, checkpoint
    )


@command
def backfill(
    topics: Topics, topic: str = topic_names.PRODUCTS, producer: str = PRODUCER_LABEL
) -> None:
    """Rebuild the three window topics from stored drinks, including late records. Stop the analytics job first."""
    history = topics.read(topic)
    repairs.backfill_windows(history, topics, producer=producer)
    repairs.backfill_sessions(history, topics, producer=producer)


@command
def csv_to_results(
    spark: SparkSession,
    csv: str,
    table: Table,
    topics: Topics,
    rejects: str,
    checkpoint: str,
) -> DataFrame:
    """Load the CSV files, publish the table, run the analytics job and summarize the result topics."""
    return chains.csv_to_results(spark, csv, table, topics, rejects, checkpoint)


@command
def publish_to_windows(table: Table, topics: Topics, checkpoint: str) -> DataFrame:
    """Publish the table to new topics, monitor them, and show each record with its rate, window and session."""
    return chains.publish_to_windows(table, topics, checkpoint)


@command
def fanout_to_pairs(table: Table, topics: Topics, checkpoint: str) -> DataFrame:
    """Replay the products at ten per second, run the join and show the pairs."""
    return chains.fanout_to_pairs(table, topics, checkpoint)


@command
def plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined plan on a data directory."""
    return available_plans()[name](spark, data_dir)


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in :mod:`brewflow.plans` with the signature ``(spark, data_dir)``, keyed by name."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_plan = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_plan and function.__module__ == module.name:
                plans_by_name[name] = function
    return plans_by_name
