"""Plans for publishing the product table and CSV lines to topics, and for table-to-topic reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from brewflow import topic_names
from brewflow.jobs.publishing import publish_csv, publish_fanout, publish_table
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import read_fields, decode_valid_drinks
from brewflow.operators.metering import build_publication_snapshots
from brewflow.operators.products import reconcile
from brewflow.operators.publications import fill_drink_defaults, build_drink_items
from brewflow.operators.reports import decode_producer_snapshots
from brewflow.plans.workspace import Workspace
from brewflow.schemas import DRINK, NUTRITION, PRODUCT
from brewflow.sources.dataset import open_product_table, read_table, table_path

_RECORD_COLUMNS = ("topic", "msg_key", "msg_value")


def drink_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's id and six published fields, defaulting null integers to 0."""
    return fill_drink_defaults(open_product_table(spark, data_dir).read()).select(
        "id", *DRINK.names
    )


def table_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product table and return the Drink records appended to its topic."""
    workspace = Workspace(spark)
    publish_table(open_product_table(spark, data_dir), workspace.topics)
    return workspace.topics.read(topic_names.PRODUCTS).select(*_RECORD_COLUMNS)


def csv_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid CSV lines and return the unkeyed records with their decoded fields."""
    workspace = Workspace(spark)
    publish_csv(spark, table_path(data_dir, "product_csv_lines"), workspace.topics)
    return read_fields(workspace.topics.read(topic_names.CSV_PRODUCTS), PRODUCT).select(
        *_RECORD_COLUMNS, *PRODUCT.names
    )


def drink_nutrition_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Drink and a Nutrition record per product and return them with their decoded fields."""
    workspace = Workspace(spark)
    publish_fanout(open_product_table(spark, data_dir), workspace.topics)
    topic_schemas = {
        topic_names.DRINKS_INFO: DRINK,
        topic_names.NUTRITION_INFO: NUTRITION,
    }
    decoded = union_by_name(
        read_fields(workspace.topics.read(topic), schema)
        for topic, schema in topic_schemas.items()
    )
    return decoded.select(*_RECORD_COLUMNS, *PRODUCT.names)


def publish_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative message and byte counts for one publish of the table, every ten messages and at the end."""
    return build_publication_snapshots(
        build_drink_items(read_table(spark, data_dir, "coffee_products"))
    )


def live_publish_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table and report throughput from actual send times, every ten messages and when the run closes.

    Metrics for the first half of the table are published before the second half is sent.
    """
    workspace = Workspace(spark)
    publish_table(open_product_table(spark, data_dir), workspace.topics, instalments=2)
    snapshots = decode_producer_snapshots(
        workspace.topics.read(topic_names.PRODUCER_METRICS)
    )
    return snapshots.select(
        "reported_at", "total_messages", "total_bytes", "messages_per_second"
    )


def table_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-drink record counts between the product table and its topic."""
    drinks = decode_valid_drinks(
        read_table(spark, data_dir, "drink_records"), also=DRINK.names
    )
    return reconcile(read_table(spark, data_dir, "coffee_products"), drinks)
