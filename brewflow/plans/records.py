"""Record-level plans that decode, route, enrich and archive the input topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.drinks import MILK_TYPES
from brewflow.jobs.validation import validate_drinks
from brewflow.operators.decoding import decode_valid_nutrition
from brewflow.operators.routing import filter_high_calorie_drinks
from brewflow.plans.workspace import Workspace
from brewflow.schemas import NUTRITION
from brewflow.sources.dataset import INPUT_TOPICS, read_table, stream_table
from brewflow.streaming import routing

_ROUTED_COLUMNS = ("seq", "topic", "msg_key", "msg_value", "ts")


def drink_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable fields and validation status of every drink record."""
    return validate_drinks(
        read_table(spark, data_dir, "drink_records"), Workspace(spark).rejects
    )


def nutrition_decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode nutrition records into typed rows, dropping those without a parseable calorie value."""
    nutrition_df = decode_valid_nutrition(
        read_table(spark, data_dir, "nutrition_records"), also=NUTRITION.names
    )
    return nutrition_df.select("seq", "msg_key", "ts", *NUTRITION.names)


def high_calorie_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored drinks above 200 calories as typed rows."""
    return filter_high_calorie_drinks(read_table(spark, data_dir, "drink_records"))


def high_calorie_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route drinks above 200 calories to three topics by milk type and return the routed records."""
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, "drink_records")
    routing.high_calorie_routing_job(
        records, workspace.topics, workspace.checkpoint
    ).catch_up()
    return workspace.topics.read(*topic_names.ROUTED_DRINKS).select(*_ROUTED_COLUMNS)


def milk_branch_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all drinks into the three milk topics and return the records, rekeyed by milk type."""
    workspace = Workspace(spark)
    routing.milk_branch_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
    ).catch_up()
    return workspace.topics.read(*MILK_TYPES).select(
        "seq", F.col("msg_key").alias("milk_type"), "msg_value", "ts"
    )


def calorie_band_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split nutrition records into high-calorie (200 or more) and low-calorie topics and return both."""
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, "nutrition_records")
    routing.calorie_band_job(records, workspace.topics, workspace.checkpoint).catch_up()
    return workspace.topics.read(*topic_names.CALORIE_BAND_TOPICS).select(
        *_ROUTED_COLUMNS
    )


def drink_nutrient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed drinks with the nine nutrient columns of the matching serving in the product table."""
    workspace = Workspace(spark)
    records = stream_table(spark, data_dir, "drink_records")
    products = read_table(spark, data_dir, "coffee_products")
    routing.nutrient_lookup_job(
        records, products, workspace.output, workspace.checkpoint
    ).catch_up()
    return workspace.read_output()


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both input topics, partitioned by topic and day, and return the archived records."""
    workspace = Workspace(spark)
    streams = {
        topic: stream_table(spark, data_dir, table)
        for topic, table in INPUT_TOPICS.items()
    }
    routing.archive_job(streams, workspace.output, workspace.checkpoint).catch_up()
    return routing.read_archive(spark, workspace.output).select(
        "topic", "seq", "event_date", "msg_key", "msg_value", "ts"
    )
