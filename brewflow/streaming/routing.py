"""Streaming jobs that route, copy or enrich individual records and keep no state other than source offsets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from brewflow.functions.drinks import CALORIE_THRESHOLD
from brewflow.functions.times import utc_date
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import decode_valid_drinks
from brewflow.operators.products import build_nutrient_lookup, with_nutrients
from brewflow.operators.routing import (
    branch_by_milk,
    route_high_calorie,
    split_calorie_bands,
)
from brewflow.schemas import RECORD, SERVING, TEXT, concat_schemas, struct_of
from brewflow.session import SKEW_FACTOR, session_settings, get_shuffle_partitions
from brewflow.sources.topics import Topics
from brewflow.storage import CommitFolder
from brewflow.streaming.job import (
    StreamingJob,
    for_each_batch,
    write_to_parquet,
    write_to_topics,
)

ARCHIVE_RECORD = concat_schemas(RECORD, struct_of(topic=TEXT, event_date=DateType()))

# Spark detects skewed partitions by compressed size, and rows for a single serving compress far better than mixed rows.
# Unless the session sets its own factor, the lookup therefore splits partitions at 2x the median size instead of 5x.
_LOOKUP_SKEW_FACTOR = "2"


def high_calorie_routing_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    threshold: int = CALORIE_THRESHOLD,
    strict: bool = False,
) -> StreamingJob:
    """Route high-calorie drinks to the topic for their milk type, and invalid records to the reject topic."""
    return write_to_topics(
        route_high_calorie(records, threshold, strict), topics, checkpoint
    )


def milk_branch_job(
    records: DataFrame, topics: Topics, checkpoint: str
) -> StreamingJob:
    """Route every drink to the topic for its milk type, keyed by that type."""
    return write_to_topics(branch_by_milk(records), topics, checkpoint)


def calorie_band_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    threshold: int = CALORIE_THRESHOLD,
) -> StreamingJob:
    """Route nutrition records to the high- or low-calorie topic."""
    return write_to_topics(split_calorie_bands(records, threshold), topics, checkpoint)


def nutrient_lookup_job(
    records: DataFrame, products: DataFrame, output_path: str, checkpoint: str
) -> StreamingJob:
    """Enrich drinks with nutrients from the product table as of job start, and append them to ``output_path``."""
    nutrients = build_nutrient_lookup(products)
    sink = CommitFolder(records.sparkSession, output_path)

    def enrich_batch(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        with session_settings(
            spark, {SKEW_FACTOR: spark.conf.get(SKEW_FACTOR, _LOOKUP_SKEW_FACTOR)}
        ):
            sink.write(with_nutrients(batch, nutrients), label)

    drinks = decode_valid_drinks(records, also=SERVING.names)
    return for_each_batch(
        drinks.select("seq", "calories", *SERVING.names), enrich_batch, checkpoint
    )


def archive_job(
    streams: Mapping[str, DataFrame], archive_path: str, checkpoint: str
) -> StreamingJob:
    """Archive the given topics as Parquet, partitioned by topic and UTC event date."""
    archive_records = union_by_name(
        records.select(
            *RECORD.names,
            F.lit(topic).alias("topic"),
            utc_date(F.col("ts")).alias("event_date")
        )
        for topic, records in streams.items()
    )
    # Limit each day to a few writer tasks instead of all of them. The number scales with the cluster size.
    salt = F.pmod(
        F.xxhash64("seq"),
        F.lit(max(get_shuffle_partitions(archive_records.sparkSession) // 8, 1)),
    )
    repartitioned = archive_records.repartition("topic", "event_date", salt)
    return write_to_parquet(
        repartitioned, archive_path, checkpoint, partition_by=["topic", "event_date"]
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_RECORD).parquet(archive_path)


def replay_archive(spark: SparkSession, archive_path: str, topic: str) -> DataFrame:
    """Read an archived topic as a stream that can be used as input to any job."""
    archive_records = spark.readStream.schema(ARCHIVE_RECORD).parquet(archive_path)
    return archive_records.filter(F.col("topic") == topic).select(*RECORD.names)
