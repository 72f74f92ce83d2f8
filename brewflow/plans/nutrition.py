"""Plans for joining high- and low-calorie readings of the same product within a five-minute interval."""

from pyspark.sql import DataFrame, SparkSession

from brewflow import topic_names
from brewflow.operators.ordered import split_in_half
from brewflow.operators.pairs import (
    PAIR_ORIGIN_SCHEMA,
    decode_keyed_readings,
    build_pair_records,
    build_pair_table,
    find_batch_pairs,
)
from brewflow.operators.partners import (
    group_into_episodes,
    summarize_pairs,
    find_unpaired_records,
)
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import read_table, stream_table
from brewflow.streaming.nutrition_join import nutrition_join_job, pairs_job

_TABLE = "nutrition_records"


def nutrition_join_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full join application over the nutrition stream and return the joined topic."""
    workspace = Workspace(spark)
    nutrition_join_job(
        stream_table(spark, data_dir, _TABLE), workspace.topics, workspace.checkpoint
    ).catch_up()
    return workspace.topics.read(topic_names.JOINED_NUTRITION).select(
        "msg_key", "msg_value", "ts"
    )


def nutrition_join_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the join halfway through the topic and return each pair with the run that published it."""
    workspace = Workspace(spark)
    published = workspace.replay(
        split_in_half(read_table(spark, data_dir, _TABLE), "seq"),
        lambda records: pairs_job(
            records, workspace.topics, workspace.checkpoint, wait=None
        ),
        topic_names.JOINED_NUTRITION,
        extra=PAIR_ORIGIN_SCHEMA,
    )
    return published.select("high_seq", "low_seq", "msg_key", "run_no")


def nutrition_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch interval join over historical readings and return the pairs as typed rows."""
    return build_pair_table(
        find_batch_pairs(decode_keyed_readings(read_table(spark, data_dir, _TABLE)))
    )


def joined_pair_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the joined topic's records from historical data, with the sequence numbers of their source readings."""
    return build_pair_records(
        find_batch_pairs(
            decode_keyed_readings(read_table(spark, data_dir, _TABLE), named=True)
        )
    )


def join_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high and low reading counts, pair count and mean calorie difference per product."""
    return summarize_pairs(decode_keyed_readings(read_table(spark, data_dir, _TABLE)))


def nutrition_unpaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched records with the reason each was excluded from the joined topic."""
    return find_unpaired_records(read_table(spark, data_dir, _TABLE))


def joined_pair_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively overlapping pairs into episodes."""
    return group_into_episodes(
        decode_keyed_readings(read_table(spark, data_dir, _TABLE))
    )
