"""Plans that compute running totals over the drink topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.operators.columns import explode_mappings, union_by_name
from brewflow.operators.decoding import read_fields, decode_valid_drinks
from brewflow.operators.ordered import split_in_half
from brewflow.operators.profiles import summarize_by_milk_type
from brewflow.operators.totals import build_totals_changelog
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import read_table, stream_table
from brewflow.streaming.totals import (
    DEDUPLICATED_TOTAL,
    deduplicated_totals_job,
    totals_job,
)


def high_calorie_by_milk_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of drinks above 200 calories within each milk type."""
    return summarize_by_milk_type(
        decode_valid_drinks(read_table(spark, data_dir, "drink_records"))
    )


def high_calorie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published count of drinks above 200 calories."""
    return _get_last_published_total(spark, data_dir, topic_names.HIGH_CALORIE_COUNT)


def no_milk_calories_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published calorie sum of all drinks without milk."""
    return _get_last_published_total(spark, data_dir, topic_names.NO_MILK_CALORIES_SUM)


def aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of both totals, with one update per contributing record."""
    return build_totals_changelog(
        decode_valid_drinks(read_table(spark, data_dir, "drink_records"))
    )


def resend_free_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both totals before and after deduplication, showing how much resent messages inflate them."""
    workspace = Workspace(spark)
    deduplicated_totals_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
    ).catch_up()
    totals_df = read_fields(
        workspace.standing(topic_names.DEDUPLICATED_TOTALS), DEDUPLICATED_TOTAL
    )
    return _fill_missing_totals(
        totals_df.withColumn("topic", F.col("msg_key")), *DEDUPLICATED_TOTAL.names
    )


def drink_totals_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals after each of three runs: the first half of the topic, the second half, and no new input."""
    workspace = Workspace(spark)
    snapshots = []
    for run_no, batch_df in enumerate(
        [*split_in_half(read_table(spark, data_dir, "drink_records"), "seq"), None],
        start=1,
    ):
        if batch_df is not None:
            workspace.deliver(batch_df)
        totals_job(workspace.inbox(), workspace.topics, workspace.checkpoint).catch_up()
        totals_df = workspace.standing(*topic_names.TOTALS_TOPICS).withColumn(
            "amount", F.col("msg_value").cast("long")
        )
        snapshots.append(
            _fill_missing_totals(totals_df, "amount").select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
    return union_by_name(snapshots)


def _get_last_published_total(
    spark: SparkSession, data_dir: str, topic: str
) -> DataFrame:
    workspace = Workspace(spark)
    totals_job(
        stream_table(spark, data_dir, "drink_records"),
        workspace.topics,
        workspace.checkpoint,
        [topic],
    ).catch_up()
    return workspace.standing(topic).select("msg_key", "msg_value")


def _fill_missing_totals(totals_df: DataFrame, *amount_cols: str) -> DataFrame:
    """Return one row per totals topic, defaulting to zero if its total has never been published."""

    def build_total_columns(topic: str) -> dict[str, Column]:
        values = {
            name: F.zeroifnull(F.max(F.when(F.col("topic") == topic, F.col(name))))
            for name in amount_cols
        }
        return {"topic": F.lit(topic), **values}

    return totals_df.select(
        explode_mappings(*map(build_total_columns, topic_names.TOTALS_TOPICS))
    )
