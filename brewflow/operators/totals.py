"""Compute two running totals: the count of high-calorie drinks and the calorie sum of drinks without milk."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.drinks import (
    CALORIE_THRESHOLD,
    NO_MILK,
    is_high_calorie,
    milk_type,
)
from brewflow.operators.columns import explode_mappings, union_by_name
from brewflow.operators.decoding import OK
from brewflow.operators.ordered import Ordering, running_sum
from brewflow.schemas import RECORD
from brewflow.storage import materialize

TOTAL_KEY = "total"

# Number of salt buckets used to spread a message's duplicates across tasks before the final deduplication.
DEDUP_SALT_BUCKETS = 1024


def explode_contributions(
    drinks: DataFrame, threshold: int = CALORIE_THRESHOLD, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per drink and total it contributes to, with the total's ``topic`` and the ``amount`` added."""
    return _unpivot_by_topic(
        drinks.select("seq", "ts", "milk_type", "calories", *also),
        _contribution_columns(threshold),
    )


def totals(
    drinks: DataFrame,
    topics: Sequence[str] = topic_names.TOTALS_TOPICS,
    threshold: int = CALORIE_THRESHOLD,
) -> DataFrame:
    """Compute the ``amount`` and latest contribution timestamp of each total that has at least one contribution."""
    contributions = explode_contributions(drinks, threshold).filter(
        F.col("topic").isin(*topics)
    )
    return contributions.groupBy("topic").agg(
        F.sum("amount").alias("amount"), F.max("ts").alias("ts")
    )


def compute_totals_and_rejects(
    decoded: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`totals` of the valid records along with the rejected records, scanning the input once."""
    is_valid = F.col("status") == OK
    amounts = _contribution_columns(threshold)
    reject = F.when(
        ~is_valid, F.struct(*RECORD.names, F.col("status").alias("reason"))
    ).alias("reject")
    total_structs = [
        F.struct(
            F.lit(topic), F.sum(amount), F.max(F.when(amount.isNotNull(), F.col("ts")))
        )
        for topic, amount in amounts.items()
    ]
    totals_array = (
        F.array(*total_structs)
        .cast("array<struct<topic: string, amount: long, ts: timestamp>>")
        .alias("totals")
    )
    aggregated = materialize(
        decoded.withColumn("milk_type", milk_type(F.col("milk")))
        .groupBy(reject)
        .agg(totals_array)
    )
    batch_totals = (
        aggregated.filter("reject IS NULL")
        .select(F.inline("totals"))
        .filter("amount IS NOT NULL")
    )
    return batch_totals, aggregated.filter("reject IS NOT NULL").select("reject.*")


def update_running_totals(
    batch_totals: DataFrame, state: DataFrame | None = None
) -> DataFrame:
    """Add a batch's :func:`totals` to ``state``, this function's previous result. ``is_changed`` flags updated rows."""
    batch_totals = batch_totals.withColumn("is_changed", F.lit(True))
    if state is None:
        return batch_totals
    combined = batch_totals.unionByName(state.withColumn("is_changed", F.lit(False)))
    return combined.groupBy("topic").agg(
        F.sum("amount").alias("amount"),
        F.max("ts").alias("ts"),
        F.bool_or("is_changed").alias("is_changed"),
    )


def to_total_records(
    amounts: DataFrame, base_totals: Mapping[str, int] | None = None
) -> DataFrame:
    """Convert totals to keyed records whose value is ``amount`` plus the topic's base total, as a decimal string."""
    base_exprs = [
        F.when(F.col("topic") == topic, base).otherwise(0)
        for topic, base in (base_totals or {}).items()
    ]
    record_cols = {
        "msg_key": F.lit(TOTAL_KEY),
        "msg_value": sum(base_exprs, F.col("amount")).cast("string"),
    }
    return amounts.withColumns(record_cols).drop("amount")


def build_totals_changelog(
    drinks: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Build the changelog of the running totals, with one record per contribution in ``seq`` order."""
    contributions = materialize(
        explode_contributions(drinks, threshold).select("topic", "seq", "amount")
    )
    running_totals = Ordering.of(contributions, "seq").scan(
        contributions, ["topic"], few_groups=True, amount=running_sum(F.col("amount"))
    )
    return to_total_records(running_totals)


def compute_deduplicated_totals(
    drinks: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Compute each total before (``delivered_amount``) and after (``distinct_amount``) deduplication.

    Duplicates share a key, payload and timestamp. State stores a digest rather than the full message. Streaming
    queries cannot drop duplicates before the shuffle, so a salted deduplication runs first to avoid skew: however
    often a message is resent, no task receives more than a fraction of its duplicates.
    """
    amounts = _contribution_columns(threshold)
    messages = drinks.select(
        "ts",
        F.unhex(F.sha2(F.to_json(F.struct("msg_key", "msg_value")), 256)).alias(
            "digest"
        ),
        F.pmod(F.xxhash64("seq"), F.lit(DEDUP_SALT_BUCKETS)).alias("salt"),
        *[amount.alias(topic) for topic, amount in amounts.items()],
    ).filter(F.coalesce(*amounts).isNotNull())
    deduplicated = messages.dropDuplicates(["digest", "ts", "salt"]).dropDuplicates(
        ["digest", "ts"]
    )

    amount_cols = {topic: F.col(topic) for topic in amounts}
    combined = union_by_name(
        _unpivot_by_topic(df, amount_cols).select(
            "topic", F.unix_millis("ts").alias("ts_ms"), F.col("amount").alias(name)
        )
        for name, df in (
            ("delivered_amount", messages),
            ("distinct_amount", deduplicated),
        )
    )
    return combined.groupBy("topic").agg(
        F.sum("delivered_amount").alias("delivered_amount"),
        F.sum("distinct_amount").alias("distinct_amount"),
        F.timestamp_millis(F.max("ts_ms")).alias("ts"),
    )


def _contribution_columns(threshold: int) -> dict[str, Column]:
    """Map each total's topic to an expression for a drink's contribution, null if it does not contribute."""
    calories = F.col("calories")
    return {
        topic_names.HIGH_CALORIE_COUNT: F.when(is_high_calorie(calories, threshold), 1),
        topic_names.NO_MILK_CALORIES_SUM: F.when(
            F.col("milk_type") == NO_MILK, calories
        ),
    }


def _unpivot_by_topic(df: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    mappings = [
        {"topic": F.lit(topic), "amount": amount} for topic, amount in amounts.items()
    ]
    return df.select("*", explode_mappings(*mappings)).filter(
        F.col("amount").isNotNull()
    )
