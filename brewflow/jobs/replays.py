"""Repair and replay drink records rejected for an unescaped product name in the JSON payload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.drinks import CALORIE_THRESHOLD
from brewflow.operators.changelogs import get_active_records
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import OK, decode_drinks, decode_valid_drinks
from brewflow.operators.routing import route_high_calorie
from brewflow.operators.totals import to_total_records, totals
from brewflow.schemas import RECORD
from brewflow.sources.topics import Topics
from brewflow.storage import materialize

# Match the name greedily, from the payload prefix to the last apparent start of the size field.
_UNESCAPED_NAME_PATTERN = r'(?s)\A\{"product_name":"(.*)(","size":".*)\z'


def replay_rejects(
    rejects: DataFrame, topics: Topics, threshold: int = CALORIE_THRESHOLD
) -> None:
    """Route the repairable rejects and add them to both totals. Stop the analytics job first.

    Each reject is written with its ``seq``, either to the repaired topic with its new payload or to the unrepaired
    topic with its raw payload. Later calls skip rejects already processed. All output is written in one append, which
    is atomic for file-based topics. The cumulative adjustment to each total is also published, so the jobs that
    maintain the totals continue to include it.
    """
    already_processed = topics.read(
        topic_names.REPAIRED_DRINKS, topic_names.UNREPAIRED_DRINKS
    )
    repair_results = materialize(
        _repair_rejects(
            rejects.select(*RECORD.names)
            .dropDuplicates(["seq"])
            .join(already_processed, "seq", "anti")
        )
    )
    repaired = repair_results.filter(
        F.col("topic") == topic_names.REPAIRED_DRINKS
    ).drop("topic")

    deltas = totals(decode_valid_drinks(repaired), threshold=threshold)
    current_totals = {
        row.topic: int(row.msg_value)
        for row in get_active_records(topics.read(*topic_names.TOTALS_TOPICS)).collect()
    }
    rekey_columns = {
        "msg_key": F.col("topic"),
        "topic": F.lit(topic_names.REPAIRED_TOTALS),
    }
    repaired_totals = to_total_records(
        deltas, get_repaired_amounts(topics)
    ).withColumns(rekey_columns)
    routed = route_high_calorie(repaired, threshold)
    topics.append(
        union_by_name(
            [
                repair_results,
                routed,
                to_total_records(deltas, current_totals),
                repaired_totals,
            ]
        )
    )


def get_repaired_amounts(topics: Topics) -> dict[str, int]:
    """Return the cumulative amount that replayed rejects have added to each total."""
    amounts = get_active_records(topics.read(topic_names.REPAIRED_TOTALS))
    return {row.msg_key: int(row.msg_value) for row in amounts.collect()}


def _repair_rejects(rejects: DataFrame) -> DataFrame:
    """Return each reject as a record for the repaired or unrepaired topic. Only the name's escaping is changed."""
    product_name, suffix = (
        F.regexp_extract("raw", _UNESCAPED_NAME_PATTERN, group) for group in (1, 2)
    )
    escaped_prefix = F.regexp_replace(
        F.to_json(F.struct(product_name.alias("product_name"))), r'"\}\z', ""
    )
    payload = F.when(suffix != "", F.concat(escaped_prefix, suffix))
    is_repaired = F.col("status") == OK
    return decode_drinks(
        rejects.withColumnRenamed("msg_value", "raw").withColumn("msg_value", payload)
    ).select(
        F.when(is_repaired, topic_names.REPAIRED_DRINKS)
        .otherwise(topic_names.UNREPAIRED_DRINKS)
        .alias("topic"),
        "seq",
        "msg_key",
        F.when(is_repaired, F.col("msg_value"))
        .otherwise(F.col("raw"))
        .alias("msg_value"),
        "ts",
    )
