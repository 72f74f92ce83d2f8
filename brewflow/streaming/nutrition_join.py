"""The nutrition join application: routes readings by calorie band and joins high and low readings per product."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow import topic_names
from brewflow.functions.payloads import encode
from brewflow.functions.times import to_millis
from brewflow.operators.columns import union_by_name
from brewflow.operators.pairs import (
    FIVE_MINUTE_PAIRS,
    READINGS_PER_SALT,
    PairRule,
    decode_keyed_readings,
    find_new_pairs,
    build_pair_records,
)
from brewflow.schemas import NUTRITION, select_fields
from brewflow.sources.topics import Topics
from brewflow.storage import CommitFolder, load_or_init_settings, materialize_with
from brewflow.streaming.job import StreamingJob, for_each_batch
from brewflow.streaming.log_order import require_log_order
from brewflow.streaming.routing import calorie_band_job

# How long, in event time, a reading stays in the join state to match late arrivals.
JOIN_STATE_RETENTION = timedelta(hours=24)

_LATE_READING = select_fields(NUTRITION, "product_name", "calories")


def pairs_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    rule: PairRule = FIVE_MINUTE_PAIRS,
    wait: timedelta | None = JOIN_STATE_RETENTION,
    per_lane: int = READINGS_PER_SALT,
) -> StreamingJob:
    """Append each pair to the joined topic as soon as both of its readings have arrived.

    Spark's stream-stream join fixes key partitioning when the query first starts. Instead, each micro-batch saves its
    readings as a table and joins them to the buffered ones, so salts are recomputed and keys are split as they become hot.

    With ``wait=None``, readings are retained indefinitely. Otherwise, a reading more than ``wait`` behind the latest
    event time may have missed matches and is reported on the join's reject topic. It still joins to any remaining matches.
    """
    spark = records.sparkSession
    if wait is not None:
        require_log_order(records)
    settings = {"rule": repr(rule)}
    if (
        saved_settings := load_or_init_settings(
            spark, f"{checkpoint}/layout.json", lambda: settings
        )
    ) != settings:
        raise ValueError(
            f"The state in {checkpoint} belongs to another rule: {saved_settings}"
        )
    join_state = CommitFolder(spark, f"{checkpoint}/readings")

    def join_batch(batch: DataFrame, label: str) -> None:
        # Each commit is numbered by its batch's maximum event time, which determines when it can be evicted.
        prior_commits = [
            commit for commit in join_state.commits() if commit.label != label
        ]
        watermark_ms = (
            prior_commits[-1].number - to_millis(wait)
            if prior_commits and wait is not None
            else None
        )
        retained_commits = [
            commit
            for commit in prior_commits
            if watermark_ms is None or commit.number + rule.reach_ms >= watermark_ms
        ]
        with join_state.draft() as staging_path:
            _, metrics = materialize_with(
                batch,
                staging_path,
                newest=F.greatest(F.max(F.unix_millis("ts")), F.lit(0)),
            )
            current_commit = join_state.commit(staging_path, label, metrics["newest"])

        reader = batch.sparkSession.read.schema(batch.schema)
        new_readings = reader.parquet(current_commit.path)
        buffered_readings = (
            reader.parquet(*[commit.path for commit in retained_commits])
            if retained_commits
            else None
        )
        outputs = [
            build_pair_records(
                find_new_pairs(new_readings, buffered_readings, rule, per_lane)
            )
        ]
        if watermark_ms is not None:
            outputs.append(
                _to_late_records(
                    new_readings.filter(F.unix_millis("ts") < watermark_ms)
                )
            )
        topics.append(union_by_name(outputs), label)
        join_state.prune(keep={current_commit, *retained_commits})

    return for_each_batch(
        decode_keyed_readings(records, rule, named=True), join_batch, checkpoint
    )


def nutrition_join_job(
    records: DataFrame,
    topics: Topics,
    checkpoint: str,
    rule: PairRule = FIVE_MINUTE_PAIRS,
    wait: timedelta | None = JOIN_STATE_RETENTION,
) -> StreamingJob:
    """Write both calorie band topics and the joined topic in one job. See :func:`pairs_job` for the settings."""
    join_job = pairs_job(records, topics, f"{checkpoint}/pairs", rule, wait)
    return join_job + calorie_band_job(
        records, topics, f"{checkpoint}/bands", rule.threshold
    )


def _to_late_records(readings: DataFrame) -> DataFrame:
    topic = F.lit(topic_names.JOIN_REJECTS).alias("topic")
    reason = F.lit("too_late").alias("reason")
    return readings.select(
        topic, "seq", "msg_key", encode(_LATE_READING).alias("msg_value"), "ts", reason
    )
