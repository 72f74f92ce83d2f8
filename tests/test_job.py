"""Tests for streaming job startup and shutdown."""

import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from brewflow import topic_names
from brewflow.streaming.job import for_each_batch, write_to_parquet
from brewflow.streaming.nutrition_join import pairs_job
from brewflow.streaming.totals import totals_job
from tests.helpers import drink, make_df, make_nutrition_record, settings


def test_stop_waits_for_in_flight_batch(spark, work):
    batch_started, counts = threading.Event(), []

    def slow_count(batch: DataFrame, _: str) -> None:
        batch_started.set()
        time.sleep(1)
        counts.append(batch.count())

    work.deliver(make_df(spark, [drink(1, 0)]))
    with for_each_batch(work.inbox(), slow_count, work.checkpoint).running():
        assert batch_started.wait(60)
    assert counts == [1]
    assert Path(work.checkpoint, "commits", "0").exists()


def test_job_startup_leaves_session_config_unchanged(spark, work):
    original_conf = spark.conf.getAll
    totals_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert spark.conf.getAll == original_conf


def test_session_can_override_state_store_provider(spark, work):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    work.deliver(
        make_df(
            spark, [make_nutrition_record(1, 0, 300), make_nutrition_record(2, 0, 100)]
        )
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        pairs_job(work.inbox(), work.topics, work.checkpoint).catch_up()
    assert work.topics.read(topic_names.JOINED_NUTRITION).count() == 1


def test_query_startup_failure_stops_already_started_queries(spark, work):
    invalid_job = write_to_parquet(
        work.inbox().groupBy().count(), work.output, f"{work.checkpoint}/count"
    )
    job = totals_job(work.inbox(), work.topics, work.checkpoint) + invalid_job
    with pytest.raises(AnalysisException), job.running():
        pass
    assert not spark.streams.active
