"""Tests for tables, topics and their underlying file storage."""

import uuid
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from brewflow.jobs.loading import clear_table, reload_table
from brewflow.operators.csv_lines import TEXT_LIMITS
from brewflow.schemas import LONG, PRODUCT_TABLE, TEXT, struct_of
from brewflow.sources.day_table import DayPartitionedTable
from brewflow.sources.locations import open_table, open_topics
from brewflow.sources.tables import FolderTable
from brewflow.sources.topics import BrokerTopics, from_broker_rows, to_broker_rows
from brewflow.storage import CommitFolder, create_scratch_folder, get_shared_root
from brewflow.streaming.job import for_each_batch
from tests.helpers import assert_rows_equal, at, make_df, settings

OUTPUT_SCHEMA = struct_of(topic=TEXT, msg_key=TEXT, msg_value=TEXT, high_seq=LONG)
PRODUCTS = [(40, "Caffè ", "tall", 0, None, 350, 5, 0.5), (7, None), (12, "Mocha")]


def make_output_df(spark, *records):
    return make_df(spark, records, OUTPUT_SCHEMA).withColumn("ts", F.lit(at(5)))


@pytest.fixture(params=["folder", "catalog", "jdbc"])
def table(request, spark, work):
    """Return a populated product table for each backend. JDBC uses the embedded Derby database bundled with Spark."""
    name = f"products_{uuid.uuid4().hex}"
    locations = {
        "folder": work.output,
        "catalog": f"catalog:{name}",
        "jdbc": f"jdbc:derby:memory:tests;create=true#{name}",
    }
    product_table = open_table(spark, locations[request.param])
    product_table.replace(make_df(spark, PRODUCTS, PRODUCT_TABLE))
    return product_table


def test_replace_overwrites_table_schema(spark, table):
    table.replace(make_df(spark, [(1, 2)], struct_of(id=LONG, other=LONG)))
    assert [row.asDict() for row in table.read().collect()] == [{"id": 1, "other": 2}]


def test_reload_resets_ids_and_clear_preserves_schema(spark, table):
    original_dtypes = table.read().dtypes
    reload_table(table, table)
    assert_rows_equal(
        table.read(),
        make_df(spark, [(1, None), (2, "Mocha"), (3, *PRODUCTS[0][1:])], PRODUCT_TABLE),
    )
    clear_table(table)
    assert table.read().isEmpty()
    assert table.read().dtypes == original_dtypes


@pytest.mark.parametrize("table", ["jdbc"], indirect=True)
def test_jdbc_read_is_partitioned_with_predicate_pushdown(table, capsys):
    assert table.read().rdd.getNumPartitions() == table.connections
    table.read().filter("calories > 200").select("size").explain("formatted")
    assert "GreaterThan(calories,200)" in capsys.readouterr().out


@pytest.mark.parametrize("table", ["jdbc"], indirect=True)
def test_jdbc_table_enforces_constraints_and_preserves_data_on_failed_writes(
    spark, table
):
    products_df = make_df(spark, PRODUCTS, PRODUCT_TABLE)
    table.replace(products_df, TEXT_LIMITS)
    failure_cases = {
        "duplicate key": products_df.withColumn("id", F.lit(1)),
        "to length 50": products_df.withColumn("size", F.lit("x" * 51)),
        "to length 255": products_df.withColumn("product_name", F.lit("x" * 256)),
        "halfway": products_df.withColumn(
            "milk", F.when(F.col("id") == 12, F.raise_error("halfway")).otherwise(1)
        ),
    }
    for (expected_error, invalid_df), write in zip(
        failure_cases.items(),
        [table.refill, partial(table.replace, widths=TEXT_LIMITS)] * 2,
    ):
        with pytest.raises((PySparkException, Py4JJavaError), match=expected_error):
            write(invalid_df)
        assert_rows_equal(table.read(), products_df)
    reload_table(table, table)
    assert_rows_equal(
        table.read().select("id", "product_name"),
        [(1, None), (2, "Mocha"), (3, "Caffè ")],
    )


def test_failed_write_leaves_no_partial_output(spark, work):
    table = FolderTable(spark, work.output)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="halfway"):
        table.replace(
            spark.range(100).filter(
                F.when(F.col("id") == 99, F.raise_error("halfway")).otherwise(True)
            )
        )
    assert table.read().count() == 3
    assert len(list(Path(work.output).iterdir())) == 1


def test_offsets_are_unique_and_increase_across_appends(spark, work):
    for batch_key in "123":
        work.topics.append(
            make_output_df(
                spark, *[("ab"[i % 2], batch_key, None) for i in range(40)]
            ).repartition(5)
        )
    records = work.topics.read("a", "b").orderBy("msg_offset").collect()
    assert (
        len({record.msg_offset for record in records})
        == len({record.seq for record in records})
        == 120
    )
    assert [record.msg_key for record in records] == sorted(
        record.msg_key for record in records
    )
    assert work.topics.read("a").count() == 60
    assert work.topics.read("c").isEmpty()


def test_append_with_duplicate_label_is_ignored(spark, work):
    for label, value in (("first", "1"), ("second", "2"), ("first", "again")):
        work.topics.append(make_output_df(spark, ("a", None, value)), label)
    assert_rows_equal(work.topics.read("a").select("msg_value"), [("1",), ("2",)])


def test_backlog_can_be_read_in_multiple_micro_batches(spark, work):
    topics = open_topics(spark, f"{work.output}?maxFilesPerTrigger=1")
    batch_sizes = []
    topics.append(
        make_output_df(
            spark, *[("a", key, None) for key in "uvwxyz"]
        ).repartitionByRange(3, "msg_key")
    )
    for_each_batch(
        topics.stream("a"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        work.checkpoint,
    ).catch_up()
    assert len(batch_sizes) > 1
    assert sum(batch_sizes) == 6


def test_topic_names_with_path_traversal_are_rejected(work):
    with pytest.raises(ValueError, match="topic names"):
        work.topics.read("../*")


def test_records_round_trip_through_broker_schema(spark):
    assert open_topics(spark, "broker://example.invalid:9092") == BrokerTopics(
        spark, "example.invalid:9092"
    )
    sent_df = to_broker_rows(
        make_output_df(spark, ("a", "è", None, 9), ("a", None, "", None))
    )
    broker_metadata = {
        "partition": F.lit(2),
        "offset": F.lit(70).cast("long"),
        "timestamp": F.lit(at(99)),
    }
    received_df = sent_df.withColumns(
        {
            **broker_metadata,
            "key": F.col("key").cast("binary"),
            "value": F.col("value").cast("binary"),
        }
    )
    assert_rows_equal(
        from_broker_rows(received_df, struct_of(high_seq=LONG)),
        [
            ("a", 2, 70, "è", None, at(5), 70, 9),
            ("a", 2, 70, None, "", at(5), 70, None),
        ],
    )
    no_headers_df = received_df.withColumn(
        "headers", F.lit(None).cast(received_df.schema["headers"].dataType)
    )
    assert_rows_equal(
        from_broker_rows(no_headers_df).select("ts").distinct(), [(at(99),)]
    )


def test_merge_rewrites_only_affected_day_partitions(spark, work):
    schema = struct_of(time=LONG, value=TEXT)
    day_ms = 86_400_000
    table = DayPartitionedTable(spark, work.output, schema, F.col("time"))

    def merge(*changes, label=None):
        table.merge(
            make_df(spark, changes, schema), ["time"], F.col("value").isNull(), label
        )

    merge((0, "kept"), (day_ms, "old"), (2 * day_ms, "doomed"))
    unaffected_files = table.read({0}).inputFiles()
    merge((day_ms, "new"), (day_ms + 1, "added"), (2 * day_ms, None), label="once")
    merge((day_ms, "repeated"), label="once")
    assert_rows_equal(
        table.read(), [(0, "kept"), (day_ms, "new"), (day_ms + 1, "added")]
    )
    assert table.read({0}).inputFiles() == unaffected_files


def test_prune_retains_commits_from_previous_run(spark, work):
    CommitFolder(spark, work.output).write(spark.range(1), "earlier")
    folder = CommitFolder(spark, work.output)
    folder.write(spark.range(1), "superseded")
    folder.prune(keep=[folder.write(spark.range(1), "newest")])
    assert [commit.label for commit in folder.commits()] == ["earlier", "newest"]


def test_scratch_folders_are_created_in_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(create_scratch_folder(session, "test")).parent == tmp_path


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
