"""End-to-end tests that run CLI commands in the order an operator would."""

import pytest
from pyspark.errors import AnalysisException

from brewflow import topic_names
from brewflow.cli import build_parser, run
from brewflow.sources.tables import FolderTable
from brewflow.streaming.product_windows import open_product_sessions_table
from brewflow.streaming.readers import (
    open_current_windows_table,
    open_latest_results_table,
)
from tests.helpers import assert_rows_equal, make_csv_line, write_csv


@pytest.fixture
def brewflow(spark):
    def run_command(command: str, **options) -> None:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        run(spark, build_parser().parse_args([command, *flags]))

    return run_command


@pytest.fixture
def table(brewflow, tmp_path):
    lines = [
        make_csv_line(milk=0, calories=250),
        make_csv_line(milk=0, calories=5),
        make_csv_line(product_name="Tea", calories=200),
    ]
    menu_path = write_csv(tmp_path / "menu.csv", *lines)
    brewflow(
        "load-csv", csv=menu_path, table=tmp_path / "table", rejects=tmp_path / "bad"
    )
    return tmp_path / "table"


def test_csv_to_results_report(spark, brewflow, table, tmp_path):
    topics_dir = tmp_path / "topics"
    report_dir = str(tmp_path / "report")
    windows_dir = str(tmp_path / "windows")
    brewflow("publish-table", table=table, topics=topics_dir)
    brewflow("analytics", topics=topics_dir, checkpoint=tmp_path / "analytics")
    brewflow(
        "product-windows",
        topics=topics_dir,
        checkpoint=tmp_path / "products",
        retention="1d",
    )
    brewflow(
        "report-results",
        topics=topics_dir,
        output=report_dir,
        checkpoint=tmp_path / "reader",
    )
    brewflow(
        "current-windows",
        topics=topics_dir,
        output=windows_dir,
        rejects=tmp_path / "odd",
        checkpoint=tmp_path / "keeper",
    )

    amounts_df = spark.read.parquet(report_dir).filter(
        f"topic IN {(*topic_names.TOTALS_TOPICS, topic_names.WINDOWED_CALORIES)}"
    )
    expected = [("total", "1"), ("total", "255"), ("Latte", "255"), ("Tea", "200")]
    assert_rows_equal(amounts_df.select("report_key", "msg_value"), expected)
    counts_df = (
        open_current_windows_table(spark, windows_dir)
        .read()
        .groupBy("window_type")
        .sum("message_count")
    )
    assert_rows_equal(counts_df, [("tumbling", 3), ("hopping", 9), ("session", 3)])


def test_csv_to_pairs_report(spark, brewflow, table, tmp_path):
    topics_dir = tmp_path / "topics"
    report_dir = str(tmp_path / "report")
    brewflow("publish-fanout", table=table, topics=topics_dir)
    brewflow("join", topics=topics_dir, checkpoint=tmp_path / "join", reach="1m")
    brewflow(
        "report-pairs",
        topics=topics_dir,
        output=report_dir,
        checkpoint=tmp_path / "reader",
    )
    pairs_df = spark.read.parquet(report_dir).select(
        "msg_key", "high_calorie_value", "low_calorie_value"
    )
    assert_rows_equal(pairs_df, [("Latte", 250, 5)])


def test_side_outputs_for_published_drinks(spark, brewflow, table, tmp_path):
    topics_dir = tmp_path / "topics"

    def run_and_get_output_dir(command: str, **options) -> str:
        brewflow(
            command,
            topics=topics_dir,
            output=tmp_path / command,
            checkpoint=tmp_path / f"{command}-state",
            **options,
        )
        return str(tmp_path / command)

    brewflow("publish-table", table=table, topics=topics_dir, instalments=2)
    brewflow("route", topics=topics_dir, checkpoint=tmp_path / "route", threshold=100)
    brewflow("backfill", topics=topics_dir)

    assert spark.read.parquet(run_and_get_output_dir("archive")).count() == 3
    assert (
        spark.read.parquet(run_and_get_output_dir("add-nutrients", table=table))
        .filter("product_id IS NOT NULL")
        .count()
        == 3
    )
    assert_rows_equal(
        spark.read.parquet(run_and_get_output_dir("report-metrics"))
        .groupBy()
        .max("total_messages"),
        [(3,)],
    )
    sessions_df = open_product_sessions_table(
        spark, run_and_get_output_dir("product-sessions")
    ).read()
    assert_rows_equal(
        sessions_df.groupBy("msg_key").sum("message_count"), [("Latte", 2), ("Tea", 1)]
    )
    latest_df = open_latest_results_table(
        spark, run_and_get_output_dir("latest-results")
    ).read()
    expected_topics = [
        "no_milk_drinks",
        "other_milk_drinks",
        topic_names.PRODUCER_METRICS,
        *topic_names.WINDOW_METRICS_TOPICS,
    ]
    assert {row.topic for row in latest_df.collect()} == set(expected_topics)


def test_table_maintenance_commands(spark, brewflow, table, tmp_path, capsys):
    brewflow("reload-table", table=table, source=table)
    assert FolderTable(spark, str(table)).read().count() == 3
    brewflow("clear-table", table=table)
    brewflow("preview-load", csv=tmp_path / "menu.csv", table=table)
    assert capsys.readouterr().out.count("added") == 2


def test_failed_stage_aborts_pipeline(brewflow, table, tmp_path):
    paths = {
        name: tmp_path / name for name in ("csv", "topics", "rejects", "checkpoint")
    }
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        brewflow("csv-to-results", table=table, **paths)
    assert not paths["topics"].exists()


def test_plan_command_prints_or_saves_results(
    spark, brewflow, data_root, tmp_path, capsys
):
    options = {"name": "high_calorie_by_milk_type", "data_dir": f"{data_root}/sf0.001"}
    brewflow("plan", **options)
    assert "coconut_milk" in capsys.readouterr().out
    brewflow("plan", **options, output=tmp_path / "saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 3


@pytest.mark.parametrize(
    "arguments",
    ["", "load-csv", "join --topics=t --checkpoint=c --reach=soon", "plan --name=x"],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())
