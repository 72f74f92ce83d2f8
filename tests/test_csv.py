"""Test CSV line validation, and loading and publishing files from disk. All test files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from brewflow import topic_names
from brewflow.jobs.chains import route_new_csv_files
from brewflow.jobs.loading import load_csv, preview_load
from brewflow.jobs.publishing import publish_csv
from brewflow.operators.csv_lines import parse_lines
from brewflow.operators.decoding import read_fields
from brewflow.operators.publications import LINE_ERROR
from brewflow.schemas import CSV_LINE, PRODUCT
from brewflow.sources.csv_files import read_lines, watch_folder
from brewflow.sources.tables import FolderTable
from tests.helpers import (
    CSV_HEADER,
    assert_rows_equal,
    make_csv_line,
    make_df,
    settings,
    write_csv,
)


def scan_csv_lines(spark, texts, **options):
    lines_df = make_df(
        spark,
        [(i, 7, i + 1, text) for i, text in enumerate([CSV_HEADER, *texts])],
        CSV_LINE,
    )
    return parse_lines(lines_df, **options).orderBy("line_id")


def read_rejected_lines(work) -> list[tuple]:
    rejects = work.topics.read(topic_names.CSV_REJECTS, extra=LINE_ERROR).collect()
    return [
        (Path(row.msg_key).name, row.line_no, row.msg_value, row.reason)
        for row in rejects
    ]


def test_line_validation_reports_status_and_invalid_field(spark):
    cases = [
        (make_csv_line(), "ok", None),
        (make_csv_line() + ',extra,"more"', "ok", None),
        (
            make_csv_line(calories="+0120", milk='"5"', sugar_g=" .5 ", fiber_g="5E-2"),
            "ok",
            None,
        ),
        (make_csv_line(product_name="x" * 255, size="😀" * 50), "ok", None),
        (make_csv_line(product_name="x" * 256), "too_long", "product_name"),
        (make_csv_line(size="😀" * 51), "too_long", "size"),
        ("", "malformed", None),
        (make_csv_line().rpartition(",")[0], "malformed", None),
        (make_csv_line(product_name='"open'), "malformed", None),
        (make_csv_line(product_name='in"side'), "malformed", None),
        (make_csv_line(product_name='"closed" late'), "malformed", None),
        (make_csv_line() + ',"open', "malformed", None),
        (CSV_HEADER, "bad_number", "milk"),
        (make_csv_line(whip="", calories="x"), "bad_number", "whip"),
        (make_csv_line(calories="4.0"), "bad_number", "calories"),
        (make_csv_line(calories=" 4"), "bad_number", "calories"),
        (make_csv_line(calories="٤"), "bad_number", "calories"),
        (make_csv_line(calories=2**31), "bad_number", "calories"),
        (make_csv_line(sugar_g='"1,5"'), "bad_number", "sugar_g"),
        (make_csv_line(sugar_g="NaN"), "bad_number", "sugar_g"),
        (make_csv_line(sugar_g="5d"), "bad_number", "sugar_g"),
        (make_csv_line(sugar_g="1e999"), "bad_number", "sugar_g"),
    ]
    results = (
        scan_csv_lines(spark, [case[0] for case in cases], for_table=True)
        .select("status", "bad_field")
        .collect()
    )
    assert [tuple(row) for row in results] == [case[1:] for case in cases]


def test_quoted_fields_round_trip_from_csv_writer(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('a,"\\ é😀#', k=rng.randrange(6))) for _ in range(600)
    ] + ['a"' * 20_000] * 2
    rows = list(zip(texts[::2], texts[1::2]))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([*row, *[1] * 13] for row in rows)
    products = (
        scan_csv_lines(spark, buffer.getvalue().splitlines())
        .select("product_name", "size")
        .collect()
    )
    assert [tuple(row) for row in products] == rows


def test_lines_are_numbered_across_files_and_partitions(spark, tmp_path):
    files = {"a.csv": [f"a{i}" for i in range(900)], "b.csv": ["b0", "", "b2"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    assert [
        (Path(line.file_id).name, line.line_no, line.line_text) for line in lines
    ] == expected
    assert [line.line_id for line in lines] == list(range(1, 904))


def test_load_rejects_entire_invalid_file_and_is_idempotent(spark, work, tmp_path):
    write_csv(
        tmp_path / "1.csv",
        make_csv_line(product_name="A"),
        make_csv_line(product_name="A"),
    )
    write_csv(
        tmp_path / "2.csv",
        make_csv_line(product_name="B"),
        make_csv_line(calories="varies"),
    )
    write_csv(tmp_path / "3.csv", make_csv_line(product_name=""))
    table = FolderTable(spark, work.output)
    for _ in range(2):
        load_csv(spark, str(tmp_path), table, work.rejects)
        assert_rows_equal(
            table.read().select("id", "product_name"), [(1, "A"), (2, "A"), (3, "")]
        )
    rejects = spark.read.parquet(work.rejects).collect()
    assert {
        (Path(row.file_id).name, row.line_no, row.bad_field) for row in rejects
    } == {("2.csv", 3, "calories")}


def test_failed_load_leaves_table_unchanged(spark, work, tmp_path):
    table = FolderTable(spark, work.output)
    load_csv(
        spark, write_csv(tmp_path / "good.csv", make_csv_line()), table, work.rejects
    )
    (tmp_path / "empty").mkdir()
    with pytest.raises(
        PySparkException, match=r"line 3 of file \S*bad.csv \(bad_number in milk\)"
    ):
        load_csv(
            spark,
            write_csv(tmp_path / "bad.csv", make_csv_line(), CSV_HEADER),
            table,
            work.rejects,
            strict=True,
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_csv(spark, str(tmp_path / "absent.csv"), table, work.rejects)
    with pytest.raises(FileNotFoundError):
        load_csv(spark, str(tmp_path / "empty"), table, work.rejects)
    assert table.read().count() == 1


def test_preview_compares_latest_row_per_serving(spark, work, tmp_path):
    def write_servings_csv(filename, *servings):
        return write_csv(
            tmp_path / filename,
            *[
                make_csv_line(product_name=product, calories=calories)
                for product, calories in servings
            ],
        )

    table = FolderTable(spark, work.output)
    load_csv(
        spark,
        write_servings_csv(
            "old.csv", ("same", 1), ("same", 2), ("gone", 3), ("other", 4)
        ),
        table,
        work.rejects,
    )
    changes_df = preview_load(
        spark,
        write_servings_csv(
            "new.csv", ("same", 2), ("other", 4), ("other", 5), ("new", 6)
        ),
        table,
    )
    assert_rows_equal(
        changes_df.select(
            "product_name", "old_calories", "new_calories", "change_type"
        ),
        [
            ("gone", 3, None, "removed"),
            ("other", 4, 5, "changed"),
            ("new", None, 6, "added"),
        ],
    )


def test_publish_rejects_only_invalid_lines(spark, work, tmp_path):
    csv_path = write_csv(
        tmp_path / "mixed.csv",
        make_csv_line(product_name="x" * 300),
        "",
        make_csv_line(product_name='"a,""b"'),
    )
    publish_csv(spark, csv_path, work.topics)
    published_df = read_fields(work.topics.read(topic_names.CSV_PRODUCTS), PRODUCT)
    assert_rows_equal(
        published_df.select("msg_key", "product_name"),
        [(None, "x" * 300), (None, 'a,"b')],
    )
    assert read_rejected_lines(work) == [("mixed.csv", 3, "", "malformed")]


def test_watched_files_are_processed_exactly_once_across_restarts(
    spark, work, tmp_path
):
    def route_and_read_drinks():
        route_new_csv_files(
            watch_folder(spark, str(tmp_path)), work.topics, work.checkpoint
        )
        return read_fields(
            work.topics.read(*topic_names.ROUTED_DRINKS), PRODUCT
        ).select("topic", "calories")

    write_csv(
        tmp_path / "monday.csv",
        make_csv_line(milk=0, calories=201),
        make_csv_line(calories=200),
        "short,line",
    )
    assert_rows_equal(route_and_read_drinks(), [("no_milk_drinks", 201)])
    write_csv(tmp_path / "tuesday.csv", make_csv_line(milk=5, calories=300))
    assert_rows_equal(
        route_and_read_drinks(), [("no_milk_drinks", 201), ("coconut_milk_drinks", 300)]
    )
    assert read_rejected_lines(work) == [("monday.csv", 4, "short,line", "malformed")]
