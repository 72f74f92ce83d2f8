"""Tests that compare plan results with reference SQL queries run in DuckDB."""

import duckdb
import pytest

from brewflow.llm import plans, plans_sql
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.quality_rules, plans_sql.BASE_QUALITY_MEASURES),
        (plans.decontamination, plans_sql.DECONTAMINATION),
        (plans.substring_dedup, plans_sql.SUBSTRING_DEDUP),
        (plans.source_mixing, plans_sql.MIXING_TARGETS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_matches_reference_sql_on_sample_data(spark, data_root, plan, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_root}/sf0.01/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_rows_equal(
        plan(spark, f"{data_root}/sf0.01").select(*expected.column_names), expected
    )
