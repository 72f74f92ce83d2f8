"""Tests that every plan with a reference SQL query returns exactly the same rows as that query."""

import importlib
import pkgutil

import pytest

from brewflow import plans
from tests.helpers import assert_rows_equal, run_sql


def collect_plan_sql_pairs() -> list:
    """Pair each constant in a ``*_sql`` module with the plan of the same name in its sibling module."""
    params = []
    for module in pkgutil.iter_modules(plans.__path__, "brewflow.plans."):
        if module.name.endswith("_sql") and not module.name.endswith(".shared_sql"):
            plan_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(
                    plan := getattr(plan_module, name.lower(), None)
                ):
                    params.append(pytest.param(plan, sql, id=name.lower()))
    return params


def assert_matches_sql(spark, plan, sql: str, data_dir: str) -> None:
    result = plan(spark, data_dir)
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(("plan", "sql"), collect_plan_sql_pairs())
def test_plan_matches_sql_on_sample_data(spark, data_root, plan, sql):
    assert_matches_sql(spark, plan, sql, f"{data_root}/sf0.01")
