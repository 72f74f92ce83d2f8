"""Plans for ingesting CSV lines into the product table."""

from pyspark.sql import DataFrame, SparkSession

from brewflow.jobs.loading import load_csv, preview_load, reload_table
from brewflow.operators.csv_lines import summarize_file_validation, parse_lines
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import open_product_table, read_table, table_path
from brewflow.sources.tables import FolderTable


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into a typed product row or a validation error."""
    return parse_lines(read_table(spark, data_dir, "product_csv_lines")).drop(
        "line_no", "line_text"
    )


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is loadable and summarize its validation errors."""
    return summarize_file_validation(
        parse_lines(read_table(spark, data_dir, "product_csv_lines"), for_table=True)
    )


def csv_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files that have no invalid lines and return the product table with sequential ids."""
    workspace = Workspace(spark)
    target = FolderTable(spark, workspace.output)
    load_csv(
        spark, table_path(data_dir, "product_csv_lines"), target, workspace.rejects
    )
    return target.read()


def csv_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load as a diff against the product table: added servings, removed servings and calorie changes."""
    return preview_load(
        spark,
        table_path(data_dir, "product_csv_lines"),
        open_product_table(spark, data_dir),
    )


def table_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload a populated copy of the product table, restarting ids at 1."""
    source = open_product_table(spark, data_dir)
    target = FolderTable(spark, Workspace(spark).output)
    target.replace(source.read())
    reload_table(source, target)
    return target.read()
