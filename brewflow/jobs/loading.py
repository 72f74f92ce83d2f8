"""Load the product table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brewflow.operators.csv_lines import (
    TEXT_LIMITS,
    get_invalid_lines,
    get_lines_from_valid_files,
    parse_lines,
)
from brewflow.operators.ordered import Ordering, with_sequential_ids
from brewflow.operators.products import compute_reload_diff
from brewflow.sources.csv_files import read_lines
from brewflow.sources.tables import Table
from brewflow.storage import CommitFolder, materialize, create_empty_df

log = logging.getLogger(__name__)


def load_csv(
    spark: SparkSession,
    csv_path: str,
    target: Table,
    rejects_path: str,
    strict: bool = False,
) -> None:
    """Overwrite the table with the products in the CSV files, assigning ids from 1 in read order.

    All lines are validated before the table is modified. A file with an invalid line is rejected entirely, and its
    invalid lines are appended to ``rejects_path``. In strict mode, any invalid line fails the whole load.
    """
    parsed_lines = materialize(
        parse_lines(read_lines(spark, csv_path), for_table=True, strict=strict)
    )
    reject_metrics = Observation()
    rejects_commit = CommitFolder(spark, rejects_path).write(
        get_invalid_lines(parsed_lines).observe(
            reject_metrics, F.count("*").alias("lines")
        )
    )
    if invalid_count := reject_metrics.get["lines"]:
        log.warning(
            "Refused the files that hold the %d bad lines listed in %s",
            invalid_count,
            rejects_commit.path,
        )
    products = with_sequential_ids(
        get_lines_from_valid_files(parsed_lines),
        "line_id",
        Ordering.of(parsed_lines, "line_id"),
    )
    target.replace(products, TEXT_LIMITS)


def preview_load(spark: SparkSession, csv_path: str, target: Table) -> DataFrame:
    """Return the servings that :func:`load_csv` would add, remove or change, without modifying the table."""
    parsed_lines = materialize(parse_lines(read_lines(spark, csv_path), for_table=True))
    return compute_reload_diff(target.read(), get_lines_from_valid_files(parsed_lines))


def reload_table(source: Table, target: Table) -> None:
    """Truncate the target, keeping its definition, and reload it from the source with ids that restart at 1.

    The rows are materialized before the target is truncated, so the source and target may be the same table.
    """
    target.refill(materialize(with_sequential_ids(source.read(), "id")))


def clear_table(target: Table) -> None:
    """Truncate the table, keeping its definition."""
    current = target.read()
    target.refill(create_empty_df(current.sparkSession, current.schema))
