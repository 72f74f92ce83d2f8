"""Plans for measuring and correcting the effect of late records on the drink topic's windowed aggregates."""

from pyspark.sql import DataFrame, SparkSession

from brewflow.jobs.repairs import (
    merge_late_records,
    window_count_table,
    write_live_counts,
)
from brewflow.operators.lateness import sweep_grace_periods, evaluate_window_acceptance
from brewflow.plans.workspace import Workspace
from brewflow.sources.dataset import read_table


def late_record_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tumbling and hopping windows accept each record and which drop it as late."""
    return evaluate_window_acceptance(read_table(spark, data_dir, "drink_records"))


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped records and affected tumbling windows for grace periods from zero to one day."""
    return sweep_grace_periods(read_table(spark, data_dir, "drink_records"))


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late records into a table of live tumbling window counts and return the inserts and updates."""
    records = read_table(spark, data_dir, "drink_records")
    counts_table = window_count_table(spark, Workspace(spark).output)
    write_live_counts(records, counts_table)
    return merge_late_records(records, counts_table)
