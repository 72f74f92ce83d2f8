"""Decode stored records and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.operators.decoding import OK, decode_drinks, get_rejected_drinks
from brewflow.operators.reports import pivot_product_windows, decode_window_keys
from brewflow.schemas import DRINK
from brewflow.storage import CommitFolder, materialize


def validate_drinks(
    records: DataFrame, rejects_path: str, strict: bool = False
) -> DataFrame:
    """Return each record's status and decoded fields, and append invalid records to ``rejects_path``.

    In strict mode, an invalid record fails the job instead.
    """
    decoded = decode_drinks(records, also=DRINK.names, strict=strict)
    validated = materialize(
        decoded.withColumn(
            "msg_value", F.when(F.col("status") != OK, F.col("msg_value"))
        )
    )
    CommitFolder(records.sparkSession, rejects_path).write(
        get_rejected_drinks(validated)
    )
    return validated.select("seq", "msg_key", "status", *DRINK.names)


def tabulate_product_windows(records: DataFrame, rejects_path: str) -> DataFrame:
    """Pivot the per-product window topics into a table, and append records with undecodable keys to ``rejects_path``."""
    decoded = decode_window_keys(records)
    undecodable = decoded.filter(F.col("window_start").isNull()).select(
        *records.columns
    )
    CommitFolder(records.sparkSession, rejects_path).write(undecodable)
    return pivot_product_windows(decoded)
