"""Read CSV files as numbered lines.

The CSV jobs take one row per line: ``line_id`` (read order across all files), ``file_id``, ``line_no`` (1 is the
header) and ``line_text``. Lines come from text files, where ``file_id`` is the file path, or from a Parquet table of
lines if the location ends in ``.parquet``. Multiline quoted fields are not supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewflow.schemas import CSV_LINE
from brewflow.storage import materialize


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a file, folder or glob pattern, numbered in file path order. Raise if the input is missing."""
    is_table = location.endswith(".parquet")
    df = (
        spark.read.schema(CSV_LINE).parquet(location)
        if is_table
        else spark.read.text(location)
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"No files in {location}")
    return df if is_table else with_line_numbers(_with_file_metadata(df))


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive in a folder. Pass each micro-batch to :func:`with_line_numbers`."""
    # The default maxFileAge skips files modified over a week before the newest one, which can exclude copied files.
    return _with_file_metadata(
        spark.readStream.option("maxFileAge", "36500d").text(folder)
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add global and per-file line numbers in read order. Already numbered input is returned unchanged.

    Large files are split into blocks. Lines are numbered within each block, and the block offsets come
    from a cumulative sum over one row per block.
    """
    if "line_no" in lines.columns:
        return lines
    block_keys = ["file_id", "block_start"]
    indexed_df = materialize(lines.withColumn("place", F.monotonically_increasing_id()))
    block_stats_df = indexed_df.groupBy(*block_keys).agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )

    def compute_offset(*partition_cols: str) -> Column:
        return (
            F.sum("lines").over(
                Window.partitionBy(*partition_cols).orderBy(*block_keys)
            )
            - F.col("lines")
            - F.col("first_place")
        )

    offsets_df = block_stats_df.select(
        *block_keys,
        compute_offset().alias("id_shift"),
        compute_offset("file_id").alias("no_shift"),
    )
    return indexed_df.join(materialize(offsets_df), block_keys).select(
        (F.col("place") + F.col("id_shift") + 1).alias("line_id"),
        "file_id",
        (F.col("place") + F.col("no_shift") + 1).alias("line_no"),
        "line_text",
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
