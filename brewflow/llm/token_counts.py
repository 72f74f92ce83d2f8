"""Compute document lengths in flat token files by scanning for the end-of-document token.

A flat token file contains only little-endian unsigned integers, with no header or index. Files are split into blocks
that are searched in parallel. A prefix scan over each file's blocks then gives every block the number of documents that
ended before it and the last end offset, so a document can span any number of blocks.
"""

from functools import partial
from urllib.parse import unquote

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.llm.steps import stored, with_udf_columns
from brewflow.operators.ordered import Ordering, running_max, running_sum
from brewflow.session import get_shuffle_partitions

# The prefix scan runs within groups of this many blocks, and then over one summary per group.
_BLOCKS_PER_GROUP = 64


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a directory or matching a glob, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + unquote(uri.removeprefix("file:")).lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def count_tokens(
    files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = 2**21
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document in the listed files.

    ``ordinal`` is the document's zero-based index in its file, and ``start`` is the offset of its first token.
    ``n_tokens`` excludes the separator, so consecutive separators produce a document of 0 tokens. Tokens after a file's
    last separator form a document that is not ``terminated``. Trailing bytes of an incomplete token are ignored.

    Each task loads one block at a time, regardless of file or document size. A file listed twice is scanned once. Empty
    files, rows with a null ``path`` or ``length``, and empty input produce no rows. Other columns are ignored.
    """
    if token_bytes not in (1, 2, 4) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "Tokens take 1, 2 or 4 bytes, and the separator must fit in one"
        )
    file_sizes = (
        files.select("path", F.expr(f"length div {token_bytes}").alias("file_tokens"))
        .dropna()
        .distinct()
    )
    last_block = F.expr(f"(file_tokens - 1) div {block_tokens}")
    blocks = file_sizes.filter("file_tokens > 0").withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(files.sparkSession), "path", "block"
    )
    find_ends = partial(_find_document_ends, separator, token_bytes, block_tokens)
    ends_df = stored(
        with_udf_columns(
            repartitioned,
            find_ends,
            ["path", "file_tokens", "block"],
            "ends array<long>",
        )
    )

    cumulative_df = Ordering.in_steps("block", _BLOCKS_PER_GROUP).scan(
        ends_df,
        by=["path"],
        ended_before=running_sum(F.size("ends")).before_own_row(),
        last_end_before=running_max(F.array_max("ends")).before_own_row(),
    )
    previous_ends = F.array_prepend("ends", F.coalesce("last_end_before", F.lit(-1)))
    bounds = F.arrays_zip(F.slice(previous_ends, 1, F.size("ends")), "ends")
    documents = cumulative_df.select(
        "*", F.posexplode(bounds.cast("array<struct<previous: long, own: long>>"))
    )
    return documents.select(
        "path",
        (F.col("ended_before") + F.col("pos")).alias("ordinal"),
        (F.col("col.previous") + 1).alias("start"),
        (F.col("col.own") - F.col("col.previous") - 1).alias("n_tokens"),
        (F.col("col.own") < F.col("file_tokens")).alias("terminated"),
    )


def _find_document_ends(
    separator: int,
    token_bytes: int,
    block_tokens: int,
    uri: str,
    file_tokens: int,
    block: int,
) -> tuple:
    """Return the offsets of a block's separators. EOF counts as a separator if the last document is unterminated."""
    block_start = block * block_tokens
    count = min(block_tokens, file_tokens - block_start)
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as file:
        tokens = np.frombuffer(
            file.read_at(count * token_bytes, block_start * token_bytes),
            f"<u{token_bytes}",
            count,
        )
    ends = block_start + np.flatnonzero(tokens == separator)
    is_unterminated = block_start + count == file_tokens and tokens[-1] != separator
    return (np.append(ends, file_tokens) if is_unterminated else ends,)
