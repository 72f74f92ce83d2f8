"""Apply per-document copy counts, computed on a narrow DataFrame, to the full document rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm.skew import ROWS_PER_SALT, find_hot_keys
from brewflow.llm.steps import stored


def replicate_documents(docs: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Replicate each document by its total copy count in ``selection_df`` (``doc_id``, ``copies``).

    Rows of ``docs`` that share an id are treated as duplicates, and only one of them is replicated. Rows with a null id
    cannot be joined and are dropped.
    """
    copy_counts = (
        selection_df.groupBy("doc_id")
        .agg(F.sum("copies").cast("int").alias("copies"))
        .filter("copies > 0")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("checksum"))
    packed_df = docs.select(
        "doc_id", F.xxhash64("text").alias("checksum"), F.struct("*").alias("row")
    )
    n_copies = F.when(F.col("repeat") == 1, F.col("copies"))
    ranked_df = _deduplicate_hot_ids(
        packed_df.filter(F.col("doc_id").isNotNull())
    ).withColumn("repeat", row_number)
    return ranked_df.join(copy_counts, "doc_id").select(
        F.inline(F.array_repeat("row", n_copies))
    )


def _deduplicate_hot_ids(packed_df: DataFrame) -> DataFrame:
    """Keep the lowest-checksum row for each hot id, using map-side partial aggregation before the shuffle.

    Other rows bypass the aggregation, because it would sort all their text.
    """
    hot_keys = F.broadcast(
        stored(
            find_hot_keys(
                packed_df.groupBy("doc_id").count(), "doc_id", "count", ROWS_PER_SALT
            )
        )
    )
    first_row_aggs = F.min("checksum").alias("checksum"), F.min_by(
        "row", "checksum"
    ).alias("row")
    deduplicated_df = (
        packed_df.join(hot_keys, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(*first_row_aggs)
    )
    return packed_df.join(hot_keys, "doc_id", "anti").union(deduplicated_df)
