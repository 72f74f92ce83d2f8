"""Utilities for half-open spans ``[start, end)`` of a document's bytes, words or lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm.steps import select_id_and_text

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Spans are offsets into a specific text. ``variant``, the text's hash, distinguishes texts that share an id.
DOCUMENT_KEYS = ("doc_id", "variant")


def select_text_variants(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (as UTF-8 bytes) and ``variant`` (the text's hash)."""
    return select_id_and_text(docs).withColumn("variant", F.xxhash64("text"))


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) rows into one row per key, with a sorted ``spans`` array."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans.select(
        *keys,
        "start",
        "end",
        F.when(F.col("start") <= prev_max_end, 0).otherwise(1).alias("opens")
    )
    span_groups = flagged_df.withColumn("run", F.sum("opens").over(window)).groupBy(
        *keys, "run"
    )
    merged_df = span_groups.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans")
    )


def with_spans(df: DataFrame, merged_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``df`` to the output of :func:`merge_spans` on ``keys``. Unmatched rows get an empty array.

    The spans table grows with the corpus, so it is never broadcast. A small test run therefore uses the same query plan
    as a full-scale run.
    """
    joined_df = df.join(merged_df.hint("merge"), list(keys), "left")
    return joined_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def slices_outside_spans(items: Sequence, spans: Sequence[dict]) -> list[Sequence]:
    """Return the slices of ``items`` before, between and after ``spans``, which must be sorted and disjoint."""
    bounds = [
        0,
        *[bound for span in spans for bound in (span["start"], span["end"])],
        len(items),
    ]
    return [items[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
