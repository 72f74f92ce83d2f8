"""Run the corpus operators with production settings on the ``documents`` and ``benchmark`` tables of a data directory.

Text and list outputs are reported as SHA-256 digests, so that runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.llm.decontamination import find_contamination
from brewflow.llm.language_id import fit_languages, identify_languages
from brewflow.llm.line_dedup import remove_shared_blocks
from brewflow.llm.mixing import sample_mixture, cyclic_weights, word_count
from brewflow.llm.quality import LINE_REJECT_REASONS, clean_lines
from brewflow.llm.sharding import SlotMapStore, assign_shards, text_checksum
from brewflow.llm.simhash import find_near_duplicate_groups
from brewflow.llm.steps import to_utf8_bytes
from brewflow.llm.substring_dedup import remove_repeated_words
from brewflow.llm.suffix_dedup import remove_repeated_bytes
from brewflow.sources.dataset import table_path
from brewflow.storage import create_scratch_folder

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
LANGUAGE_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Sample the number of copies of each document for a mixture of 1.5 times the corpus word count."""
    return sample_mixture(
        docs, word_count(), cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )


def build_production_shards(docs: DataFrame) -> DataFrame:
    """Assign documents to shards of similar byte size using a new slot map. ``slot`` is the position within the shard.

    ``law`` names the balancing strategy. With ``bytes``, a document's shard after adding more shards depends on all the
    other documents, so ``grown_shard`` is null.
    """
    spark = docs.sparkSession
    slot_map = SlotMapStore(spark, create_scratch_folder(spark, "slot-maps")).rebalance(
        docs, SHARDS
    )
    # Compute the checksum first, so the text column is pruned before the shuffle if the caller does not select it.
    sharded = assign_shards(docs.withColumn("text_crc32", text_checksum()), slot_map)
    manifest_cols = {
        "slot": F.col("position"),
        "law": F.lit("bytes"),
        "grown_shard": F.lit(None).cast("int"),
    }
    return sharded.withColumns(manifest_cols).drop("position")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and removal statistics from line-level cleaning."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_cols = [
        *[f"n_{reason}_lines" for reason in LINE_REJECT_REASONS],
        "lost_share",
    ]
    digest = F.sha2("clean_text", 256).alias("clean_sha256")
    cleaned = clean_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols, digest
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(to_utf8_bytes("doc_id")) % LANGUAGE_FOLDS == 0
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which benchmark items match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and return per-document statistics."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that align with earlier documents, and return per-document statistics."""
    return remove_shared_blocks(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("spans").cast("long").alias("n_blocks"),
        F.size("partner_ids").cast("long").alias("n_partners"),
        F.array_min("partner_ids").alias("first_partner_id"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every word 13-gram that occurs in an earlier document, and return per-document statistics."""
    deduped = remove_repeated_words(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for 24 shards of similar byte size: each document's shard assignment, size and checksum."""
    manifest_cols = [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "virtual_slot",
        "map_version",
    ]
    return build_production_shards(read_documents(spark, data_dir)).select(
        *manifest_cols
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count across all its copies, along with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix = build_production_mix(read_documents(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
