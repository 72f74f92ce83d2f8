"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve their
input columns, so extra columns pass through regardless of name. Texts of any length are processed without truncation,
nulls in ``lang`` and ``source`` are preserved, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.llm.decontamination import find_contamination
from brewflow.llm.plans import (
    build_production_mix,
    build_production_shards,
    read_benchmark,
    read_documents,
)
from brewflow.llm.quality import clean_lines
from brewflow.llm.selection import replicate_documents
from brewflow.llm.sharding import write_shards
from brewflow.llm.simhash import find_near_duplicate_groups
from brewflow.llm.steps import stored
from brewflow.session import build_session


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents that pass the quality rules, with failing lines removed and ``n_chars`` recomputed.

    Null and empty texts are rejected. Duplicate rows and rows with a null id are evaluated like any other row.
    """
    valid_docs = clean_lines(docs.select("text", F.struct("*").alias("row"))).filter(
        "kept"
    )
    cleaned_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return valid_docs.select(
        *[
            cleaned_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row, with the smallest id, per near-duplicate group.

    Texts with no words form a single group. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return replicate_documents(docs, canonical_ids.withColumn("copies", F.lit(1)))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents that share no word n-gram with the benchmark.

    Null and empty texts are kept. Rows with the same id, including a null id, are kept or dropped together.
    """
    contamination = find_contamination(docs, read_benchmark(spark, sf_dir))
    contaminated_ids = stored(
        contamination.filter("contaminated").select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, returning zero, one or two copies of each with its original id.

    A null source is treated like any other source. Each duplicate row is sampled, and rows with a null id are dropped.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return replicate_documents(docs_with_id, build_production_mix(docs_with_id))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it. Manifest columns overwrite input columns of the same name.

    Duplicate rows and rows with nulls each get their own slot.
    """
    return build_production_shards(docs)


STAGES = [
    ("quality_rules", keep_clean),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take a data folder's documents through all stages, each written under ``spark.checkpoint.dir`` and read back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        write_shards(run(spark, args.data_dir), args.output, position="slot")


if __name__ == "__main__":
    main()
