"""Test that skewed keys are distributed across tasks without dropping or duplicating rows."""

from pyspark.sql import functions as F

from brewflow.llm.selection import replicate_documents
from brewflow.llm.skew import salted_join
from brewflow.llm.steps import stored
from tests.helpers import assert_rows_equal, settings


def test_salted_join_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(8_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 0, id) AS key"
    )
    key_counts_df = stored(skewed_df.groupBy("key").count())
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, key_counts_df, "key", "count", per_lane=50)
        joined_table = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert joined_table.to_pandas().task.value_counts(normalize=True).max() < 0.25
    assert_rows_equal(
        joined_table.drop_columns("task"), skewed_df.join(key_counts_df, "key")
    )


def test_replicate_documents_deduplicates_skewed_doc_id(spark):
    docs_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(id % 2) AS text", "1 AS count"
    )
    copy_counts_df = spark.createDataFrame(
        [(0, 2), (1, 1), (2, 0)], "doc_id long, copies int"
    )
    baseline_rows = replicate_documents(docs_df.distinct(), copy_counts_df).collect()
    assert sorted(row.doc_id for row in baseline_rows) == [0, 0, 1]
    assert_rows_equal(
        replicate_documents(docs_df, copy_counts_df), list(map(tuple, baseline_rows))
    )
