"""Compare and combine the product table with the files that replace it and the topic that is published from it.

Comparisons stack both sides and aggregate instead of joining them. Nulls then match each other, and a product with
very many rows is reduced before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.operators.columns import union_by_name
from brewflow.operators.lookups import LookupTable
from brewflow.operators.publications import fill_drink_defaults
from brewflow.schemas import DRINK, NUTRIENTS, SERVING


def compute_reload_diff(products: DataFrame, lines: DataFrame) -> DataFrame:
    """The servings that loading the lines would add, remove or give other calories. A serving's last row counts."""
    old = products.select(*SERVING.names, F.col("id"), "calories")
    new = lines.select(*SERVING.names, F.col("line_id"), "calories")
    old_calories = F.max_by("calories", "id")
    new_calories = F.max_by("calories", "line_id")
    change_type = (
        F.when(F.count("id") == 0, "added")
        .when(F.count("line_id") == 0, "removed")
        .when(~old_calories.eqNullSafe(new_calories), "changed")
    )
    compared = (
        union_by_name([old, new])
        .groupBy(*SERVING.names)
        .agg(
            old_calories.alias("old_calories"),
            new_calories.alias("new_calories"),
            change_type.alias("change_type"),
        )
    )
    return compared.filter(F.col("change_type").isNotNull())


def reconcile(products: DataFrame, drinks: DataFrame) -> DataFrame:
    """How often each drink occurs in the table and in the topic, and whether the two agree."""
    sides = union_by_name(
        rows.select(*DRINK.names, F.lit(in_table).alias("in_table"))
        for rows, in_table in ((fill_drink_defaults(products), True), (drinks, False))
    )
    counts = sides.groupBy(*DRINK.names).agg(
        F.count_if(F.col("in_table")).alias("table_rows"),
        F.count_if(~F.col("in_table")).alias("topic_records"),
    )
    table_rows = F.col("table_rows")
    topic_records = F.col("topic_records")
    return counts.withColumn(
        "status",
        F.when(topic_records == 0, "table_only")
        .when(table_rows == 0, "topic_only")
        .when(table_rows == topic_records, "same_count")
        .otherwise("count_differs"),
    )


def build_nutrient_lookup(products: DataFrame) -> LookupTable:
    """For each serving as published, the ``product_id`` and the nutrients of its newest row."""
    servings = fill_drink_defaults(products).dropna(subset=SERVING.names)
    newest = [F.max_by(name, "id").alias(name) for name in NUTRIENTS.names]
    return LookupTable(
        servings.groupBy(*SERVING.names).agg(F.max("id").alias("product_id"), *newest),
        SERVING.names,
    )


def with_nutrients(drinks: DataFrame, nutrients: LookupTable) -> DataFrame:
    """Look each drink up in :func:`serving_nutrients`; without a match the added columns are null."""
    return nutrients.join(drinks, is_last_step=True).select(
        "seq", "calories", "product_id", *NUTRIENTS.names
    )
