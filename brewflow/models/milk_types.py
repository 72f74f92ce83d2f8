"""Predict the milk type from nutrition values, for servings whose missing milk code would be routed as no milk."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.functions.drinks import MILK_TYPES, milk_type
from brewflow.functions.numbers import finite_or_null
from brewflow.models.features import feature_vector
from brewflow.schemas import NUTRIENTS

# Rows whose id is a multiple of this are held out from training for evaluation.
HOLDOUT_MODULUS = 5

# (numerator, denominator) pairs. Ratios predict milk type better than absolute amounts.
_RATIOS = (
    ("saturated_fat_g", "total_fat_g"),
    ("cholesterol_mg", "total_fat_g"),
    ("cholesterol_mg", "saturated_fat_g"),
    ("total_fat_g", "serv_size_m_l"),
    ("saturated_fat_g", "serv_size_m_l"),
    ("cholesterol_mg", "serv_size_m_l"),
    ("sodium_mg", "serv_size_m_l"),
)

# Sentinel for missing values. It is below all valid values, so a tree split can isolate it.
_MISSING_VALUE = -1


def train(products: DataFrame) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree on rows with a milk code, excluding the holdout set. Return None if there are none."""
    train_df = products.filter(F.col("milk").isNotNull() & ~_is_held_out())
    if train_df.isEmpty():
        return None
    label = (
        (F.array_position(F.lit(list(MILK_TYPES)), milk_type(F.col("milk"))) - 1)
        .cast("double")
        .alias("label")
    )
    tree = DecisionTreeClassifier(maxDepth=7, maxBins=64, minInstancesPerNode=2, seed=0)
    return tree.fit(train_df.select(label, _features()))


def predict(
    products: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    """Return ``id``, the known ``milk_type`` and ``predicted_milk_type`` (null without a model) for every row."""
    features_df = products.select(
        "id", milk_type(F.col("milk")).alias("milk_type"), _features()
    )
    scored = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", F.lit(None))
    )
    predicted = F.get(F.lit(list(MILK_TYPES)), F.col("prediction").cast("int"))
    return scored.select("id", "milk_type", predicted.alias("predicted_milk_type"))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the holdout row count and accuracy for each milk type."""
    holdout_df = predictions.filter(F.col("milk_type").isNotNull() & _is_held_out())
    is_correct = (F.col("milk_type") == F.col("predicted_milk_type")).cast("int")
    return holdout_df.groupBy("milk_type").agg(
        F.count("*").alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    )


def classify_milk_types(products: DataFrame, output_dir: str) -> DataFrame:
    """Train a model, save it and its holdout accuracy to ``output_dir``, and return the predictions."""
    model = train(products)
    predictions = predict(products, model)
    if model:
        model.save(f"{output_dir}/milk_type_model")
        held_out_accuracy(predictions).write.json(f"{output_dir}/milk_type_accuracy")
    return predictions


def _is_held_out() -> Column:
    return F.col("id") % HOLDOUT_MODULUS == 0


def _features() -> Column:
    amounts = ["whip", "serv_size_m_l", "calories", *NUTRIENTS.names]
    ratios = [
        f"try_divide({numerator}, {denominator})" for numerator, denominator in _RATIOS
    ]
    return feature_vector(
        [
            F.expr(f"coalesce({finite_or_null(value)}, {_MISSING_VALUE})")
            for value in amounts + ratios
        ]
    )
