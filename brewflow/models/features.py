"""Feature preparation for the product models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.functions.numbers import finite_or_null


def filter_complete_rows(products: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which all the given columns are finite numbers."""
    return products.filter(
        " AND ".join(f"{finite_or_null(name)} IS NOT NULL" for name in columns)
    )


def feature_vector(columns: Sequence[Column]) -> Column:
    return array_to_vector(
        F.array(*[column.cast("double") for column in columns])
    ).alias("features")
