"""Business rules for classifying drinks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CALORIE_THRESHOLD = 200

# Milk codes with a dedicated type; all other codes map to "other milk".
NO_MILK_CODE = 0
COCONUT_MILK_CODE = 5
MILK_TYPES = (NO_MILK, COCONUT_MILK, OTHER_MILK) = (
    "no_milk",
    "coconut_milk",
    "other_milk",
)


def milk_type(milk_code: Column) -> Column:
    """Map a milk code to its milk type. Return null for a null code."""
    return (
        F.when(milk_code == NO_MILK_CODE, NO_MILK)
        .when(milk_code == COCONUT_MILK_CODE, COCONUT_MILK)
        .when(milk_code.isNotNull(), OTHER_MILK)
    )


def is_high_calorie(calories: Column, threshold: int = CALORIE_THRESHOLD) -> Column:
    """Check whether a drink's calories are strictly above the threshold."""
    return calories > threshold


def is_high_band(calories: Column, threshold: int = CALORIE_THRESHOLD) -> Column:
    """Check whether a nutrition reading's calories are at or above the threshold."""
    return calories >= threshold
