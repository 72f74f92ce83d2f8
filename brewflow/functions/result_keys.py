"""Build and parse the keys of windowed results: ``{product}@{start}`` and ``{type}_{start}_{end}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_MS_PATTERN = "([0-9]{1,13})"


def build_product_window_key(product: Column, window_start: Column) -> Column:
    return F.concat(product, F.lit("@"), window_start.cast("string"))


def extract_product(key: Column) -> Column:
    """Extract the product name, which is everything before the first ``@``."""
    return F.substring_index(key, "@", 1)


def extract_window_start(key: Column) -> Column:
    """Parse the second ``@``-delimited segment as epoch milliseconds. Return null unless it is 1 to 13 digits."""
    return F.regexp_extract(key, rf"\A[^@]*+@{_EPOCH_MS_PATTERN}(?:@|\z)", 1).try_cast(
        "long"
    )


def extract_trailing_epoch_ms(key: Column) -> Column:
    """Extract the trailing epoch milliseconds from a window or session key. Return null for other keys."""
    return F.regexp_extract(key, rf"[@_]{_EPOCH_MS_PATTERN}\z", 1).try_cast("long")
