"""Small helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add expensive SQL expressions as columns, evaluating each once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would reparse a payload
    for every predicate on its fields. It does not push filters through a generator.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def explode_mappings(*mappings: Mapping[str, Column]) -> Column:
    """Return a generator that explodes each row into one row per mapping. All mappings must name the same columns."""
    structs = [
        F.struct(*[column.alias(name) for name, column in columns.items()])
        for columns in mappings
    ]
    return F.inline(F.array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_row_assertion(
    df: DataFrame, is_invalid: Column, message: Column, guarded_cols: Iterable[str]
) -> DataFrame:
    """Fail the query with ``message`` on the first invalid row.

    The check is also embedded in ``guarded_cols``, so a downstream filter on them cannot silently drop the row.
    """
    error = F.raise_error(message)
    checked = df.filter(F.when(is_invalid, error).otherwise(True))
    return checked.withColumns(
        {
            name: F.when(is_invalid, error).otherwise(F.col(name))
            for name in guarded_cols
        }
    )
