"""Validate product CSV lines and parse them into typed columns.

Input columns are ``line_id``, ``file_id``, ``line_no`` and ``line_text``; see :mod:`brewflow.sources.csv_files`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewflow.functions.csv_fields import cast_field, split_line, unquote
from brewflow.operators.columns import with_row_assertion, with_columns_evaluated_once
from brewflow.operators.decoding import OK
from brewflow.operators.lookups import LookupTable
from brewflow.schemas import PRODUCT, TEXT

# Maximum lengths of the product table's text columns, in code points.
TEXT_LIMITS = {"product_name": 255, "size": 50}


def parse_lines(
    lines: DataFrame, for_table: bool = False, strict: bool = False
) -> DataFrame:
    """Return one row per data line with its ``status``, ``bad_field`` and the 15 product columns.

    The status is ``malformed`` for invalid quoting or too few fields, ``bad_number`` for an unparseable number,
    ``too_long`` for text over the column limit (only checked with ``for_table``), and otherwise ``ok``. Invalid lines
    keep their ``line_text`` and have null product columns. In strict mode, an invalid line fails the query with an
    error that identifies it.
    """
    split_df = lines.filter("line_no <> 1").selectExpr(
        "*", f"{split_line('line_text')} AS _fields"
    )
    raw_fields = {
        name: f"get(_fields, {index})" for index, name in enumerate(PRODUCT.names)
    }
    unquoted = split_df.selectExpr(
        "*", *[f"{unquote(field)} AS _{name}" for name, field in raw_fields.items()]
    )
    casts = {
        field.name: cast_field(f"_{field.name}", field.dataType) for field in PRODUCT
    }
    typed = with_columns_evaluated_once(
        unquoted,
        {"_malformed": f"_fields IS NULL OR size(_fields) < {len(PRODUCT)}", **casts},
    )

    error_cases = [
        f"WHEN {field.name} IS NULL THEN '{field.name}'"
        for field in PRODUCT
        if field.dataType != TEXT
    ]
    if for_table:
        error_cases += [
            f"WHEN length({name}) > {limit} THEN '{name}'"
            for name, limit in TEXT_LIMITS.items()
        ]
    validated = typed.selectExpr(
        "*", f"CASE WHEN _malformed THEN NULL {' '.join(error_cases)} END AS bad_field"
    ).withColumn(
        "status",
        F.when(F.col("_malformed"), "malformed")
        .when(F.col("bad_field").isin(*TEXT_LIMITS), "too_long")
        .when(F.col("bad_field").isNotNull(), "bad_number")
        .otherwise(OK),
    )

    parsed = validated.selectExpr(
        "line_id",
        "file_id",
        "line_no",
        f"if(status = '{OK}', NULL, line_text) AS line_text",
        "status",
        "bad_field",
        *[f"if(status = '{OK}', {name}, NULL) AS {name}" for name in PRODUCT.names],
    )
    if not strict:
        return parsed
    message = F.format_string(
        "Invalid line %d of file %s (%s): %s",
        "line_no",
        "file_id",
        format_parse_error(),
        "line_text",
    )
    return with_row_assertion(
        parsed, F.col("status") != OK, message, ["status", *PRODUCT.names]
    )


def format_parse_error() -> Column:
    """Format a line's parse error, such as ``bad_number in milk``."""
    return F.concat_ws(" in ", "status", "bad_field")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the location, raw text and error details of each invalid line."""
    return parsed.filter(F.col("status") != OK).select(
        "file_id", "line_no", "line_text", "status", "bad_field"
    )


def get_lines_from_valid_files(parsed: DataFrame) -> DataFrame:
    """Return ``line_id`` and the product columns from files with no invalid lines. ``parsed`` is read twice."""
    rejected_files = LookupTable(
        get_invalid_lines(parsed).select("file_id").distinct(), ["file_id"]
    )
    return rejected_files.join(
        parsed.select("file_id", "line_id", *PRODUCT.names), "left_anti"
    ).drop("file_id")


def summarize_file_validation(parsed: DataFrame) -> DataFrame:
    """Report whether each file with data lines is loadable, and count its invalid lines by error type."""
    status = F.col("status")
    return parsed.groupBy("file_id").agg(
        F.bool_and(status == OK).alias("is_loadable"),
        F.count("*").alias("data_lines"),
        *[
            F.count_if(status == error).alias(f"{error}_lines")
            for error in ("malformed", "bad_number", "too_long")
        ],
        F.min(F.when(status != OK, F.col("line_no"))).alias("first_bad_line_no"),
    )
