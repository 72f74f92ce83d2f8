"""Spark SQL expressions that split individual CSV lines and cast their fields.

Spark's CSV reader silently repairs malformed quoting and skips blank lines. A load has to report both,
so lines are read as text and parsed here.
"""

from pyspark.sql.types import DataType

from brewflow.functions.numbers import parse_double, parse_int
from brewflow.schemas import DOUBLE, INT, TEXT

# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_line(line: str) -> str:
    """Split a line into raw fields, preserving quotes. Return null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_VALID_LINE_PATTERN}' THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),')
    END"""


def unquote(field: str) -> str:
    return f"""CASE
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def cast_field(text: str, data_type: DataType) -> str:
    """Cast an unquoted field to ``data_type``, or return null if invalid. Only doubles may be padded with spaces."""
    return {TEXT: text, INT: parse_int(text), DOUBLE: parse_double(f"trim({text})")}[
        data_type
    ]
