"""Spark SQL expressions for strict numeric parsing.

A plain cast is too permissive for validation: it accepts ``" 4"`` as an int, and ``"5d"`` or ``"NaN"`` as a double.
"""

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_decimal(text: str) -> str:
    """Check whether the text is a decimal number such as ``5``, ``.5`` or ``5E-2``."""
    return f"{text} RLIKE r'{_DECIMAL_PATTERN}'"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is infinite or NaN."""
    return f"CASE WHEN abs(double({number})) < double('Infinity') THEN {number} END"


def parse_int(text: str) -> str:
    """Parse digits with an optional sign as a 32-bit integer. Return null on invalid input or overflow."""
    return (
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS INT) END"
    )


def parse_double(text: str) -> str:
    """Parse a decimal number as a double. Return null if it is invalid or non-finite."""
    return f"CASE WHEN {is_decimal(text)} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"
