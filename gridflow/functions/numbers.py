"""Strict number parsing. Spark's casts alone would accept surrounding whitespace, `1d`, `0x1p3` and the like.

These functions take and return SQL expression strings. They are applied to dozens of fields at once, and using SQL
builds such a projection in one JVM call instead of thousands.
"""

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d++)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"if({expr} RLIKE r'{pattern}', try_cast({expr} AS {data_type}), NULL)"


def parse_integer(expr: str, data_type: str = "int") -> str:
    """Parse digits with an optional sign as an `int` or `bigint`; null for any other input and on overflow."""
    return _cast_if_matches(expr, _INTEGER_PATTERN, data_type)


def is_decimal(expr: str) -> str:
    """Return a SQL predicate that matches numbers with an optional decimal point and exponent."""
    return f"{expr} RLIKE r'{_DECIMAL_PATTERN}'"


def parse_decimal(expr: str) -> str:
    return _cast_if_matches(expr, _DECIMAL_PATTERN, "double")


def parse_plain_decimal(expr: str) -> str:
    """Parse digits with an optional sign and fraction as a double; null for input such as `ND`, `2,5` or `1e3`."""
    return _cast_if_matches(expr, _PLAIN_DECIMAL_PATTERN, "double")


def parse_as(expr: str, data_type: str) -> str:
    """Parse a field as a `string`, `double`, `int` or `bigint`; null if it is invalid for that type."""
    if data_type == "string":
        return expr
    return (
        parse_decimal(expr) if data_type == "double" else parse_integer(expr, data_type)
    )


def double_literal(value: float | None) -> str:
    """Return a full-precision SQL double literal. Infinities and NaN are supported."""
    return "double(NULL)" if value is None else f"double('{value!r}')"
