"""Split semicolon-delimited lines into fields, for checks that need the actual field count."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

SEPARATOR = ";"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    return regexp_replace(line, r"\A\x{FEFF}", "")


def split_fields(line: Column) -> Column:
    """Split a line into an array of strings. Double-quoted fields may contain separators and are unquoted."""

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    pattern = lit(f"({_QUOTED_FIELD_PATTERN}|[^{SEPARATOR}]*+){SEPARATOR}")
    quoted_fields = regexp_extract_all(concat(line, lit(SEPARATOR)), pattern, 1)
    return when(line.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(line, SEPARATOR)
    )


def field_at(fields: str, index: str | int) -> str:
    """Return a SQL expression for the field at a zero-based index; null if it is empty or out of range."""
    return f"nullif(get({fields}, {index}), '')"
