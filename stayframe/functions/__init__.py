"""Column expressions used across operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from stayframe.functions.columns import (
    any_not_null,
    indicator,
    is_blank,
    is_decimal_text,
    is_whole_number_text,
    latest_key,
    earliest_key,
    parse_age,
    strip_ws,
    text_to_number,
)

__all__ = [
    "any_not_null",
    "indicator",
    "is_blank",
    "is_decimal_text",
    "is_whole_number_text",
    "latest_key",
    "earliest_key",
    "parse_age",
    "strip_ws",
    "text_to_number",
]
