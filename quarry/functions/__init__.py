"""Column expressions used across the jobs.  Every function maps Columns to a Column and runs
inside Spark's generated code; none is a Python UDF."""

from quarry.functions.text import (
    col_ref,
    first_token,
    is_ascii_digits,
    month_number,
    null_sentinel,
    strip_inline_tags_in,
    strip_ws,
    truncate_text,
)
from quarry.functions.numeric import (
    coerce_whole_number,
    nan_to_null,
    number_or_null,
    parse_thousands,
    whole_number_or_null,
)
from quarry.functions.timing import elapsed_seconds

__all__ = [
    "col_ref",
    "coerce_whole_number",
    "elapsed_seconds",
    "first_token",
    "is_ascii_digits",
    "month_number",
    "nan_to_null",
    "number_or_null",
    "null_sentinel",
    "parse_thousands",
    "strip_inline_tags_in",
    "strip_ws",
    "truncate_text",
    "whole_number_or_null",
]
