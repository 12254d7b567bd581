"""Column expressions shared by the operators. All are built-in Spark expressions (no UDFs)."""

from tidewater.functions.text import (
    drop_one_trailing_cr,
    month_label,
    is_month_label,
    space_tokens,
    split_once,
    whitespace_words,
)
from tidewater.functions.numbers import strict_int, digits_count
from tidewater.functions.jsonmaps import (
    has_type,
    json_object_map,
    last_wins,
    parse_json,
)
