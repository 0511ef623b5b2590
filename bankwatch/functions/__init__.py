"""Column-level helpers shared by all jobs; every one is a built-in Spark expression."""

from bankwatch.functions.scalars import (
    DELETED,
    LIVE,
    OPEN_END,
    amount_is_valid,
    feed_of_file,
    file_date,
    full_name,
    minutes_between,
    null_safe_differs,
    parse_amount,
    parse_trans_date,
    trim_outer,
)

__all__ = [
    "DELETED", "LIVE", "OPEN_END", "amount_is_valid", "feed_of_file", "file_date",
    "full_name", "minutes_between", "null_safe_differs", "parse_amount",
    "parse_trans_date", "trim_outer",
]
