"""Column expressions used across the jobs; all are built-in Spark functions."""

from starmart.functions.dates import date_attributes, date_key, parse_date_strict
from starmart.functions.numeric import mean_from_sum, mean_rating, percent
from starmart.functions.text import (decode_latin1, header_id, is_digits, split_all, split_bounded,
                                     strip_ws, to_int)

__all__ = [
    "date_attributes", "date_key", "parse_date_strict",
    "mean_from_sum", "mean_rating", "percent",
    "decode_latin1", "header_id", "is_digits", "split_all", "split_bounded",
    "strip_ws", "to_int",
]
