"""Column expressions shared by the operators; all are built-in Spark functions."""

from sparkmine.functions.numeric import (
    ERROR_BUCKET_LABELS,
    clamp,
    error_bucket,
    rounded_abs_error,
    saturating_int,
)
from sparkmine.functions.parsing import is_blank, is_decimal, parse_amount, parse_decimal
from sparkmine.functions.render import csv_field, double_text, itemset_text, plain_text

__all__ = [
    "ERROR_BUCKET_LABELS",
    "clamp",
    "csv_field",
    "double_text",
    "error_bucket",
    "is_blank",
    "is_decimal",
    "itemset_text",
    "parse_amount",
    "parse_decimal",
    "plain_text",
    "rounded_abs_error",
    "saturating_int",
]
