"""Column expressions shared by the jobs. All run inside the JVM; none is a Python UDF."""

from sparkfolio.functions.scalars import (
    alert_message,
    date_label,
    date_only,
    first_present,
    format_amount,
    move_signal,
    recode,
    signed_trade,
    decimal_number,
    dollars,
    is_blank,
    is_email,
    is_json,
    is_url,
    move_arrow,
    normalize_symbol,
    parse_date_label,
    parse_timestamp,
    part_from_right,
    percent,
    recode_yes_no,
    rounded_move,
    split_first,
    whole_number,
)

__all__ = [
    "alert_message", "date_label", "date_only", "decimal_number", "dollars", "is_blank", "is_email", "is_json", "is_url",
    "move_arrow", "normalize_symbol", "parse_date_label", "parse_timestamp", "part_from_right",
    "percent", "recode_yes_no", "rounded_move", "split_first", "whole_number", "first_present",
    "format_amount", "move_signal", "recode", "signed_trade",
]
