"""Column expressions shared by the operators."""

from areapulse.functions.columns import (
    blank,
    bucket_right_closed,
    exact_flag,
    lenient_flag,
    month_from_text,
    month_start,
    parse_incident_time,
    shift_months,
    text_blank,
    trimmed_double,
    trimmed_int,
    unit_hash,
)

__all__ = [
    "blank",
    "bucket_right_closed",
    "exact_flag",
    "lenient_flag",
    "month_from_text",
    "month_start",
    "parse_incident_time",
    "shift_months",
    "text_blank",
    "trimmed_double",
    "trimmed_int",
    "unit_hash",
]
