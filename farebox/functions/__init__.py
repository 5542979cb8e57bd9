"""Column expressions used across the pipelines; all run inside the JVM."""

from farebox.functions.scalar import (
    date_of,
    decode_json,
    duration_seconds,
    encode_json,
    file_period,
    format_timestamp,
    is_json_object,
    nan_to_null,
    parse_integer_text,
    parse_timestamp,
    period_labels,
    replace_text,
    round_half_up,
    round_hours,
    surrogate_key,
    year_of,
)
