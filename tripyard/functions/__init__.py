"""Column expressions: text forms, fingerprints and casts."""

from tripyard.functions.casts import cast_columns, coerce_timestamps, null_missing_tokens
from tripyard.functions.text import (
    concat_text,
    double_text,
    file_month,
    md5_hex,
    monthly_filename,
    null_to_empty,
    row_fingerprint,
    source_file_name,
    timestamp_text,
)

__all__ = [
    "cast_columns", "coerce_timestamps", "null_missing_tokens", "concat_text",
    "double_text", "file_month", "md5_hex", "monthly_filename", "null_to_empty",
    "row_fingerprint", "source_file_name", "timestamp_text",
]
