"""Column expressions shared by the jobs; all are built-in Spark functions."""

from reviewlens.functions.landing import (
    field_at,
    is_decimal_text,
    is_int32_text,
    split_fields,
)
from reviewlens.functions.listing import (
    category_list,
    city_key,
    null_if_missing,
    normalized_city,
)
from reviewlens.functions.text import decoded_text, text_length
from reviewlens.functions.time import (
    epoch_seconds,
    iso_utc,
    utc_timestamp,
    utc_year,
)

__all__ = [
    "category_list",
    "city_key",
    "decoded_text",
    "epoch_seconds",
    "field_at",
    "is_decimal_text",
    "is_int32_text",
    "iso_utc",
    "normalized_city",
    "null_if_missing",
    "split_fields",
    "text_length",
    "utc_timestamp",
    "utc_year",
]
