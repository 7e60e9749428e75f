"""Column-to-column expressions: parsing of locale text and handling of labels."""

from areastats.functions.labels import (
    column_name,
    composite_label,
    empty_to_null,
    finest_label,
    location_codes,
    normalize_age_band,
    recode,
    slice_text,
    strip_accents,
)
from areastats.functions.parsing import (
    is_locale_number,
    is_missing_text,
    is_numeric,
    local_to_utc,
    parse_count,
    parse_decimal,
    parse_month,
    parse_quarter,
    to_integer,
    zero_pad,
)

__all__ = [
    "column_name",
    "composite_label",
    "empty_to_null",
    "finest_label",
    "is_locale_number",
    "is_missing_text",
    "is_numeric",
    "local_to_utc",
    "location_codes",
    "normalize_age_band",
    "parse_count",
    "parse_decimal",
    "parse_month",
    "parse_quarter",
    "recode",
    "slice_text",
    "strip_accents",
    "to_integer",
    "zero_pad",
]
