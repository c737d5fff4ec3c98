"""Column expressions used across the library."""

from panelkit.functions.text import (
    ascii_fold,
    coerce_int,
    decode_entities,
    html_text,
    normalize_name,
    parse_currency,
    parse_whole_number,
    season_end_year,
    snake_lower,
    strip_after_comma,
    strip_name_punctuation,
    strip_skipped_markup,
    strip_tags,
)

__all__ = [
    "ascii_fold",
    "coerce_int",
    "decode_entities",
    "html_text",
    "normalize_name",
    "parse_currency",
    "parse_whole_number",
    "season_end_year",
    "snake_lower",
    "strip_after_comma",
    "strip_name_punctuation",
    "strip_skipped_markup",
    "strip_tags",
]
