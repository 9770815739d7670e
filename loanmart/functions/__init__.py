"""Column functions: text cleaning, typed parsing, id formats and clocks."""

from loanmart.functions.text import blank_to_null, clean_text, trimmed, utc_wall_time
from loanmart.functions.parse import (
    parse_clean,
    parse_date,
    parse_money,
    parse_rate,
    parse_whole,
    PARSERS,
    is_unparsable,
    unparsable_clean,
)

__all__ = [
    "blank_to_null",
    "clean_text",
    "parse_clean",
    "unparsable_clean",
    "trimmed",
    "utc_wall_time",
    "parse_date",
    "parse_money",
    "parse_rate",
    "parse_whole",
    "PARSERS",
    "is_unparsable",
]
