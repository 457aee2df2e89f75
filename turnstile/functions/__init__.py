"""Column helpers shared by the jobs. All are built-in Spark expressions."""

from turnstile.functions.dates import (
    date_prefix, lenient_iso_date, multi_format_date, iso_instant, day_name, weekend_flag,
)
from turnstile.functions.text import (
    opponent_of, decimal_comma, glob_regex, base_name, strip_gz, money_text, signed_money_text, difference_text,
    french_month, sentence_case, joined_ids,
)

__all__ = [
    "date_prefix", "lenient_iso_date", "multi_format_date", "iso_instant", "day_name",
    "weekend_flag", "opponent_of", "decimal_comma", "glob_regex", "base_name", "strip_gz",
    "money_text", "signed_money_text", "difference_text", "french_month", "sentence_case", "joined_ids",
]
