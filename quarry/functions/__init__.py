"""Column-to-Column functions: text cleaning, number parsing and money rounding."""

from quarry.functions.numeric import (
    parse_decimal,
    parse_integer,
    round_cents,
    round_cents_decimal,
    round_half_up,
)
from quarry.functions.text import (
    STOP_WORDS,
    code_points,
    is_all_digits,
    is_blank,
    is_not_blank,
    is_stop_word,
    lowercase,
    split_on_space,
    strip_punctuation,
    trim_control,
)

__all__ = [
    "STOP_WORDS", "code_points", "is_all_digits", "is_blank", "is_not_blank", "is_stop_word",
    "lowercase", "parse_decimal", "parse_integer", "round_cents", "round_cents_decimal",
    "round_half_up", "split_on_space", "strip_punctuation", "trim_control",
]
