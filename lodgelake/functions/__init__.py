"""Column expressions: parsing of dirty text, date stamps, labels and hash splits."""

from lodgelake.functions.labels import holdout_flag, label_reserved, label_sentiment
from lodgelake.functions.parsing import (
    month_start,
    parse_money,
    parse_number,
    parse_percent,
    review_day,
    zero_fill,
)

__all__ = [
    "holdout_flag", "label_reserved", "label_sentiment", "month_start", "parse_money",
    "parse_number", "parse_percent", "review_day", "zero_fill",
]
