"""Column functions: score parsing, time bucketing, tag splitting, title parsing."""

from reelscope.functions.scores import (
    VALID_SCORES,
    VALID_TIME_END,
    VALID_TIME_START,
    epoch_date,
    epoch_month,
    epoch_timestamp,
    epoch_year,
    is_valid_score,
    is_valid_time,
    score_number,
    valid_score,
)
from reelscope.functions.tags import distinct_tags, explode_tags, split_tags

__all__ = [
    "VALID_SCORES", "VALID_TIME_END", "VALID_TIME_START", "epoch_date",
    "epoch_month", "epoch_timestamp", "epoch_year", "is_valid_score",
    "is_valid_time", "score_number", "valid_score", "distinct_tags",
    "explode_tags", "split_tags",
]
