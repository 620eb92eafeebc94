"""Column functions for rating scores and rating times.

Scores arrive as text. Reports read the text as a number with surrounding
spaces ignored: unreadable text gives null and ``NaN`` gives NaN, with no range
check. Quality checks and profiles use the stricter notion of a valid score.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten valid scores: half stars from 0.5 to 5.0.
VALID_SCORES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Valid rating times: 1995-01-01 up to but not including 2027-01-01 UTC.
VALID_TIME_START = int(_dt.datetime(1995, 1, 1, tzinfo=_dt.timezone.utc).timestamp())
VALID_TIME_END = int(_dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc).timestamp())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_number(rating: str | Column) -> Column:
    """The rating text read as a double; null when unreadable, NaN for ``NaN``."""
    return F.trim(_col(rating)).try_cast("double")


def is_valid_score(score: str | Column) -> Column:
    """True when a numeric score is one of the ten half-star values."""
    s = _col(score)
    return F.coalesce(s.isin(VALID_SCORES), F.lit(False))


def valid_score(rating: str | Column) -> Column:
    """The rating text as a number when it is a valid score, else null."""
    s = score_number(rating)
    return F.when(is_valid_score(s), s)


def is_valid_time(ts: str | Column) -> Column:
    """True when epoch seconds lie in the valid rating period."""
    t = _col(ts)
    return F.coalesce((t >= VALID_TIME_START) & (t < VALID_TIME_END), F.lit(False))


def epoch_date(ts: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ts) / 86400).cast("int"))


def epoch_month(ts: str | Column) -> Column:
    """UTC calendar month of epoch seconds as ``YYYY-MM`` text."""
    return F.date_format(epoch_date(ts), "yyyy-MM")


def epoch_year(ts: str | Column) -> Column:
    """UTC year of epoch seconds."""
    return F.year(epoch_date(ts))


def epoch_timestamp(ts: str | Column) -> Column:
    """Epoch seconds as a timestamp instant."""
    return F.timestamp_seconds(_col(ts))
