"""Parsing of the dirty text columns of the listings and review feeds.

All functions return Catalyst expressions, so they run inside whole-stage code
generation and never raise on bad input, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar day written YYYY-MM-DD.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_money(c: str | Column) -> Column:
    """Money text such as ``$1,250.00`` or `` 85.00 `` as a double; ``$`` and junk give NULL."""
    return parse_number(F.regexp_replace(_col(c), r"[$,]", ""))


def parse_percent(c: str | Column) -> Column:
    """Percent text such as ``96%`` or ``100 %`` as the number 96.0 or 100.0; ``N/A`` gives NULL."""
    return parse_number(F.regexp_replace(_col(c), r"[% ]", ""))


def zero_fill(c: str | Column) -> Column:
    """NULL and NaN become 0 (the silver convention for unknown numbers)."""
    v = _col(c)
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def review_day(c: str | Column) -> Column:
    """The review day when the text is a real calendar date written YYYY-MM-DD after
    trimming spaces; NULL for empty, other layouts (``YYYY/MM/DD``, ``DD/MM/YYYY``) and
    impossible days such as ``2019-02-30``."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def month_start(day: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")
