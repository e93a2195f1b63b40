"""Text-shape tests shared by the validation profiles.

Patterns are anchored with ``\\z`` because Java's ``$`` also matches before a
trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
PLAIN_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
SIGNED_INT_TEXT = r"^-?[0-9]+\z"
UNSIGNED_INT_TEXT = r"^[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def has_visible_char(c: Column) -> Column:
    """Non-null and holding a character other than a plain space."""
    return c.isNotNull() & c.rlike("[^ ]")


def strict_date(c: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar date, else null."""
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def strict_date_or_datetime(c: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` (24-hour) naming a real
    date and time; the time is dropped.  Anything else is null."""
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd")).when(
        c.rlike(DATE_TIME_TEXT),
        F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))),
    )
