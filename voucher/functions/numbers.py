"""Decimal-degree text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a fraction alone), and an
# optional exponent.  Nothing else counts as a number: no 'nan', 'inf', comma
# decimals, type suffixes such as '1d', or hexadecimal.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_candidate(c: Column) -> Column:
    """The double of a text that has strict decimal syntax, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def finite(d: Column) -> Column:
    """d unless it is NaN or infinite (for a column computed once upstream)."""
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def finite_decimal(c: Column) -> Column:
    """The double value of a strict decimal text, null unless finite."""
    return finite(decimal_candidate(c))
