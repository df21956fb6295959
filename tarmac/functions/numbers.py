"""Strict number parsing of feed text.

Spark's own string casts are lenient: they trim spaces, accept a trailing
``d``/``f`` and turn ``1e999`` into infinity. Feed fields must parse only when
the whole text is a number, so each parse is guarded by an anchored pattern
(``\\A`` ... ``\\z``; ``$`` would also match before a final newline) and
``try_cast`` supplies the value, giving NULL on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns for integer and decimal-or-exponent numbers.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
FLOAT_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Signed 64-bit integer when the whole text is ``[+-]?[0-9]+``, else NULL.

    ``'+12'`` gives 12 and ``'-007'`` gives -7; padded text, fractions,
    exponents, ``''`` and values beyond 64 bits give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("long"))


def parse_double(c) -> Column:
    """Nearest finite double when the whole text is a plain decimal number.

    ``'.5'``, ``'5.'`` and ``'1e3'`` parse; padded text, ``NaN``,
    ``Infinity``, ``'1e999'`` (overflow), ``'1.5d'`` and decimal commas give
    NULL. There is no range check.
    """
    c = _col(c)
    value = c.try_cast("double")
    finite = F.abs(value) != F.lit(float("inf"))
    return F.when(c.rlike(FLOAT_PATTERN) & finite, value)


def int_warning(c) -> Column:
    """True when an integer field holds text that does not parse."""
    c = _col(c)
    return (c != F.lit("")) & parse_int(c).isNull()


def double_warning(c) -> Column:
    """True when a decimal field holds text that does not parse."""
    c = _col(c)
    return (c != F.lit("")) & parse_double(c).isNull()
