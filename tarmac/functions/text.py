"""Text rules of the master table: empty text, case, province, NULL default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Empty text becomes NULL; anything else, a single space included, stays."""
    return F.nullif(_col(c), F.lit(""))


def null_default(c, default: str = " ") -> Column:
    """NULL becomes ``default`` (one space), so it can be compared as text."""
    return F.coalesce(_col(c), F.lit(default))


def _multi_char_upper_table() -> tuple[str, str]:
    """Characters whose full upper case is longer than one character.

    Spark's ``upper`` applies full Unicode case mapping (``'ß'`` becomes
    ``'SS'``, ``'ﬁ'`` becomes ``'FI'``). The master stores the one-character
    upper case instead: such a character keeps itself, or takes its title
    case when that is a single character (``'ᾳ'`` becomes ``'ᾼ'``). The table
    is derived from the Unicode data of the running Python, not typed in.
    Returns the characters and their replacements, position by position.
    """
    sources, targets = [], []
    for code in range(0x80, 0x10000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        if len(ch.upper()) > 1:
            title = ch.title()
            sources.append(ch)
            targets.append(title if len(title) == 1 else ch)
    return "".join(sources), "".join(targets)


_MULTI_SOURCES, _MULTI_TARGETS = _multi_char_upper_table()
_MULTI_CLASS = f"[{_MULTI_SOURCES}]"
_TOKEN_PATTERN = f"({_MULTI_CLASS}|[^{_MULTI_SOURCES}]+)"


def upper_text(c) -> Column:
    """Upper-case one character at a time.

    Text without a multi-character case (nearly all of it) takes Spark's
    ``upper`` directly; the test removes those characters with ``translate``
    (one table lookup per character) and compares. Otherwise the text is cut
    into runs of ordinary characters, upper-cased with ``upper``, and single
    special characters, mapped with ``translate``; all of it stays in JVM
    expressions.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(c, F.lit(_TOKEN_PATTERN), 1)
    mapped = F.transform(
        tokens,
        lambda t: F.when(t.rlike(f"\\A{_MULTI_CLASS}\\z"),
                         F.translate(t, _MULTI_SOURCES, _MULTI_TARGETS))
        .otherwise(F.upper(t)))
    plain = F.translate(c, _MULTI_SOURCES, "") == c
    return F.when(plain, F.upper(c)).otherwise(F.array_join(mapped, ""))


def province_from_region(region, country) -> Column:
    """Region code without its country prefix, cut by the country's length.

    Takes the upper-cased region from character ``length(country) + 2`` on.
    The prefix is not checked and this is not a split on ``-``:
    ``('US', 'US-U-A')`` gives ``'U-A'`` and ``('USA', 'US-PA')`` gives
    ``'A'``. Empty inputs count as NULL; a NULL input or an empty result
    gives NULL.
    """
    region = empty_to_null(region)
    country = empty_to_null(country)
    start = F.length(country) + F.lit(2)
    return F.nullif(F.substr(upper_text(region), start), F.lit(""))

