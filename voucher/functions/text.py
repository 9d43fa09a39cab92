"""White space handling and word splitting on text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell: the Unicode White_Space
# property (tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space) plus the four information
# separators U+001C to U+001F, which Python's str.strip() also removes.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
    "\u001c\u001d\u001e\u001f"
)

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (see WHITESPACE); inner text is kept."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_cell(c: Column) -> Column:
    """Null or empty cell -> null; any other cell loses surrounding white space.

    The emptiness test comes before the strip, so a cell of blanks becomes
    the empty string rather than null.
    """
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(strip_ws(c))


def words(c: Column) -> Column:
    """Lower-cased words of a text column as an array (null for null text)."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)


def python_words(text: str | None) -> list[str]:
    """The same word split for a parameter string on the Spark driver."""
    import regex

    if text is None:
        return []
    return [w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", text)]
