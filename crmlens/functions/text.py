"""Text normalisation of customer contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 code points):
# tab, LF, VT, FF, CR, the four information separators U+001C-U+001F, space,
# NEL, NBSP, Ogham space mark, U+2000-U+200A, line and paragraph separators,
# narrow NBSP, medium mathematical space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_email_col(col: Column | str) -> Column:
    """Unicode lower-case, then strip outer white space; NULL stays NULL.

    Spark's trim() only removes U+0020, so the full white-space set is passed
    to btrim. Inner characters are never touched and nothing is validated.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(F.lower(c), F.lit(WHITESPACE))


def normalize_phone_col(col: Column | str, digits: int = 11) -> Column:
    """Keep only Unicode decimal digits; the result survives only at `digits` length.

    \\p{Nd} covers full-width and other script digits, which are kept as they
    are. Anything else (NULL, empty, too short or too long) becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    only_digits = F.regexp_replace(c.cast("string"), r"[^\p{Nd}]", "")
    return F.when(F.length(only_digits) == digits, only_digits)
