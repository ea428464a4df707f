"""Text normalisation and number parsing as built-in Spark expressions.

Spark's ``trim`` removes only the ASCII space, so tabs, no-break and ideographic spaces
would survive it. ``btrim`` with the explicit set below strips exactly the characters that
Unicode (and Python's ``str.strip``) treat as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 Unicode white-space characters: ASCII controls TAB..CR and FS..US, SPACE, NEL,
# NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE/PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction or a fraction alone,
# optional exponent. Infinity is accepted in any case; NaN text is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WHITESPACE_CHARS = list(WHITESPACE)


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Most values carry no edge white space other than plain spaces, so the fast ``trim``
    (ASCII space only) runs first; only when the trimmed text still starts or ends with
    another white-space character is the full ``btrim`` over the whole set applied.
    """
    col = _col(c)
    spaced = F.trim(col)
    first = F.substring(spaced, 1, 1)
    last = F.substring(spaced, -1, 1)
    needs_full = first.isin(_WHITESPACE_CHARS) | last.isin(_WHITESPACE_CHARS)
    return F.when(needs_full, F.btrim(col, F.lit(WHITESPACE))).otherwise(spaced)


def is_blank(c, stripped: bool = False) -> Column:
    """True when the stripped text is empty; a null is not blank (never returns null)."""
    s = _col(c) if stripped else strip(c)
    return s.eqNullSafe(F.lit(""))


def parse_number(c, stripped: bool = False) -> Column:
    """Parse text as a double; anything that is not a number becomes null.

    The regular expression guards the cast because Spark's own cast also accepts forms
    such as ``1d`` or ``1f``; the cast itself gives the nearest double to the text.
    """
    s = _col(c) if stripped else strip(c)
    return F.when(s.rlike(NUMBER_PATTERN) | s.rlike(INFINITY_PATTERN), s.try_cast("double"))


def nan_to_null(c) -> Column:
    """Turn a floating NaN into null, so that it groups, sorts and counts as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
