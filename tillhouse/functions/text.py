"""String cleansing expressions.

Spark's ``trim`` strips only spaces and its ``initcap`` starts words only after spaces, so
both are rebuilt here from ``regexp_replace`` to follow the cleansing rules: all Unicode
white space is trimmed, and a letter is upper-cased when it is first or follows anything
that is neither a letter, a digit nor an accent written as a mark of its own (``o'doyle`` gives
``O'Doyle``, ``4y`` stays ``4y``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character: tab to carriage return, the file/group/record/unit
# separators, space, next line, no-break space, ogham space, the en/em spaces to hair
# space, line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_NON_ALNUM = r"([^\p{L}\p{M}\p{N}])"


def trim_all(c: Column) -> Column:
    """Trim every kind of Unicode white space (tabs, no-break spaces) from both ends.

    A character-set trim, not a regex: it touches only the ends of each value."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def title_case(c: Column) -> Column:
    """Title-case a string: upper after a non-alphanumeric character, lower elsewhere.

    A space is inserted after each non-alphanumeric character so that ``initcap`` sees a
    word boundary there, and the inserted spaces are removed afterwards. Scripts without
    case (Han) are unchanged.
    """
    spaced = F.regexp_replace(c, _NON_ALNUM, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _NON_ALNUM + " ", "$1")


def blank(c: Column) -> Column:
    """True when a value is NULL or the empty string."""
    return c.isNull() | (c == F.lit(""))
