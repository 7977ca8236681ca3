"""Word splitting for the text jobs.

A word is a maximal run of characters that are not delimiters, taken from the
lower-cased line.  Apostrophes, hyphens, dashes, slashes, underscores, digits,
no-break spaces and zero-width characters are part of words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiter characters: space, form feed, newline, carriage return, tab and
# , . : ; " ? ! + = ( ) [ ] « » { } < > …  (a Java regular expression).
DELIMITER_CLASS = r'[ \f\n\r\t,.:;"?!+=()\[\]«»{}<>…]'
DELIMITER_RUN = DELIMITER_CLASS + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(text) -> Column:
    """Lower-case and split at delimiter runs, keeping empty pieces (Spark keeps trailing ones)."""
    return F.split(F.lower(_col(text)), DELIMITER_RUN)


def tokens(text) -> Column:
    """Array of the non-empty words of a line, in order."""
    return nonempty(split_pieces(text))


def nonempty(pieces) -> Column:
    """The non-empty entries of an array of split pieces."""
    return F.array_remove(_col(pieces), "")


def leading_empty_token(text, words) -> Column:
    """1 where line splitting with trailing empty pieces removed yields an empty token, else 0.

    An empty line yields one; a line that starts with a delimiter and holds a word
    (``words`` non-empty) yields one; a line of delimiters only yields none.
    """
    t = _col(text)
    return ((t == "") | (t.rlike("^" + DELIMITER_CLASS) & (F.size(_col(words)) > 0))).cast("int")
