"""Splitting text the way ``java.lang.String.split`` does with a one-character delimiter class.

That split defines a token here: every single delimiter character ends a piece,
so two adjacent delimiters give an empty piece and a leading delimiter a leading empty piece;
trailing empty pieces are dropped; an empty string gives one empty piece; and a non-empty string
made only of delimiters gives no piece at all. Nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters of the word-count jobs: space, tab, comma, colon, period, exclamation mark.
WORD_DELIMITERS = " \t,:.!"

# Separators of a link line "src: dst, dst": colon and comma.
LINK_SEPARATORS = ":,"

# Characters that Java's String.trim strips from both ends: U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _char_class(chars: str) -> str:
    escaped = "".join("\\t" if c == "\t" else ("\\" + c if c in "\\^-[]" else c) for c in chars)
    return f"[{escaped}]"


def split_pieces(text: Column, delimiters: str) -> Column:
    """Array of the pieces of ``text`` between single delimiter characters (see module docstring).

    NULL text gives NULL. Trailing delimiters are removed with ``rtrim`` before splitting, which
    drops exactly the trailing empty pieces without a second regular expression.
    """
    stripped = F.rtrim(text, F.lit(delimiters))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _char_class(delimiters), -1))
    )


def word_tokens(line: Column) -> Column:
    """Tokens of a text line: the pieces between space, tab, ``,`` ``:`` ``.`` and ``!``."""
    return split_pieces(line, WORD_DELIMITERS)


def java_trim(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's ``String.trim`` does."""
    return F.trim(text, F.lit(JAVA_TRIM_CHARS))


def only_delimiters(text: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """True for a non-empty text made only of delimiter characters."""
    return (text != F.lit("")) & (F.rtrim(text, F.lit(delimiters)) == F.lit(""))
