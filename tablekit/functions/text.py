"""Text expressions with Java ``String.split`` semantics and explicit white-space classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WS_RUN = WS_CLASS + "+"
# Separators of the non-word preset: anything but ASCII letters, digits and underscore. Java's \W
# is exactly that set and is matched by a table lookup, several times faster than [^A-Za-z0-9_].
NONWORD_RUN = "\\W+"
# Separators of the punctuation preset: each single space, bracket, parenthesis, comma or period.
PUNCT_CHAR = "[ \\[\\]\\(\\),\\.]"


def java_split(col: Column, sep: str) -> Column:
    """Split like Java's ``String.split(regex)``.

    Trailing empty tokens are dropped, a leading separator yields a leading empty token,
    an empty string yields one empty token, and a string of separators only yields none.
    The possessive ``++`` keeps long runs of separators from being tried in every division.
    """
    trailing = f"(?:{sep})++\\z"
    return (F.when(col.rlike(f"^{trailing}"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(col, trailing, ""), sep, -1)))


def split_nonempty(col: Column, sep: str) -> Column:
    """Split on a separator pattern and drop empty tokens."""
    return F.filter(F.split(col, sep, -1), lambda t: t != "")


def java_trim(col: Column) -> Column:
    """Remove characters with code point 32 or below from both ends (Java ``trim``)."""
    return F.regexp_replace(col, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def ws_trim(col: Column) -> Column:
    """Remove the white-space class from both ends."""
    return F.regexp_replace(col, f"^{WS_RUN}|{WS_RUN}\\z", "")
