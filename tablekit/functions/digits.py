"""Decimal digits of every script, mapped to ASCII.

Java's integer parsing accepts any Unicode decimal digit (general category Nd); Spark's
string-to-int cast accepts only ASCII. ``ascii_digits`` translates the former to the
latter so both agree. The table is generated from the Unicode database by rule.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


NON_ASCII_DIGITS, ASCII_EQUIVALENTS = _digit_table()


def ascii_digits(col: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(col, NON_ASCII_DIGITS, ASCII_EQUIVALENTS)


def parse_int32(col: Column, any_script: bool = True) -> Column:
    """Optional sign then decimal digits, no spaces, within 32 bits; else null."""
    digit = "\\p{Nd}" if any_script else "[0-9]"
    ok = col.rlike(f"^[+-]?{digit}+\\z")
    text = ascii_digits(col) if any_script else col
    return F.when(ok, text.try_cast("int"))
