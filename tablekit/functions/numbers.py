"""Exact decimal formatting of doubles.

``format_string('%.2f')`` rounds the shortest decimal form of a double, so a value that
prints as 1.005 but is stored as 1.00499999... would round up. ``fixed_half_up`` rounds
the double's exact binary value half away from zero, using its IEEE-754 bits: with
mantissa ``m`` and exponent ``e``, ``|x| * 10**d = m * 10**d * 2**e``, an exact integer
computation for the magnitudes met in money columns (``m * 10**d`` below 2**63).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bits(x: Column) -> Column:
    return F.call_function("java_method", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), x).cast("long")


def scaled_half_up(x: Column, decimals: int = 2) -> Column:
    """round(|x| * 10**decimals) half up on the exact value, as a long (sign not applied)."""
    bits = _bits(x.cast("double"))
    raw_exp = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    frac = bits.bitwiseAND(F.lit((1 << 52) - 1))
    mant = F.when(raw_exp == 0, frac).otherwise(frac.bitwiseOR(F.lit(1 << 52)))
    exp = F.when(raw_exp == 0, F.lit(-1074)).otherwise(raw_exp - 1075)
    scaled = mant * F.lit(10 ** decimals)
    k = -exp
    def shl(v, n):
        return F.call_function("shiftleft", v, n.cast("int"))

    def shr(v, n):
        return F.call_function("shiftright", v, n.cast("int"))

    rounded = F.when(exp >= 0, shl(scaled, exp)).when(k >= 62, F.lit(0).cast("long")).otherwise(
        shr(scaled + shl(F.lit(1).cast("long"), k - 1), k))
    return rounded


def fixed_half_up(x: Column, decimals: int = 2, width: int = 0) -> Column:
    """Text of ``x`` with ``decimals`` fraction digits, right-justified in ``width``
    (wider values widen); null stays null."""
    v = scaled_half_up(x, decimals)
    neg = x < 0
    ip = F.floor(v / F.lit(10 ** decimals)).cast("long").cast("string")
    fp = F.lpad((v % F.lit(10 ** decimals)).cast("string"), decimals, "0")
    body = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), ip, F.lit("."), fp) if decimals else \
        F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), ip)
    # Beyond 2**53 doubles hold integers, so the plain formatter is already exact there.
    body = F.when(F.abs(x) >= F.lit(1e15), F.format_string(f"%.{decimals}f", x)).otherwise(body)
    if width:
        body = F.when(F.length(body) >= width, body).otherwise(F.lpad(body, width, " "))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(body)
