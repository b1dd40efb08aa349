"""Numeric coercion and safe arithmetic as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.functions.text import strip

# A plain decimal number: optional sign, digits, optional fraction. No
# exponent, no thousands separator, no NaN or infinity words.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.when(~F.isnan(c), c)


def is_plain_decimal(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(strip(text).rlike(PLAIN_DECIMAL), F.lit(False))


def is_padded(text: Column) -> Column:
    """True when the text carries white space around it."""
    return F.coalesce(strip(text) != text, F.lit(False))


def coerce_decimal_text(text: Column) -> Column:
    """Text to double: plain decimals after trimming parse, anything else is NULL."""
    t = strip(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(num, den)


def cap_above(c: Column, limit: float) -> Column:
    """Values above ``limit`` become ``limit``; NULL stays NULL (unlike ``least``)."""
    return F.when(c > F.lit(limit), F.lit(float(limit))).otherwise(c)


def plain_decimal_text(c: Column) -> Column:
    """A double written in plain decimal notation, never with an exponent.

    The digits are those of the shortest text that reads back as the same double; only the point moves.
    """
    text = c.cast("string")
    sign, whole, fraction = (F.regexp_extract(text, r"^(-?)(\d+)\.(\d+)E(-?\d+)$", k) for k in (1, 2, 3))
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.concat(whole, fraction), r"(?<=.)0+$", "")
    large = F.concat(sign, F.rpad(digits, power + 1, "0"), F.lit(".0"))
    inside = F.concat(sign, F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return (F.when(~text.contains("E"), text).when(power.isNull(), text).when(power < 0, small)
            .when(F.length(digits) <= power + 1, large).otherwise(inside))
