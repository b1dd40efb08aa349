"""Small text normalisations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def strip(text: Column) -> Column:
    """Text without surrounding white space: spaces, tabs and line ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def norm_code(code: Column) -> Column:
    """A zone or site code trimmed of surrounding white space and upper-cased."""
    return F.upper(strip(code))
