"""Column-level functions: time parsing, numeric coercion, indicators, text."""

from gridflow.functions import indicators, numeric, text, timeparse

__all__ = ["indicators", "numeric", "text", "timeparse"]
