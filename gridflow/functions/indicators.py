"""Renewable, flow and sustainability indicators of one interval.

All are plain Column expressions, so they stay inside whole-stage codegen.
Label thresholds are strict: a ratio of exactly 0.6 is Medium, 0.3 is Low;
a score of exactly 70 is amber and 40 is red.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.functions.numeric import cap_above, safe_divide

HIGH_RENEWABLE = "High Renewable"
MEDIUM_RENEWABLE = "Medium Renewable"
LOW_RENEWABLE = "Low Renewable"
UNKNOWN = "Unknown"
IMPORT = "Import"
EXPORT = "Export"
NEUTRAL = "Neutral"
HIGH_CARBON_RISK = "High Carbon Risk"
GREEN_EXPORT = "Green Export"
BALANCED = "Balanced"

# Weights of the sustainability score: renewable share, import share, CO2.
SCORE_WEIGHTS = (0.6, 0.2, 0.2)


def renewable_contribution(wind: Column, solar: Column) -> Column:
    """Wind plus solar in MW; NULL if either is missing."""
    return wind + solar


def renewable_percentage(contribution: Column, demand: Column) -> Column:
    """Contribution as a percentage of demand, capped at 100, no lower cap."""
    return cap_above(safe_divide(contribution, demand) * F.lit(100.0), 100.0)


def renewable_ratio(wind: Column, solar: Column, demand: Column) -> Column:
    """``(wind + solar) / demand``, not capped; NULL when demand is 0 or any part missing."""
    return safe_divide(wind + solar, demand)


def import_dependency(interconnection: Column, demand: Column) -> Column:
    """Net import as a share of demand, signed (exports are negative)."""
    return safe_divide(interconnection, demand)


def import_pct(interconnection: Column, demand: Column) -> Column:
    """Import dependency in percent."""
    return safe_divide(interconnection, demand) * F.lit(100.0)


def energy_status(ratio: Column) -> Column:
    return (
        F.when(ratio.isNull(), F.lit(UNKNOWN))
        .when(ratio > F.lit(0.6), F.lit(HIGH_RENEWABLE))
        .when(ratio > F.lit(0.3), F.lit(MEDIUM_RENEWABLE))
        .otherwise(F.lit(LOW_RENEWABLE))
    )


def interconnection_status(flow: Column) -> Column:
    """Positive flow imports, negative exports, zero is neutral."""
    return (
        F.when(flow.isNull(), F.lit(UNKNOWN))
        .when(flow > F.lit(0.0), F.lit(IMPORT))
        .when(flow < F.lit(0.0), F.lit(EXPORT))
        .otherwise(F.lit(NEUTRAL))
    )


def sustainability_status(flow_status: Column, energy: Column) -> Column:
    return (
        F.when((flow_status == IMPORT) & (energy == LOW_RENEWABLE), F.lit(HIGH_CARBON_RISK))
        .when((flow_status == EXPORT) & (energy == HIGH_RENEWABLE), F.lit(GREEN_EXPORT))
        .otherwise(F.lit(BALANCED))
    )


def sustainability_raw(pct: Column, imp_pct: Column, co2_norm: Column,
                       weights: tuple[float, float, float] = SCORE_WEIGHTS) -> Column:
    """Unscaled score: renewable share rewards, import share and CO2 penalise."""
    w_renew, w_import, w_co2 = weights
    return (F.lit(w_renew) * pct - F.lit(w_import) * imp_pct
            - F.lit(w_co2) * (co2_norm * F.lit(100.0)))


def score_band(score: Column) -> Column:
    """Gauge colour of a score: above 70 green, above 40 amber, else red."""
    return (
        F.when(score > F.lit(70.0), F.lit("green"))
        .when(score > F.lit(40.0), F.lit("amber"))
        .otherwise(F.lit("red"))
    )


def percent_label(score: Column) -> Column:
    """Score rounded half up to one decimal, followed by ``%``, e.g. ``72.5%``."""
    return F.format_string("%.1f%%", F.round(score, 1))
