"""gridflow: electricity-grid telemetry ETL and indicators on Spark DataFrames.

Long 15-minute readings of wind, solar, demand, interconnection and CO2 are
gated by completeness, pivoted to wide rows per site and day, resampled
hourly, and turned into renewable, import and sustainability indicators and
coverage reports. Everything is expressed with DataFrame operations so one
plan serves a single site-day or years of history for many sites.
"""

__version__ = "0.1.0"
