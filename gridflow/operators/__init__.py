"""DataFrame operators: reading preparation, pivots, resampling, scoring, calendars."""
