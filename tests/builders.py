"""Small hand-built inputs for edge-case tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from gridflow.schemas import LEGACY_EMISSIONS, PAYLOADS, READINGS, SITES

FEED_OF = {
    "WIND_ACTUAL": "generation", "SOLAR_ACTUAL": "generation", "SYSTEM_DEMAND": "demand",
    "INTER_NET_ROI": "interconnection", "INTER_EWIC": "interconnection", "INTER_GRNLK": "interconnection",
    "CO2_EMISSIONS": "co2", "INTER_SPARE": "interconnection",
}


def readings_df(spark, rows, site_id: int = 1, zone: str = "ZN-TST"):
    """rows: (day, time text, field, value[, seq]) in payload order; ids and seq are generated."""
    out = []
    seq_by_feed: dict[tuple, int] = {}
    received = dt.datetime(2026, 1, 2, 1, 0, 0)
    for i, row in enumerate(rows):
        day, text, field, value = row[:4]
        feed = FEED_OF.get(field, "interconnection")
        key = (site_id, day, feed)
        seq = row[4] if len(row) > 4 else seq_by_feed.get(key, 0)
        seq_by_feed[key] = seq + 1
        out.append((1000 + i, zone, site_id, day, feed, seq, text, field,
                    None if value is None else float(value), received))
    return spark.createDataFrame(out, READINGS)


def payloads_df(spark, rows):
    """rows: (payload_id, site_id, day, feed, fetched_at, status, body, error)."""
    return spark.createDataFrame([(p, "ZN-TST", s, d, f, t, st, b, e) for p, s, d, f, t, st, b, e in rows],
                                 PAYLOADS)


def legacy_df(spark, rows):
    return spark.createDataFrame(rows, LEGACY_EMISSIONS)


def sites_df(spark, rows):
    """rows: (site_id, zone_code, commissioned, retired)."""
    return spark.createDataFrame(
        [(s, f"S-{s}", z, f"Site {s}", "wind", 100.0, 50.0, None, 2, c, r) for s, z, c, r in rows], SITES)
