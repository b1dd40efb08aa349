"""Legacy migration against a plain-Python statement of its rules, on random stored rows.

The stored rows are made up for the test: few sites, times and files, so that exact
copies, reloads from later files, ties within one file and junk cells collide often.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridflow.plans import legacy
from gridflow.schemas import LEGACY_EMISSIONS

PLAIN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
TIMES = ["2025-12-05 00:15:00", "2025-12-05T00:15:00", " 2025-12-05 00:30:00", "2025-12-05 24:00:00", "n/a"]
CELLS = ["1197", "1197.0", " 12 ", "-5", "n/a", "", "NaN", "1,204", "#VALUE!", None, "0"]
FILES = ["emissions_2025-12-06.csv", "emissions_2025-12-07.csv"]

stored = st.tuples(st.sampled_from([1, 2]), st.sampled_from(TIMES),
                   st.lists(st.sampled_from(CELLS), min_size=7, max_size=7),
                   st.sampled_from(["Import", "Export", None]), st.sampled_from(FILES), st.integers(1, 2))


def _time(text):
    t = text.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}", t):
        return None
    try:
        return dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _number(text):
    if text is None or not PLAIN.fullmatch(text.strip()):
        return None
    return float(text.strip())


def _expected(rows):
    distinct = set(rows)
    groups: dict = {}
    for site, text, *cells, status, source in distinct:
        t = _time(text)
        if t is not None:
            groups.setdefault((site, t), []).append((source, cells, status))
    out = {}
    for (site, t), items in groups.items():
        latest = max(s for s, _, _ in items)
        top = [i for i in items if i[0] == latest]
        if len(top) == 1:
            source, cells, status = top[0]
            out[(site, t)] = (*[_number(c) for c in cells], status, source)
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stored, min_size=1, max_size=30))
def test_migration_follows_its_rules(spark, draws):
    rows = []
    for site, text, cells, status, source, copies in draws:
        rows.extend([(site, text, *cells, status, source)] * copies)
    df = spark.createDataFrame(rows, LEGACY_EMISSIONS)
    got = {(r["site_id"], r["time"]): tuple(r)[3:] for r in legacy.migrated(df).collect()}
    assert got == _expected(rows)
