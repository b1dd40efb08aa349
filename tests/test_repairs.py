"""Values and rows that once broke a job: unscored days, extreme numbers, padded text, cut-off responses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridflow.functions.numeric import coerce_decimal_text, plain_decimal_text
from gridflow.functions.text import norm_code
from gridflow.plans.scores import dashboard_series
from gridflow.schemas import EMISSIONS_TABLE
from gridflow.sources.payloads import outcomes
from gridflow.sources.sinks import replace_site_days


def test_plain_decimals_read_back_exactly(spark):
    values = [0.0033333333333333335, 1e21, 1e-7, -2.5e-5, 1.2345678901e7, 123456789.125, -1e7, 0.0, 5.0, 1.7976931348623157e308, 5e-324, None]
    found = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal_text(F.col("v")).alias("t")).collect()]
    assert [None if t is None else float(t) for t in found] == values
    assert not any("E" in t for t in found if t)


def test_tabs_and_line_ends_are_white_space(spark):
    row = spark.createDataFrame([("\t12.5 \n", " zn-kes\t")], "number string, code string").select(
        coerce_decimal_text(F.col("number")), norm_code(F.col("code"))).first()
    assert tuple(row) == (12.5, "ZN-KES")


def test_site_day_without_a_score_has_latest_zero(spark):
    names = ["wind", "solar", "co2emission", "renewable_percentage", "interconnection", "sustainability"]
    rows = spark.createDataFrame([(1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1), "f", *[None] * 6)],
                                 "site_id long, day date, time timestamp_ntz, source_file string, " + ", ".join(f"{n} double" for n in names))
    assert dashboard_series(rows).first()["latest_sustainability"] == 0.0


@pytest.mark.parametrize("body, outcome", [
    ('{"Rows":[{"EffectiveTime":"2026-04-01 00:00:00"}]}', "ok"),
    ('{"Rows":[{"EffectiveTime":"2026-04-01 00:00:00"}]} <html>', "bad_json"),  # made-up page after the answer
    ('{"Rows":[]}, {"Rows":[]}', "bad_json"), ('{"Rows":[', "bad_json"), ("[1]", "bad_json"), ('{"a":1}', "no_rows"), ("", "bad_json"), (None, "bad_json")])
def test_only_complete_objects_are_answers(spark, body, outcome):
    rows = spark.createDataFrame([(1, 1, dt.date(2026, 4, 1), "co2", dt.datetime(2026, 4, 2), 200, body)],
                                 "payload_id long, site_id long, day date, feed string, fetched_at timestamp_ntz, status int, body string")
    assert outcomes(rows).first()["outcome"] == outcome


def test_rebuild_can_empty_a_day(spark, scratch):
    day = dt.date(2026, 1, 1)
    one = {f.name: None for f in EMISSIONS_TABLE.fields} | {"site_id": 1, "day": day}
    fresh = spark.createDataFrame([tuple(one[f.name] for f in EMISSIONS_TABLE.fields)], EMISSIONS_TABLE)
    touched = fresh.select("site_id", "day")
    replace_site_days(spark, fresh, touched, f"{scratch}/t", EMISSIONS_TABLE, f"{scratch}/s")
    assert spark.read.parquet(f"{scratch}/t").count() == 1
    replace_site_days(spark, fresh.limit(0), touched, f"{scratch}/t", EMISSIONS_TABLE, f"{scratch}/s")
    assert spark.read.schema(EMISSIONS_TABLE).parquet(f"{scratch}/t").count() == 0
