"""Sending planned feed requests and landing one attempt for each.

A request is one row (site, zone, day, feed) with its query text. What answers the requests is
pluggable: any function that takes them and adds ``fetched_at, status, body`` and ``error``.
``http_answers`` asks an endpoint from the executors; ``recorded_answers`` replays a table of recorded
answers, for instance to rerun a past night without a network. A request is sent once, without retry. An error
status, a timeout or any other failure is an attempt like any other, so every request leaves one row.

Spark may recompute a stage, which would ask again; write attempts (``land_attempts``, ``materialize``)
before using them twice.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.timeparse import day_label
from gridflow.schemas import PAYLOADS
from gridflow.sources.sinks import append_days

# Request parameters of each feed: chart type and area list.
FEED_REQUESTS = {
    "generation": ("default", "solaractual,windactual"),
    "demand": ("demand", "demandactual"),
    "interconnection": ("interconnection", "interconnection"),
    "co2": ("co2", "co2emission"),
}
TIMEOUT_SECONDS = 10.0

Answers = Callable[[DataFrame], DataFrame]
Transport = Callable[[str, str, float], tuple[int, str]]

_ANSWER = "fetched_at timestamp_ntz, status int, body string, error string"


def request_text(region: Column, day: Column, feed: Column) -> Column:
    """The query text of one feed request for one region and day."""
    chart, areas = (F.create_map(*[F.lit(v) for f, parts in FEED_REQUESTS.items() for v in (f, parts[k])])[feed] for k in (0, 1))
    return F.format_string("region=%s&chartType=%s&dateRange=day&dateFrom=%s&dateTo=%s&areas=%s",
                           region, chart, day_label(day), day_label(day), areas)


def http_get(url: str, query: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with a query text; returns the status and the body text."""
    full = f"{url}?{urllib.parse.quote(query, safe='=&,')}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def http_answers(url: str, transport: Transport = http_get, *, max_parallel: int = 8, timeout: float = TIMEOUT_SECONDS,
                 clock: Callable[[], dt.datetime] | None = None) -> Answers:
    """Answers from an endpoint, asked by up to ``max_parallel`` tasks at a time."""
    clock = clock or (lambda: dt.datetime.now(dt.UTC).replace(microsecond=0, tzinfo=None))

    def ask(query: str) -> tuple[int | None, str | None, str | None]:
        try:
            return *transport(url, query, timeout), None
        except TimeoutError as err:
            return None, None, f"timed out: {err}"
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([(*ask(query), clock()) for query in batch["request"]],
                                 columns=["status", "body", "error", "fetched_at"], index=batch.index)
            yield batch.assign(**found.astype({"status": "Int32"}))

    def answer(requests: DataFrame) -> DataFrame:
        known = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields)
        return requests.repartition(max_parallel).mapInPandas(fetch, f"{known}, {_ANSWER}")

    return answer


def recorded_answers(recordings: DataFrame, timeout: float = TIMEOUT_SECONDS) -> Answers:
    """Answers from a table (recording_id, request, wait_ms, status, body), the latest recording of a request.

    One that took longer than ``timeout`` seconds counts as timed out, and a request that was never recorded fails.
    """
    latest = Window.partitionBy("request").orderBy(F.desc("recording_id"))
    last = (recordings.withColumn("_place", F.row_number().over(latest)).where("_place = 1")
            .select("request", F.col("wait_ms").alias("_wait"), F.col("status").alias("_status"), F.col("body").alias("_body")))
    in_time = F.col("_wait") <= timeout * 1000
    error = (F.when(F.col("_wait").isNull(), F.lit("no recorded answer"))
             .when(~in_time, F.format_string("timed out after %d ms", "_wait")))

    def answer(requests: DataFrame) -> DataFrame:
        return requests.join(last, "request", "left").select(
            *requests.columns, F.localtimestamp().alias("fetched_at"), F.when(in_time, F.col("_status")).alias("status"),
            F.when(in_time, F.col("_body")).alias("body"), error.alias("error"))

    return answer


def fetch_attempts(requests: DataFrame, answers: Answers, landed: DataFrame) -> DataFrame:
    """One attempt per request (site_id, site_code, zone_code, day, feed), in the layout of ``landed``.

    ``payload_id`` goes on after the largest id landed so far, so runs landed one after the other never share one.
    """
    last_id = F.coalesce(landed.agg(F.max("payload_id")).scalar(), F.lit(0))
    asked = requests.select("site_id", "zone_code", "day", "feed",
                            request_text(F.col("site_code"), F.col("day"), F.col("feed")).alias("request"))
    return (answers(asked).withColumn("payload_id", last_id + 1 + F.monotonically_increasing_id())
            .select(*[F.col(f.name).cast(f.dataType) for f in PAYLOADS.fields]))


def land_attempts(attempts: DataFrame, path: str) -> None:
    """Writes fetched attempts by requested day, appending to earlier fetches."""
    append_days(attempts, path)


def body_of(rows: list[dict]) -> str:
    """A response body in the feed's JSON layout, for tests and replays."""
    return json.dumps({"Status": "Success", "ErrorMessage": None, "Rows": rows})
