"""The nightly run: ask for what is still missing, land the answers and store the site-days they complete.

A run can be repeated at any time. It sends only requests that have no usable answer yet, and replaces only
the site-days that a new usable answer touches, so a night that was cut short is finished by the next one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.plans.payload_ingest import payload_emissions_rows
from gridflow.schemas import EMISSIONS_TABLE, PAYLOADS
from gridflow.session import materialize
from gridflow.sources.fetch import Answers, fetch_attempts, land_attempts
from gridflow.sources.payloads import OK, outcomes
from gridflow.sources.sinks import path_exists, replace_site_days, write_csv_days

REQUEST = ["site_id", "day", "feed"]
SITE_DAY = ["site_id", "day"]


@dataclass
class NightFolders:
    """Where the runs of one table keep their data, below ``root``."""

    root: str

    @property
    def attempts(self) -> str:
        return f"{self.root}/attempts"

    @property
    def table(self) -> str:
        return f"{self.root}/emissions"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    def export(self) -> str:
        """A new folder for one run's CSV files."""
        return f"{self.root}/exports/{uuid.uuid4().hex}"


@dataclass
class NightReport:
    """What a run did: its attempts, those that gave no usable answer, the rows it stored and their CSV export."""

    attempts: DataFrame
    failed: DataFrame
    rows: DataFrame
    csv_path: str


def landed_attempts(earlier: DataFrame, folders: NightFolders) -> DataFrame:
    """All attempts so far: those landed elsewhere before, and those of earlier runs."""
    earlier = earlier.select(*PAYLOADS.fieldNames())
    if not path_exists(earlier.sparkSession, folders.attempts):
        return earlier
    return earlier.unionByName(earlier.sparkSession.read.schema(PAYLOADS).parquet(folders.attempts))


def open_requests(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Planned requests without a usable answer yet."""
    return plan.join(outcomes(landed).where(F.col("outcome") == OK).select(*REQUEST), REQUEST, "left_anti")


def fetch_and_land(requests: DataFrame, answers: Answers, earlier: DataFrame, folders: NightFolders) -> DataFrame:
    """Sends each request once and lands the attempts beside all earlier ones; returns the new ones."""
    attempts = materialize(fetch_attempts(requests, answers, landed_attempts(earlier, folders)))
    land_attempts(attempts, folders.attempts)
    return attempts


def run_night(plan: DataFrame, answers: Answers, earlier: DataFrame, folders: NightFolders) -> NightReport:
    """One run over ``plan`` (site_id, site_code, zone_code, day, feed); ``earlier`` holds attempts landed elsewhere.

    A touched site-day that still lacks a usable answer for some feed has no rows in the stored table.
    """
    spark = plan.sparkSession
    before = landed_attempts(earlier, folders)
    attempts = fetch_and_land(open_requests(plan, before), answers, earlier, folders)
    judged = attempts.join(outcomes(attempts).select("payload_id", "outcome"), "payload_id")
    touched = materialize(judged.where(F.col("outcome") == OK).select(*SITE_DAY).distinct())

    known = before.unionByName(attempts).join(touched, SITE_DAY, "left_semi")
    replace_site_days(spark, payload_emissions_rows(known), touched, folders.table, EMISSIONS_TABLE, folders.staging)
    rows = (spark.read.schema(EMISSIONS_TABLE).parquet(folders.table).join(touched, SITE_DAY, "left_semi")
            .select(*EMISSIONS_TABLE.fieldNames()))
    csv_path = folders.export()
    write_csv_days(rows, csv_path)
    failed = judged.where(F.col("outcome") != OK).select(*REQUEST, "outcome", "status", "error")
    return NightReport(attempts, failed, rows, csv_path)
