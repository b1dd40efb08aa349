"""Jobs over a folder of grid tables, one function per report or table build.

Each job takes a session and the folder holding ``grid_readings.parquet``,
``feed_payloads.parquet``, ``legacy_emissions.parquet``, ``grid_sites.parquet``
and ``feed_fields.parquet``, and returns a lazy DataFrame; nothing is collected
to the driver. A job whose result is a written table (the CSV export) writes
under a fresh folder in the cluster's shared folder and returns what it wrote. The
write-side jobs at the end take their target paths as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow import session as gs
from gridflow.operators import intervals
from gridflow.operators.pivot import pivot_wide
from gridflow.operators.readings import conform
from gridflow.operators.resample import hourly_last
from gridflow.plans import bridged, charts, coverage, estimates, history, ingest, legacy, nightly, payload_ingest, reports, revisions, scores
from gridflow.plans.ingest import as_date_column, as_of_date, trailing_days
from gridflow.schemas import BASIC_FEEDS, BASIC_FIELDS, BASIC_MEASURES, EMISSIONS_FIELDS, EMISSIONS_TABLE, HOURLY_FILE
from gridflow.sources import payloads as pl
from gridflow.sources import sinks, tables
from gridflow.sources.fetch import Answers, recorded_answers


def _ready(spark: SparkSession) -> SparkSession:
    return gs.pin_utc(spark)


# ---- long readings to wide rows -------------------------------------------------------------

def pivot_first_wide(spark: SparkSession, base: str) -> DataFrame:
    """Wide rows per site, day and time; the first non-missing reading of a field wins."""
    return pivot_wide(tables.readings(_ready(spark), base), EMISSIONS_FIELDS, "first")


def pivot_mean_wide(spark: SparkSession, base: str) -> DataFrame:
    """Wide rows of the three basic feeds; repeated readings of a field are averaged."""
    return pivot_wide(tables.readings(_ready(spark), base), BASIC_FIELDS, "mean", feeds=BASIC_FEEDS)


def hourly_last_rows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rows per site-day, each column its last non-missing value in the hour."""
    return hourly_last(pivot_mean_wide(spark, base), BASIC_MEASURES)


def net_flow_consistency(spark: SparkSession, base: str) -> DataFrame:
    return reports.net_flow_consistency(pivot_mean_wide(spark, base))


# ---- table builds from readings -------------------------------------------------------------

def daily_emissions(spark: SparkSession, base: str) -> DataFrame:
    """The 15-minute emissions table of every complete site-day."""
    return ingest.emissions_rows(tables.dealt_readings(_ready(spark), base))


def daily_basic(spark: SparkSession, base: str) -> DataFrame:
    """The 15-minute basic table of every site-day complete for its three feeds."""
    return ingest.basic_rows(tables.dealt_readings(_ready(spark), base))


def monthly_hourly(spark: SparkSession, base: str, as_of: dt.date | str | None = None,
                   n_days: int = 30) -> DataFrame:
    """The hourly table of the ``n_days`` before ``as_of`` (default: after the latest day)."""
    return ingest.monthly_rows(tables.readings(_ready(spark), base), as_of, n_days)


def trailing_window(spark: SparkSession, base: str, as_of: dt.date | str | None = None,
                    n: int = 30) -> DataFrame:
    """Stored readings of the ``n`` requested days before ``as_of``, unchanged."""
    readings = tables.readings(_ready(spark), base)
    return trailing_days(readings, as_of_date(readings, as_of), n)


def readings_conform(spark: SparkSession, base: str) -> DataFrame:
    """Clean typed readings: one per delivery, parsed time, normalised zone code."""
    return conform(tables.dealt_readings(_ready(spark), base))


def parse_effective_time(spark: SparkSession, base: str) -> DataFrame:
    return coverage.parse_check(tables.dealt_readings(_ready(spark), base))


def zero_fill_audit(spark: SparkSession, base: str) -> DataFrame:
    prefill = ingest.emissions_before_fill(tables.dealt_readings(_ready(spark), base), keep_absent_flags=True)
    return reports.zero_fill_audit(prefill)


def earliest_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.earliest_rows(daily_emissions(spark, base))


def recent_basic_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_rows(daily_basic(spark, base))


def label_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    return reports.label_counts_daily(daily_basic(spark, base))


def import_dependency_peaks(spark: SparkSession, base: str) -> DataFrame:
    return reports.import_dependency_peaks(daily_basic(spark, base))


def daily_renewable_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_renewable_trend(monthly_hourly(spark, base))


def rows_per_day(spark: SparkSession, base: str) -> DataFrame:
    return reports.rows_per_day(monthly_hourly(spark, base))


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_profile(monthly_hourly(spark, base))


def zone_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.zone_daily_trend(monthly_hourly(spark, base), tables.sites(spark, base))


def day_profile(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    return reports.day_profile(monthly_hourly(spark, base), day)


def history_calendar(spark: SparkSession, base: str) -> DataFrame:
    return reports.history_calendar(monthly_hourly(spark, base))


# ---- scores -------------------------------------------------------------------------------------

def interval_sustainability(spark: SparkSession, base: str) -> DataFrame:
    """Score of every 15-minute interval of each site, built from readings."""
    return scores.interval_scores(daily_emissions(spark, base))


def daily_score_summary(spark: SparkSession, base: str) -> DataFrame:
    return scores.daily_score_summary(interval_sustainability(spark, base))


def score_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return scores.score_percentiles(interval_sustainability(spark, base), tables.sites(spark, base))


def sustainability_score(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    """Every row of the old emissions store, scored against its site's whole history."""
    return scores.legacy_scores(tables.legacy_emissions(_ready(spark), base), day)


def dashboard_series(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    return scores.dashboard_series(sustainability_score(spark, base, day))


def sustainability_series(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    return scores.sustainability_series(sustainability_score(spark, base, day))


def latest_score_board(spark: SparkSession, base: str) -> DataFrame:
    return scores.latest_score_board(sustainability_score(spark, base))


def score_band_counts(spark: SparkSession, base: str) -> DataFrame:
    return scores.score_band_counts(latest_score_board(spark, base), tables.sites(spark, base))


def chart_json_export(spark: SparkSession, base: str, day: dt.date | str | None = None, out_path: str | None = None) -> DataFrame:
    """Writes the chart data of each site-day as a JSON document and returns the documents read back."""
    out_path = out_path or gs.run_dir(_ready(spark), "chart_json_export")
    exported = None if day is None else spark.range(1).select(as_date_column(day, F.lit(None)).alias("day"))
    charts.write_chart_documents(dashboard_series(spark, base, day), out_path, exported)
    return charts.read_chart_documents(spark, out_path)


def score_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How far published scores moved when each site's latest day was added."""
    return history.score_restatements(tables.legacy_emissions(_ready(spark), base))


def day_scores(spark: SparkSession, base: str, day: dt.date | str | None = None, store: str | None = None) -> DataFrame:
    """One day's scores from a score store; without ``store``, one is first made from the old emissions store."""
    if store is None:
        store = gs.run_dir(_ready(spark), "day_scores")
        rows = history.score_inputs(tables.legacy_emissions(spark, base))
        history.store_site_days(rows, rows.select("site_id", "day").distinct(), store)
    return history.day_scores(spark, store, day)


def nightly_replay(spark: SparkSession, base: str) -> DataFrame:
    """Each interval's score when first published, and its score over all readings and days since."""
    return history.nightly_replay(tables.readings(_ready(spark), base))


def gap_bridged_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every expected interval, with missing values bridged from their neighbours."""
    return bridged.bridged_scores(tables.readings(_ready(spark), base), tables.clock_changes(spark, base))


def green_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per site, day and duration, the stretch of hours with the highest mean score."""
    return bridged.best_windows(gap_bridged_scores(spark, base))


def co2_estimates(spark: SparkSession, base: str) -> DataFrame:
    """Each interval's CO2 as its site's other days predict it, next to the reading."""
    return estimates.co2_estimates(tables.readings(_ready(spark), base), tables.clock_changes(spark, base))


def demand_forecast(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    """Each site's demand on ``day``, by default its latest day, as the days before predict it."""
    return estimates.demand_forecast(tables.readings(_ready(spark), base), tables.clock_changes(spark, base), day)


def full_history_score(spark: SparkSession, base: str, day: dt.date | str | None = None) -> DataFrame:
    """Scores over one history of the old store, the readings and the landed responses, the later source winning a site-day."""
    return history.full_history_scores(legacy_migration(spark, base), daily_emissions(spark, base), payload_emissions(spark, base), day)


# ---- landed responses ---------------------------------------------------------------------------

def payload_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return pl.outcomes(tables.payloads(_ready(spark), base))


def payload_rows(spark: SparkSession, base: str) -> DataFrame:
    return pl.payload_rows(tables.payloads(_ready(spark), base))


def payload_readings_land(spark: SparkSession, base: str) -> DataFrame:
    return pl.landed_readings(tables.payloads(_ready(spark), base))


def latest_payloads(spark: SparkSession, base: str) -> DataFrame:
    return pl.latest_attempts(tables.payloads(_ready(spark), base))


def payload_emissions(spark: SparkSession, base: str) -> DataFrame:
    return payload_ingest.payload_emissions_rows(tables.payloads(_ready(spark), base))


def payload_basic(spark: SparkSession, base: str) -> DataFrame:
    return payload_ingest.payload_basic_rows(tables.payloads(_ready(spark), base))


def payload_monthly(spark: SparkSession, base: str, as_of: dt.date | str | None = None,
                    n_days: int = 30) -> DataFrame:
    return payload_ingest.payload_monthly_rows(tables.payloads(_ready(spark), base), as_of, n_days)


def feed_request_plan(spark: SparkSession, base: str, start: dt.date | str | None = None,
                      end: dt.date | str | None = None) -> DataFrame:
    spark = _ready(spark)
    return coverage.default_request_plan(tables.sites(spark, base), tables.payloads(spark, base),
                                         start, end)


def refetch_queue(spark: SparkSession, base: str) -> DataFrame:
    spark = _ready(spark)
    payloads = tables.payloads(spark, base)
    plan = coverage.default_request_plan(tables.sites(spark, base), payloads)
    return coverage.refetch_queue(plan, payloads)


def payload_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Values that changed, appeared or vanished between two usable answers for the same site, day and feed."""
    return revisions.payload_revisions(tables.payloads(_ready(spark), base))


def _night(spark: SparkSession, base: str, start, end, root: str | None, answers: Answers | None, job: str):
    """The requests of a night, up to the day after the latest landed one, and what answers them."""
    payloads = tables.payloads(_ready(spark), base)
    first, last = coverage.payload_day_range(payloads)
    plan = coverage.feed_request_plan(tables.sites(spark, base), as_date_column(start, first),
                                      as_date_column(end, F.date_add(last, 1)), extra=("site_code",))
    answers = answers or recorded_answers(tables.recordings(spark, base))
    return plan, answers, payloads, nightly.NightFolders(root or gs.run_dir(spark, job))


def fetch_attempts(spark: SparkSession, base: str, start: dt.date | str | None = None, end: dt.date | str | None = None,
                   root: str | None = None, answers: Answers | None = None) -> DataFrame:
    """Sends every planned request once and lands the attempts below ``root``; returns this run's attempts.

    By default the table of recorded answers replies; ``http_answers`` asks an endpoint.
    """
    return nightly.fetch_and_land(*_night(spark, base, start, end, root, answers, "fetch_attempts"))


def nightly_run(spark: SparkSession, base: str, start: dt.date | str | None = None, end: dt.date | str | None = None,
                root: str | None = None, answers: Answers | None = None) -> DataFrame:
    """One night: fetch what has no usable answer yet and return the emissions rows of the site-days it touched."""
    return nightly_report(spark, base, start, end, root, answers).rows


def nightly_report(spark: SparkSession, base: str, start: dt.date | str | None = None, end: dt.date | str | None = None,
                   root: str | None = None, answers: Answers | None = None) -> nightly.NightReport:
    """As ``nightly_run``, with the attempts, the failed requests and the CSV export of the run."""
    return nightly.run_night(*_night(spark, base, start, end, root, answers, "nightly_run"))


def inactive_site_payloads(spark: SparkSession, base: str) -> DataFrame:
    spark = _ready(spark)
    return coverage.inactive_site_payloads(tables.payloads(spark, base), tables.sites(spark, base))


# ---- coverage and delivery audits -------------------------------------------------------------

def complete_site_days(spark: SparkSession, base: str) -> DataFrame:
    return coverage.complete_site_days(tables.readings(_ready(spark), base))


def site_day_ready_times(spark: SparkSession, base: str) -> DataFrame:
    return coverage.site_day_ready_times(tables.readings(_ready(spark), base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return coverage.late_arrivals(tables.dealt_readings(_ready(spark), base))


def redelivered_readings(spark: SparkSession, base: str) -> DataFrame:
    return coverage.redelivered_readings(tables.dealt_readings(_ready(spark), base))


def conflicting_readings(spark: SparkSession, base: str) -> DataFrame:
    return coverage.conflicting_readings(tables.dealt_readings(_ready(spark), base))


def time_format_mix(spark: SparkSession, base: str) -> DataFrame:
    return coverage.time_format_mix(tables.dealt_readings(_ready(spark), base, "reading_id"))


def unmapped_fields(spark: SparkSession, base: str) -> DataFrame:
    spark = _ready(spark)
    return coverage.unmapped_fields(tables.readings(spark, base), tables.feed_fields(spark, base))


def zone_code_mismatches(spark: SparkSession, base: str) -> DataFrame:
    spark = _ready(spark)
    return coverage.zone_code_mismatches(tables.readings(spark, base), tables.sites(spark, base))


def feed_row_counts(spark: SparkSession, base: str) -> DataFrame:
    days = coverage.reporting_spine(tables.readings(_ready(spark), base))
    return coverage.feed_row_counts(tables.dealt_readings(spark, base), days=days)


def _interval_maps(spark: SparkSession, base: str) -> DataFrame:
    readings = tables.readings(_ready(spark), base)
    return intervals.interval_maps(coverage.reporting_spine(readings), readings, tables.clock_changes(spark, base))


def interval_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Share of each day's expected 15-minute intervals that have usable readings, per site and feed."""
    return intervals.completeness(_interval_maps(spark, base))


def missing_interval_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of expected intervals without usable readings, per site, day and feed."""
    return intervals.missing_runs(_interval_maps(spark, base))


def missing_dates(spark: SparkSession, base: str) -> DataFrame:
    return coverage.missing_reading_days(tables.readings(_ready(spark), base))


def date_spine(spark: SparkSession, base: str) -> DataFrame:
    return coverage.reporting_spine(tables.readings(_ready(spark), base))


def site_coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    spark = _ready(spark)
    return coverage.site_coverage(tables.sites(spark, base), tables.readings(spark, base))


def latest_readings(spark: SparkSession, base: str) -> DataFrame:
    return coverage.latest_readings(tables.readings(_ready(spark), base))


# ---- the old emissions store ----------------------------------------------------------------

def legacy_migration(spark: SparkSession, base: str) -> DataFrame:
    return legacy.migrated(tables.legacy_emissions(_ready(spark), base))


def legacy_junk_cells(spark: SparkSession, base: str) -> DataFrame:
    return legacy.junk_cells(tables.legacy_emissions(_ready(spark), base))


def legacy_repeated_loads(spark: SparkSession, base: str) -> DataFrame:
    return legacy.repeated_loads(tables.legacy_emissions(_ready(spark), base))


def legacy_derived_check(spark: SparkSession, base: str) -> DataFrame:
    return legacy.derived_check(legacy_migration(spark, base))


def co2_zero_runs(spark: SparkSession, base: str) -> DataFrame:
    return legacy.co2_zero_runs(legacy_migration(spark, base))


def legacy_rebuild_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return legacy.rebuild_reconciliation(legacy_migration(spark, base), daily_emissions(spark, base))


def emissions_history_upsert(spark: SparkSession, base: str) -> DataFrame:
    return legacy.upsert_history(legacy_migration(spark, base), daily_emissions(spark, base))


# ---- writes -------------------------------------------------------------------------------------

def csv_day_export(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Exports the emissions table as CSV per data day and returns the rows read back."""
    out_path = out_path or gs.run_dir(_ready(spark), "csv_day_export")
    sinks.write_csv_days(daily_emissions(spark, base), out_path, rebuilt=tables.readings(spark, base))
    return sinks.read_csv_days(spark, out_path, EMISSIONS_TABLE)


def hourly_csv_file(spark: SparkSession, base: str, as_of: dt.date | str | None = None, out_path: str | None = None) -> DataFrame:
    """Exports the hourly table as one CSV file and returns its lines, numbered from 1.

    The file keeps its last content when the table is empty; without a file there are no lines.
    """
    root = gs.run_dir(_ready(spark), "hourly_csv_file")
    out_path = out_path or f"{root}/hourly.csv"
    sinks.write_csv_file(monthly_hourly(spark, base, as_of), out_path, ["day", "time", "site_id"], root)
    if not sinks.path_exists(spark, out_path):
        return spark.createDataFrame([], HOURLY_FILE).select(F.lit(0).cast("long").alias("line"), "*")
    return sinks.numbered_lines(sinks.read_csv_file(spark, out_path, HOURLY_FILE))


def build_emissions_table(spark: SparkSession, base: str, table_path: str) -> None:
    """Writes the emissions table by day; rerunning a day replaces it, also when no row of it is left."""
    sinks.write_days(daily_emissions(spark, base), table_path, rebuilt=tables.readings(spark, base))


def build_basic_table(spark: SparkSession, base: str, table_path: str, csv_path: str | None = None) -> None:
    """Writes the basic table by day and, with ``csv_path``, the days of this run as CSV."""
    days = tables.readings(_ready(spark), base).select("day").distinct()
    sinks.write_days(daily_basic(spark, base), table_path, rebuilt=days)
    if csv_path:
        stored = spark.read.parquet(table_path).join(days, "day", "left_semi")
        sinks.write_csv_days(stored, csv_path, rebuilt=days)


def build_monthly_table(spark: SparkSession, base: str, table_path: str,
                        as_of: dt.date | str | None = None, csv_path: str | None = None) -> bool:
    """Replaces the whole hourly table, and with ``csv_path`` its export as one file, unless the rebuild is empty."""
    replaced = sinks.replace_table(monthly_hourly(spark, base, as_of), table_path)
    if replaced and csv_path:
        stored = spark.read.parquet(table_path).select(*HOURLY_FILE.fieldNames())
        sinks.write_csv_file(stored, csv_path, ["day", "time", "site_id"], gs.run_dir(spark, "monthly_csv"))
    return replaced


def land_readings(spark: SparkSession, base: str, table_path: str, quarantine_path: str) -> None:
    """Writes clean typed readings by day and those without a usable time to a quarantine."""
    clean = readings_conform(spark, base)
    sinks.write_days(clean, table_path, rebuilt=tables.readings(spark, base))
    sinks.write_days(clean.where("NOT time_ok"), quarantine_path, rebuilt=tables.readings(spark, base))


def gate_report(spark: SparkSession, base: str) -> DataFrame:
    """Site-days the emissions build drops, with the feeds they lack."""
    return complete_site_days(spark, base).where("NOT complete_emissions")



# ---- energy roll-ups ------------------------------------------------------------------------

def _site_energy(spark: SparkSession, base: str) -> DataFrame:
    return reports.site_energy_sums(ingest.emissions_before_fill(tables.dealt_readings(_ready(spark), base)))


def site_daily_energy(spark: SparkSession, base: str) -> DataFrame:
    """Daily MWh of wind, solar, demand, imports and exports and tonnes of CO2 per site."""
    return reports.energy_ratios(_site_energy(spark, base))


def zone_daily_energy(spark: SparkSession, base: str) -> DataFrame:
    """The daily site energies summed per zone."""
    return reports.energy_ratios(reports.zone_energy_sums(_site_energy(spark, base), tables.sites(spark, base)))


# ---- table writes of the old store and the landed responses ---------------------------------

def write_legacy_migration(spark: SparkSession, base: str, table_path: str, quarantine_path: str) -> None:
    """Writes the typed history by day and the rows left out (bad time, ambiguous, superseded)."""
    history = tables.legacy_emissions(_ready(spark), base)
    sinks.write_days(legacy.migrated(history), table_path)
    sinks.replace_table(legacy.migration_quarantine(history), quarantine_path, partition=None)


def upsert_history_table(spark: SparkSession, base: str, history_path: str, staging_root: str) -> None:
    """Replaces, in the stored history, every site-day the readings rebuild covers.

    Repeating it with the same inputs leaves the table unchanged.
    """
    rebuilt = daily_emissions(spark, base)
    sinks.replace_site_days(spark, rebuilt, rebuilt.select("site_id", "day").distinct(), history_path,
                            EMISSIONS_TABLE, staging_root)


def build_payload_emissions_table(spark: SparkSession, base: str, table_path: str,
                                  quarantine_path: str) -> None:
    """Emissions rows from landed responses, by day, with unusable attempts quarantined."""
    payloads = tables.payloads(_ready(spark), base)
    sinks.write_days(payload_ingest.payload_emissions_rows(payloads), table_path, rebuilt=payloads)
    sinks.write_days(pl.unusable_attempts(payloads).drop("body"), quarantine_path, rebuilt=payloads)


def build_payload_basic_table(spark: SparkSession, base: str, table_path: str, quarantine_path: str) -> None:
    payloads = tables.payloads(_ready(spark), base)
    sinks.write_days(payload_ingest.payload_basic_rows(payloads), table_path, rebuilt=payloads)
    sinks.write_days(pl.unusable_attempts(payloads).drop("body"), quarantine_path, rebuilt=payloads)


def build_payload_monthly_table(spark: SparkSession, base: str, table_path: str, quarantine_path: str,
                                as_of: dt.date | str | None = None) -> bool:
    payloads = tables.payloads(_ready(spark), base)
    sinks.write_days(pl.unusable_attempts(payloads).drop("body"), quarantine_path, rebuilt=payloads)
    return sinks.replace_table(payload_ingest.payload_monthly_rows(payloads, as_of), table_path)


def land_payload_readings(spark: SparkSession, base: str, table_path: str, quarantine_path: str) -> None:
    """Typed readings of every usable response by day; reloading the same responses changes nothing."""
    payloads = tables.payloads(_ready(spark), base)
    sinks.write_days(pl.landed_readings(payloads), table_path, rebuilt=payloads)
    sinks.write_days(pl.unusable_attempts(payloads).drop("body"), quarantine_path, rebuilt=payloads)
