"""Chart data as JSON documents, one per site and day, as a chart page fetches them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.sources.sinks import write_days

#: The arrays of a document, besides its one number.
SERIES = ["wind", "solar", "co2", "renewable", "interconnection", "sustainability"]
DOCUMENT = ("time array<string>, " + ", ".join(f"{c} array<double>" for c in SERIES) + ", latest_sustainability double")


def chart_documents(series: DataFrame) -> DataFrame:
    """(site_id, day, document): the arrays and the latest score of each site-day as one JSON object."""
    fields = ["time", *SERIES, "latest_sustainability"]
    return series.select("site_id", "day", F.to_json(F.struct(*fields)).alias("document"))


def write_chart_documents(series: DataFrame, path: str, exported: DataFrame | None = None) -> None:
    """Stores the documents by day and site, replacing all documents of the exported days.

    ``exported`` lists days to replace even if they have no document any more.
    """
    write_days(chart_documents(series), path, rebuilt=exported)


def read_chart_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents, one row per array position, counted from 0."""
    documents = spark.read.schema("site_id long, document string, day date").parquet(path)
    parsed = documents.select("site_id", "day", F.from_json("document", DOCUMENT).alias("d")).select("site_id", "day", "d.*")
    return parsed.select(
        "site_id", "day", "latest_sustainability", F.posexplode(F.arrays_zip("time", *SERIES)).alias("position", "p"),
    ).select("site_id", "day", "position", *[f"p.{c}" for c in ("time", *SERIES)], "latest_sustainability")
