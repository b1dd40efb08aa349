"""Writers of the grid tables: partitioned by data day, rerun-safe.

* ``write_days`` replaces exactly the day partitions present in the batch
  (dynamic partition overwrite), so a rerun of a day replaces it instead of
  appending a second copy. Told which days were rebuilt, it also empties those
  that have no rows any more.
* ``replace_table`` swaps the whole table, but never for an empty result.
* ``replace_site_days`` replaces whole site-days inside their day partitions.
* ``write_csv_days`` exports one folder of CSV files per data day.
* ``write_csv_file`` exports a whole table as one CSV file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from gridflow.functions.numeric import plain_decimal_text
from gridflow.session import materialize

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_DATE_FORMAT = "dd-MMM-yyyy"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a stored file, or of all files in a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.getContentSummary(hpath).getLength()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this library created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def clustered_by_day(df: DataFrame, partition: str = "day") -> DataFrame:
    """Rows range-partitioned by day, then site, so each task writes few day folders.

    Without it every task writes a file into every day it holds, so a write
    produces tasks x days small files. Range partitioning keeps a large day
    split over several tasks by site, so no task receives a whole day.
    """
    keys = [F.col(partition)] + ([F.col("site_id")] if "site_id" in df.columns else [])
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _day_files(spark: SparkSession, path: str, partition: str, day) -> set[str]:
    """The files of a stored day; none for a day that was never stored."""
    fs, folder = _fs_and_path(spark, f"{path.rstrip('/')}/{partition}={day}")
    return {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()


def _empty_day(spark: SparkSession, path: str, partition: str, day, fmt: str, schema: StructType) -> None:
    """Leaves a stored day without rows."""
    blank = StructType([f for f in schema.fields if f.name != partition])
    spark.createDataFrame([], blank).write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{partition}={day}")


def write_days(df: DataFrame, path: str, partition: str = "day", fmt: str = "parquet", *,
               rebuilt: DataFrame | None = None, options: dict | None = None) -> None:
    """Writes ``df`` partitioned by day, replacing only the days it contains and those in ``rebuilt``.

    ``rebuilt`` has the column ``partition``: the days that ``df`` was computed for. Without it, a day that lost its
    last row would keep its old ones.
    """
    spark = df.sparkSession
    days = [] if rebuilt is None else [r[0] for r in rebuilt.select(partition).distinct().collect()]  # at most a calendar's days
    before = {day: files for day in days if (files := _day_files(spark, path, partition, day))}
    (clustered_by_day(df, partition)
     .write.mode("overwrite")
     .options(**(options or {}))
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition)
     .format(fmt)
     .save(path))
    for day, files in before.items():
        if _day_files(spark, path, partition, day) == files:  # the write had no rows for it
            _empty_day(spark, path, partition, day, fmt, df.schema)


def append_days(df: DataFrame, path: str, partition: str = "day") -> None:
    clustered_by_day(df, partition).write.mode("append").partitionBy(partition).parquet(path)


def replace_table(df: DataFrame, path: str, partition: str | None = "day") -> bool:
    """Replaces the table at ``path`` with ``df`` unless ``df`` is empty.

    The result is checkpointed first (to the cluster's checkpoint folder), so
    the emptiness test and the write read the same materialised rows.
    Returns whether the table was replaced.
    """
    data = materialize(df)
    if data.isEmpty():
        return False
    writer = data.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return True


def replace_site_days(spark: SparkSession, fresh: DataFrame, touched: DataFrame, path: str,
                      schema: StructType, staging_root: str) -> None:
    """Replaces every touched (site_id, day) of the day-partitioned table at ``path``.

    Untouched site-days of the touched days are kept. The merged days are
    staged first, because a table cannot be overwritten while it is read.
    """
    days = touched.select("day").distinct()
    merged = fresh.select(*schema.fieldNames())
    if path_exists(spark, path):
        current = spark.read.schema(schema).parquet(path).join(days, "day", "left_semi")
        kept = current.join(touched.select("site_id", "day"), ["site_id", "day"], "left_anti")
        merged = kept.select(*schema.fieldNames()).unionByName(merged)
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy("day").parquet(staging)
    (spark.read.schema(schema).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    # a day that lost its last row is not in the staged rows: its partition becomes an empty one
    left = spark.read.schema(schema).parquet(staging).select("day").distinct()
    for row in days.join(left, "day", "left_anti").collect():
        _empty_day(spark, path, "day", row["day"], "parquet", schema)
    remove_own_folder(spark, staging)


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text, so no number is written with an exponent."""
    return df.select(*[
        plain_decimal_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv_days(df: DataFrame, path: str, partition: str = "day", rebuilt: DataFrame | None = None) -> None:
    """CSV with a header, one folder per data day, times as ``yyyy-MM-dd HH:mm:ss``."""
    write_days(csv_ready(df), path, partition, "csv", rebuilt=rebuilt,
               options={"header": "true", "timestampNTZFormat": CSV_TIME_FORMAT})


def write_csv_file(df: DataFrame, path: str, order: list[str], staging_root: str) -> bool:
    """One CSV file with one header, its lines in the given order; an earlier file is replaced as a whole.

    Tasks write sorted stretches of the table side by side, and the file system then joins them in order, so no
    task handles all rows. An empty ``df`` leaves an earlier file as it was. Dates are written like ``05-Apr-2026``.
    Returns whether the file was written.
    """
    spark = df.sparkSession
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    (csv_ready(df).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.options(header="false", timestampNTZFormat=CSV_TIME_FORMAT, dateFormat=CSV_DATE_FORMAT).csv(f"{staging}/parts"))
    fs, _ = _fs_and_path(spark, staging)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    parts = sorted((f.getPath() for f in fs.listStatus(hpath(f"{staging}/parts")) if f.getPath().getName().startswith("part-") and f.getLen()),
                   key=lambda p: p.getName())
    if parts:
        whole = hpath(f"{staging}/whole.csv")
        out = fs.create(whole)
        out.write(bytearray((",".join(df.columns) + "\n").encode()))
        for part in parts:
            lines = fs.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(lines, out, conf, False)
            lines.close()
        out.close()
        target = fs.makeQualified(hpath(path))
        fs.mkdirs(target.getParent())
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        how = spark.sparkContext._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(fs.makeQualified(whole), target, how)
    remove_own_folder(spark, staging)
    return bool(parts)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of one file with ``line``, their number from 1, counted block by block."""
    placed = lines.select("*", F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"))
    # one row per block of the file, so this window stays small
    before = F.sum("_lines").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (placed.groupBy("_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
              .select("_block", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return placed.join(blocks, "_block").select((F.col("_at") + F.col("_shift")).alias("line"), *lines.columns)


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The lines of a CSV file written by ``write_csv_file``, with typed columns."""
    return (spark.read.options(header="true", timestampNTZFormat=CSV_TIME_FORMAT, dateFormat=CSV_DATE_FORMAT)
            .schema(schema).csv(path))


def read_csv_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads an export back with typed columns; ``day`` comes from the folder names."""
    file_schema = StructType([f for f in schema.fields if f.name != "day"]
                             + [StructField("day", DateType(), True)])
    frame = (spark.read.option("header", True)
             .option("timestampNTZFormat", CSV_TIME_FORMAT)
             .schema(file_schema)
             .csv(path))
    return frame.select(*schema.fieldNames())
