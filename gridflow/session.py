"""Session settings and the shared work folder of a cluster.

Jobs treat every clock time as naive local time. Some Spark datetime
functions still route ``TIMESTAMP_NTZ`` values through the session zone, so
the jobs pin the session zone to UTC, where that routing is the identity.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "gridflow", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    ``master=None`` keeps the master given by ``spark-submit``; likewise
    ``shuffle_partitions=None`` keeps the cluster's setting.
    """
    builder = SparkSession.builder
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make naive-time arithmetic and formatting zone-free for this session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without
    that setting gets a folder of its own, since on one machine a local folder
    is shared by every task.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        current = sc.getCheckpointDir()
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder all executors share before running gridflow jobs"
        )
    folder = tempfile.mkdtemp(prefix="gridflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage.

    Used where one intermediate feeds several reductions: the rows are written
    once (surviving the loss of an executor) instead of recomputed per branch.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    base = shared_dir(spark)
    return f"{base}/gridflow/{job}/{uuid.uuid4().hex}"
