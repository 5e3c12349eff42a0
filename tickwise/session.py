"""Session helpers: UTC time, table paths and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every time in the tick data is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A repeated field name is valid JSON; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session that
    has none gets a fresh folder of its own; a cluster session without one is
    an error, because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tickwise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/work/{job}/{uuid.uuid4().hex}"


def job_path(spark: SparkSession, job: str, base: str) -> str:
    """The folder of a restartable job under the shared folder; it depends on the job and its input only.

    A job that is launched again finds its checkpoint there and goes on.
    """
    folder = (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")
    return f"{folder}/jobs/{job}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer partitions than slots.

    A small input in one or two large files would otherwise parse on one or
    two cores. Large inputs already have many splits and pass unchanged, so
    no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
