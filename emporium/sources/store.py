"""A versioned Parquet store whose readers only ever see complete versions.

Each version of a dataset is written to its own folder by Spark's commit protocol; only after
that write has committed is a one-row commit marker written under ``commits/version=<v>``.
Readers pick the newest committed version, so a job stopped halfway leaves the previous version
visible, and rewriting an uncommitted version (same name) finishes the interrupted run.
Nothing here deletes an earlier version.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import shared_dir


def _commits(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder.rstrip('/')}/commits")
    except AnalysisException:
        return None


def count_versions(spark: SparkSession, folder: str) -> int:
    """The number of committed versions."""
    c = _commits(spark, folder)
    return 0 if c is None else c.count()


def committed_rows(spark: SparkSession, folder: str, version: str) -> int | None:
    """The rows of a committed version; None if it was never committed.  Only its own marker is read."""
    try:
        return spark.read.parquet(f"{folder.rstrip('/')}/commits/version={version}").first()["rows"]
    except AnalysisException:
        return None


def write_version(df: DataFrame, folder: str, version: str) -> int:
    """Write ``df`` as ``version`` of the dataset in ``folder`` and commit it; returns its rows.

    The data folder of a version is replaced only if that version was never committed, i.e.
    only an interrupted attempt of the same version is ever overwritten.
    """
    spark = df.sparkSession
    base = folder.rstrip("/")
    done = committed_rows(spark, base, version)
    if done is not None:
        return done
    df.write.mode("overwrite").parquet(f"{base}/data/version={version}")
    rows = spark.read.parquet(f"{base}/data/version={version}").count()
    marker = spark.createDataFrame([(version, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), rows)],
                                   "version_name string, committed_at timestamp_ntz, rows long")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{base}/commits/version={version}")
    return rows


def read_version(spark: SparkSession, folder: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/data/version={version}")


def read_latest(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame | None:
    """The version committed last, or that of the highest number if versions are ``numbered``; None without any."""
    c = _commits(spark, folder)
    order = F.col("version_name").cast("bigint") if numbered else F.col("committed_at")
    newest = None if c is None else c.agg(F.max(F.struct(order.alias("order"), "version_name"))).first()[0]
    return None if newest is None else read_version(spark, folder, newest["version_name"])


def store_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the table ``name`` and return the stored rows.

    Tables lie in ``folder``, by default ``tables`` in the cluster's shared folder.
    """
    home = f"{(folder or f'{shared_dir(df.sparkSession)}/tables').rstrip('/')}/{name}"
    version = uuid.uuid4().hex
    write_version(df, home, version)
    return read_version(df.sparkSession, home, version)
