"""Datasets stored in monthly parts, of which a job replaces only those that change.

Several datasets about orders can lie in one folder.  Each is written as
``<dataset>/version=<v>/part=<month>``, and a list of the parts that count is committed last, for
all datasets at once.  So readers see the state before or after a job, never one in between, and a
job that was stopped leaves only folders that no list names.  One job at a time may write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emporium.sources.store import read_latest, write_version

_PARTS = "dataset string, part string, version string, rows long, first_order long, last_order long"
#: The part of rows without a month.
UNDATED = "none"


def part_of(month: str) -> Column:
    """The part that a row of this month belongs to."""
    return F.coalesce(F.col(month), F.lit(UNDATED))


def current_parts(spark: SparkSession, folder: str) -> list[Row]:
    """The committed parts of all datasets in ``folder``, one row for each month and dataset."""
    listed = read_latest(spark, f"{folder}/parts")
    return [] if listed is None else listed.collect()


def parts_with(orders: DataFrame, parts: list[Row]) -> list[Row]:
    """The parts whose range of order ids holds an ``order_id`` of ``orders``."""
    if not parts:
        return []
    ranges = orders.sparkSession.createDataFrame(
        [(i, p.first_order, p.last_order) for i, p in enumerate(parts)], "at int, first_order long, last_order long")
    hit = orders.join(F.broadcast(ranges), F.col("order_id").between(F.col("first_order"), F.col("last_order")))
    return [parts[r["at"]] for r in hit.select("at").distinct().collect()]


def read_parts(spark: SparkSession, folder: str, parts: list[Row]) -> DataFrame:
    """The rows of one or more parts of a dataset."""
    return spark.read.parquet(*(f"{folder}/{p.dataset}/version={p.version}/part={p.part}" for p in parts))


def write_parts(rows: DataFrame, folder: str, dataset: str, spread: bool = True) -> list[Row]:
    """Write ``rows`` by ``purchase_month`` as new parts, which count once they are committed.

    Rows that were read from parts and not shuffled since lie by month already; they need no ``spread``.
    """
    version = uuid.uuid4().hex
    target = f"{folder}/{dataset}/version={version}"
    # Rebalancing gives each month few files and cuts a large month into several tasks.
    rows = rows.withColumn("part", part_of("purchase_month"))
    (rows.hint("rebalance", F.col("part")) if spread else rows).write.partitionBy("part").parquet(target)
    written = rows.sparkSession.read.schema("order_id long, part string").parquet(target)
    return written.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.min("order_id").alias("first_order"), F.max("order_id").alias("last_order")).select(
        F.lit(dataset).alias("dataset"), "part", F.lit(version).alias("version"), "rows", "first_order", "last_order").collect()


def commit_parts(spark: SparkSession, folder: str, parts: list[Row]) -> None:
    """Make ``parts`` the ones that readers see."""
    write_version(spark.createDataFrame([tuple(p) for p in parts], _PARTS).coalesce(1), f"{folder}/parts", uuid.uuid4().hex)
