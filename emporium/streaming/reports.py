"""Streaming versions of the order status mix, monthly delivery timeliness and monthly GMV.

Tables are read as Parquet file streams with their fixed schemas.  No watermark is set: rows
that arrive long after later rows still count, so the state keeps one row per status, per month
or per order.  Each micro-batch is stored as a committed version (see
:mod:`emporium.sources.store`), and Spark's checkpoint records which files were consumed, so a
stopped query restarts where it stopped without losing or counting a row twice; a replayed
micro-batch finds its version already committed.

The ``*_stream`` functions run the stream over everything available now and return the current
report; ``start_*`` functions return the running query for continuous use.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.dates import month_label
from emporium.functions.numeric import round_money, round_ratio
from emporium.operators.marts import DELIVERED
from emporium.plans.basics import status_mix_of
from emporium.plans.delivery import delivery_days, timeliness_of, timeliness_report
from emporium.session import shared_dir
from emporium.sources.store import read_latest, read_version, write_version
from emporium.sources.tables import SCHEMAS

_TS = "order_purchase_timestamp"

#: Micro-batches after which the order log of the GMV stream starts anew from each order's newest row.
BATCHES_PER_LOG = 50


def table_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``<root>/<table>.parquet`` (a file or a folder that new files land in)."""
    base = root.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[table]).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}/{table}[.]parquet")


def stream_home(spark: SparkSession, name: str, root: str, home: str | None) -> str:
    """Folder for a stream's checkpoint and stored results; by default one per source folder
    inside the cluster's shared folder, where later sessions find it and go on."""
    if home:
        return home.rstrip("/")
    key = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/streams/{name}-{key}"


def _version(epoch: int) -> str:
    return f"{epoch:012d}"


def _latest(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_latest(spark, folder, numbered=True)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_complete(agg: DataFrame, home: str, trigger: dict) -> StreamingQuery:
    """Store each complete aggregate of a micro-batch as a version."""
    def store(batch: DataFrame, epoch: int) -> None:
        write_version(batch, f"{home}/result", _version(epoch))

    return (agg.writeStream.outputMode("complete").foreachBatch(store)
            .option("checkpointLocation", f"{home}/checkpoint").trigger(**trigger).start())


def start_order_status_mix(spark: SparkSession, root: str, home: str | None = None,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    home = stream_home(spark, "order_status_mix", root, home)
    counts = (table_stream(spark, root, "order_headers", max_files_per_trigger)
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")))
    return _start_complete(counts, home, trigger or {"availableNow": True})


def order_status_mix_stream(spark: SparkSession, source: str, home: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Order counts per status kept current from the order stream, with shares."""
    home = stream_home(spark, "order_status_mix", source, home)
    _run(start_order_status_mix(spark, source, home, max_files_per_trigger=max_files_per_trigger))
    latest = _latest(spark, f"{home}/result")
    if latest is None:
        return spark.createDataFrame([], "order_status string, orders bigint, share double")
    return status_mix_of(latest.select("order_status", "orders"))


def start_delivery_timeliness(spark: SparkSession, root: str, home: str | None = None, trigger: dict | None = None,
                              status: str = DELIVERED, max_files_per_trigger: int | None = None) -> StreamingQuery:
    home = stream_home(spark, "delivery_timeliness", root, home)
    orders = table_stream(spark, root, "order_headers", max_files_per_trigger).where(
        (F.col("order_status") == F.lit(status)) & F.col("order_delivered_customer_date").isNotNull())
    return _start_complete(timeliness_of(delivery_days(orders)), home, trigger or {"availableNow": True})


def delivery_timeliness_stream(spark: SparkSession, source: str, home: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly delivery speed and late share kept current from the order stream."""
    home = stream_home(spark, "delivery_timeliness", source, home)
    _run(start_delivery_timeliness(spark, source, home, max_files_per_trigger=max_files_per_trigger))
    latest = _latest(spark, f"{home}/result")
    if latest is None:
        return spark.createDataFrame([], "month string, orders bigint, avg_days_to_deliver double, "
                                         "avg_days_vs_estimate double, late_share double")
    return timeliness_report(latest)


def _order_state(spark: SparkSession, root: str, status: str, max_files_per_trigger: int | None) -> DataFrame:
    """Per order, from both streams whichever arrives first: month, customer, delivered flag,
    exact item sum and item rows."""
    orders = table_stream(spark, root, "order_headers", max_files_per_trigger).select(
        "order_id", month_label(F.col(_TS)).alias("month"), "customer_id",
        (F.col("order_status") == F.lit(status)).cast("int").alias("delivered"),
        F.lit(None).cast("decimal(18,2)").alias("price"), F.lit(0).alias("item"))
    items = table_stream(spark, root, "order_items", max_files_per_trigger).select(
        "order_id", F.lit(None).cast("string").alias("month"), F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("int").alias("delivered"), "price", F.lit(1).alias("item"))
    return orders.unionByName(items).groupBy("order_id").agg(
        F.max("month").alias("month"), F.max("customer_id").alias("customer_id"),
        F.max("delivered").alias("delivered"), F.sum("price").alias("gmv"), F.sum("item").alias("items"))


def _newest_orders(log: DataFrame) -> DataFrame:
    """The last logged row of each order."""
    state = F.struct("month", "customer_id", "delivered", "gmv", "items")
    return log.groupBy("order_id").agg(F.max_by(state, "epoch").alias("o")).select("order_id", "o.*")


def start_monthly_gmv(spark: SparkSession, root: str, home: str | None = None, trigger: dict | None = None,
                      status: str = DELIVERED, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep monthly GMV current.

    Each micro-batch carries the orders whose totals changed.  They are appended to an order log
    partitioned by month; only the months they touch are recomputed (from each order's newest
    log row, pruned to those months) and merged into the previous report version.  After
    ``BATCHES_PER_LOG`` batches a new log starts with the newest row of each order, so what a batch
    reads does not grow with the age of the stream.
    """
    home = stream_home(spark, "monthly_gmv", root, home)

    def store(batch: DataFrame, epoch: int) -> None:
        def log(number: int) -> str:
            return f"{home}/order_log/{number:06d}"

        def append(rows: DataFrame, number: int, at: int) -> None:
            rows.write.mode("overwrite").partitionBy("month").parquet(f"{log(number)}/epoch={_version(at)}")

        def logged(number: int) -> DataFrame:
            return spark.read.schema(f"{batch_schema}, epoch long").parquet(log(number))

        batch_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
        number, place = divmod(epoch, BATCHES_PER_LOG)
        if number and not place:
            append(_newest_orders(logged(number - 1)), number, epoch - 1)
        append(batch, number, epoch)
        # The months are read back, so the batch itself is computed once.
        touched = [r["month"] for r in logged(number).where((F.col("epoch") == epoch) & F.col("month").isNotNull())
                   .select("month").distinct().collect()]
        previous = read_version(spark, f"{home}/result", _version(epoch - 1)) if epoch else None
        if touched:
            newest = _newest_orders(logged(number).where(F.col("month").isin(touched)))
            fresh = (newest.where((F.col("delivered") == 1) & (F.col("items") > 0))
                     .groupBy("month").agg(F.count(F.lit(1)).alias("order_cnt"),
                                           F.count_distinct("customer_id").alias("customer_cnt"),
                                           F.sum("gmv").alias("gmv")))
            kept = previous.where(~F.col("month").isin(touched)) if previous is not None else None
            report = fresh if kept is None else kept.unionByName(fresh)
        else:
            report = previous if previous is not None else spark.createDataFrame(
                [], "month string, order_cnt bigint, customer_cnt bigint, gmv decimal(28,2)")
        write_version(report, f"{home}/result", _version(epoch))

    state = _order_state(spark, root, status, max_files_per_trigger)
    return (state.writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", f"{home}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())


def monthly_gmv_stream(spark: SparkSession, source: str, home: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The monthly GMV report kept current while orders and items arrive as streams."""
    home = stream_home(spark, "monthly_gmv", source, home)
    _run(start_monthly_gmv(spark, source, home, max_files_per_trigger=max_files_per_trigger))
    latest = _latest(spark, f"{home}/result")
    if latest is None:
        return spark.createDataFrame([], "month string, order_cnt bigint, customer_cnt bigint, gmv double, "
                                         "avg_order_value double")
    return latest.select("month", "order_cnt", "customer_cnt", round_money(F.col("gmv"), 0).alias("gmv"),
                         round_ratio(F.col("gmv"), F.col("order_cnt"), 1, scale=2).alias("avg_order_value")
                         ).orderBy("month")
