"""Sales over time and by place: monthly, yearly and periodic KPIs, growth, weekday and hour
patterns, states and cities.

GMV is the sum of item price; an order counts once however many items it has.  Items are summed
to order grain before they meet the order table, so every later aggregate is over orders.
The per-month tables are bounded by the calendar span, not by the data size, which is why
windows over them (previous month, totals) may run in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import month_label, weekday_name, weekday_number, year_label
from emporium.functions.numeric import round_money, round_ratio
from emporium.functions.text import place_key
from emporium.operators.marts import DELIVERED, buyer_sales, order_sales, orders_with_status
from emporium.plans.basics import city_centroids_of
from emporium.sources.store import store_table
from emporium.sources.tables import Tables, tables

_TS = "order_purchase_timestamp"


def _monthly(t: Tables, status: str | None) -> DataFrame:
    """Per month with items: exact gmv, orders and item rows."""
    sales = order_sales(t, status, _TS).withColumn("month", month_label(F.col(_TS)))
    return sales.groupBy("month").agg(F.sum("gmv").alias("gmv"),
                                      F.count(F.lit(1)).alias("orders"),
                                      F.sum("items").alias("items"))


def monthly_gmv(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Monthly GMV, orders, customer records and average order value of delivered orders."""
    t = tables(spark, source)
    sales = order_sales(t, status, "customer_id", _TS).withColumn("month", month_label(F.col(_TS)))
    return monthly_gmv_of(sales)


def monthly_gmv_of(sales: DataFrame) -> DataFrame:
    """The monthly report from order-grain rows (``month``, ``customer_id``, ``gmv``)."""
    g = sales.groupBy("month").agg(F.count(F.lit(1)).alias("order_cnt"),
                                   F.count_distinct("customer_id").alias("customer_cnt"),
                                   F.sum("gmv").alias("_gmv"))
    return g.select("month", "order_cnt", "customer_cnt",
                    round_money(F.col("_gmv"), 0).alias("gmv"),
                    round_ratio(F.col("_gmv"), F.col("order_cnt"), 1, scale=2).alias("avg_order_value")
                    ).orderBy("month")


def store_monthly_gmv(spark: SparkSession, source: str | Tables, folder: str | None = None) -> DataFrame:
    """Store the monthly report as the newest ``monthly_gmv`` and return the stored rows by month."""
    return store_table(monthly_gmv(spark, source), "monthly_gmv", folder).orderBy("month")


def monthly_item_trend(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Monthly GMV, orders and mean item price over orders of every status."""
    m = _monthly(tables(spark, source), None)
    return m.select("month", round_money(F.col("gmv"), 2).alias("gmv"), "orders",
                    round_ratio(F.col("gmv"), F.col("items"), 2, scale=2).alias("avg_item_price")
                    ).orderBy("month")


def yearly_comparison(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Purchase years by GMV, orders, AOV and sales per active month, flagging partial years."""
    t = tables(spark, source)
    sales = order_sales(t, status, _TS).select(
        F.year(F.col(_TS)).alias("year"), month_label(F.col(_TS)).alias("month"), "gmv")
    y = sales.groupBy("year").agg(F.sum("gmv").alias("_gmv"), F.count(F.lit(1)).alias("orders"),
                                  F.count_distinct("month").alias("active_months"))
    return y.select(
        "year", round_money(F.col("_gmv"), 2).alias("gmv"), "orders",
        round_ratio(F.col("_gmv"), F.col("orders"), 2, scale=2).alias("aov"),
        "active_months",
        round_ratio(F.col("_gmv"), F.col("active_months"), 2, scale=2).alias("gmv_per_active_month"),
        F.when(F.col("active_months") < 12, 1).otherwise(0).alias("partial_year")).orderBy("year")


def _month_index(label):
    return F.substring(label, 1, 4).cast("bigint") * 12 + F.substring(label, 6, 2).cast("bigint")


def gmv_trend_summary(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Peak month and least-squares slopes of monthly orders and AOV per calendar month.

    The orders slope is computed from exact integer sums and one final division.
    """
    m = _monthly(tables(spark, source), status)
    m = m.withColumn("_idx", _month_index(F.col("month")))
    m = m.withColumn("x", F.col("_idx") - F.min("_idx").over(Window.partitionBy()))
    m = m.withColumn("aov", F.col("gmv").cast("double") / F.col("orders").cast("double"))
    n = F.count(F.lit(1))
    sx, sy = F.sum("x"), F.sum("orders")
    sxy, sxx = F.sum(F.col("x") * F.col("orders")), F.sum(F.col("x") * F.col("x"))
    num = (n * sxy - sx * sy).cast("double")
    den = (n * sxx - sx * sx).cast("double")
    return m.agg(
        F.max_by("month", F.struct(F.col("gmv"), -F.col("x"))).alias("peak_month"),
        F.max("gmv").alias("_peak"),
        F.when((n >= 2) & (den != 0), num / den).alias("orders_slope"),
        F.when(n >= 2, F.regr_slope("aov", "x")).alias("aov_slope"),
    ).select("peak_month", round_money(F.col("_peak"), 2).alias("peak_gmv"), "orders_slope", "aov_slope")


def gmv_yoy_growth(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """GMV of each month with sales against the same calendar month a year earlier."""
    m = _monthly(tables(spark, source), status).select("month", "gmv")
    prior = m.select(F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 12),
                                   "yyyy-MM").alias("month"), F.col("gmv").alias("_prior"))
    j = m.join(prior, "month", "left")
    return j.select(
        "month", round_money(F.col("gmv"), 2).alias("gmv"),
        round_money(F.col("_prior"), 2).alias("gmv_prior_year"),
        round_ratio(F.col("gmv") - F.col("_prior"), F.col("_prior"), 4, scale=2).alias("yoy_growth")
    ).orderBy("month")


def gmv_growth_breakdown(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Each month's GMV change against the previous month with sales, split into a volume
    effect (change in orders at the previous AOV) and a value effect (the rest), exactly."""
    m = _monthly(tables(spark, source), status)
    w = Window.orderBy("month")
    m = m.withColumn("_pg", F.lag("gmv").over(w)).withColumn("_po", F.lag("orders").over(w))
    change = F.col("gmv") - F.col("_pg")
    volume_num = (F.col("orders") - F.col("_po")) * F.col("_pg")
    value_num = change * F.col("_po") - volume_num
    return m.select(
        "month", round_money(F.col("gmv"), 2).alias("gmv"),
        round_money(change, 2).alias("gmv_change"),
        round_ratio(volume_num, F.col("_po"), 2, scale=2).alias("volume_effect"),
        round_ratio(value_num, F.col("_po"), 2, scale=2).alias("value_effect")).orderBy("month")


_PERIODS = {
    "day": lambda ts: F.to_date(ts),
    "week": lambda ts: F.to_date(F.date_trunc("week", ts)),
    "month": lambda ts: F.to_date(F.date_trunc("month", ts)),
}


def period_kpis(spark: SparkSession, source: str | Tables, grain: str = "month",
                status: str = DELIVERED) -> DataFrame:
    """GMV, orders, distinct buyers and AOV per day, Monday-based week or month."""
    if grain not in _PERIODS:
        raise ValueError(f"grain must be one of {sorted(_PERIODS)}")
    t = tables(spark, source)
    sales = buyer_sales(t, status, _TS).withColumn("period_start", _PERIODS[grain](F.col(_TS)))
    g = sales.groupBy("period_start").agg(F.sum("gmv").alias("_gmv"), F.count(F.lit(1)).alias("orders"),
                                          F.count_distinct("customer_unique_id").alias("buyers"))
    return g.select("period_start", round_money(F.col("_gmv"), 2).alias("gmv"), "orders", "buyers",
                    round_ratio(F.col("_gmv"), F.col("orders"), 2, scale=2).alias("aov")
                    ).orderBy("period_start")


def orders_by_weekday(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Delivered orders per day of the week, Monday first, with shares."""
    oh = orders_with_status(tables(spark, source), status, _TS)
    g = oh.groupBy(weekday_number(F.col(_TS)).alias("weekday_num"),
                   weekday_name(F.col(_TS)).alias("weekday_name")).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return g.select(F.col("weekday_num").cast("int"), "weekday_name", "orders",
                    round_ratio(F.col("orders"), total, 4).alias("share")).orderBy("weekday_num")


def orders_by_hour(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Delivered orders per hour of purchase; all 24 hours, 0 where there were none."""
    oh = orders_with_status(tables(spark, source), status, _TS)
    counts = oh.groupBy(F.hour(F.col(_TS)).alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    j = hours.join(F.broadcast(counts), "hour", "left").withColumn("orders", F.coalesce("_n", F.lit(0)))
    total = F.sum("orders").over(Window.partitionBy())
    return j.select("hour", F.col("orders").cast("bigint").alias("orders"),
                    round_ratio(F.col("orders"), total, 4).alias("share")).orderBy("hour")


def weekday_vs_weekend(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Weekday against weekend purchases: orders, GMV, AOV and orders per selling day."""
    sales = order_sales(tables(spark, source), status, _TS)
    sales = sales.select(
        F.when(F.weekday(F.col(_TS)) >= 5, "weekend").otherwise("weekday").alias("day_type"),
        F.to_date(F.col(_TS)).alias("day"), "gmv")
    g = sales.groupBy("day_type").agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("_gmv"),
                                      F.count_distinct("day").alias("_days"))
    return g.select("day_type", "orders", round_money(F.col("_gmv"), 2).alias("gmv"),
                    round_ratio(F.col("_gmv"), F.col("orders"), 2, scale=2).alias("aov"),
                    round_ratio(F.col("orders"), F.col("_days"), 2).alias("orders_per_day")
                    ).orderBy("day_type")


def state_sales(spark: SparkSession, source: str | Tables, n: int = 10, status: str = DELIVERED) -> DataFrame:
    """The ``n`` customer states with the largest GMV, with orders and share of all GMV."""
    t = tables(spark, source)
    sales = order_sales(t, status, "customer_id").join(
        t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    g = sales.groupBy("customer_state").agg(F.sum("gmv").alias("_gmv"), F.count(F.lit(1)).alias("orders"))
    # One row per state: the total and the rank are windows over a small table.
    g = g.withColumn("_total", F.sum("_gmv").over(Window.partitionBy())).withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("_gmv").desc(), F.col("customer_state").asc_nulls_first())))
    return g.where(F.col("_rank") <= n).orderBy("_rank").select(
        "customer_state", round_money(F.col("_gmv"), 2).alias("gmv"), "orders",
        round_ratio(F.col("_gmv"), F.col("_total"), 4, scale=2).alias("share"))


def city_sales_geo(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """GMV and orders per customer city with the city's mean map position.

    Geolocation points are reduced to one row per (state, city key) before the join, so the
    join meets one row per city on each side.
    """
    t = tables(spark, source)
    customers = t.customers.select("customer_id", "customer_state",
                                   place_key(F.col("customer_city")).alias("city"))
    sales = order_sales(t, status, "customer_id").join(customers, "customer_id", "left")
    g = sales.groupBy("customer_state", "city").agg(F.sum("gmv").alias("_gmv"),
                                                    F.count(F.lit(1)).alias("orders"))
    geo = city_centroids_of(t.geolocation).select(
        F.col("state").alias("customer_state"), "city", "latitude", "longitude")
    j = g.join(geo, ["customer_state", "city"], "left")
    return j.select("customer_state", "city", round_money(F.col("_gmv"), 2).alias("gmv"), "orders",
                    "latitude", "longitude").orderBy("customer_state", "city")
