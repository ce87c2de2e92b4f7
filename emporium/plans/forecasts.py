"""Forecasts of returning buyers and of product demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import month_label, month_start, months_between_labels
from emporium.operators.marts import DELIVERED, buyer_sales, delivered_items
from emporium.sources.tables import Tables, tables

BUYER = "customer_unique_id"


def returning_gmv_forecast(spark: SparkSession, source: str | Tables, last_month: str = "2018-08", horizon: int = 3,
                           status: str = DELIVERED) -> DataFrame:
    """Buyers and GMV to expect from returning buyers in the ``horizon`` months after ``last_month``.

    Buyers are grouped by the month of their first order.  What such a cohort brings in at an age of
    so many months is the mean, per buyer, over all earlier cohorts that have reached that age;
    those without sales at that age count as well.
    """
    last = F.lit(last_month)
    sales = buyer_sales(tables(spark, source), status, "order_purchase_timestamp").withColumn(
        "month", month_label(F.col("order_purchase_timestamp"))).where(F.col("month") <= last)
    monthly = sales.groupBy(BUYER, "month").agg(F.sum("gmv").alias("gmv"))
    # A buyer has at most one row for each month, so the list stays short.
    buyers = monthly.groupBy(BUYER).agg(F.min("month").alias("cohort"), F.collect_list(F.struct("month", "gmv")).alias("months"))
    by_age = (buyers.select("cohort", F.explode("months").alias("m"))
              .select("cohort", months_between_labels(F.col("m.month"), F.col("cohort")).alias("age"), "m.gmv")
              .groupBy("cohort", "age").agg(F.count("*").alias("buyers"), F.sum("gmv").alias("gmv")))
    # From here on the rows are bounded by the calendar.
    cohorts = by_age.where("age = 0").select("cohort", F.col("buyers").alias("size"), months_between_labels(last, F.col("cohort")).alias("reached"))
    reached = (cohorts.where("reached > 0").select("size", F.explode(F.sequence(F.lit(1), F.col("reached"))).alias("age"))
               .groupBy("age").agg(F.sum("size").cast("double").alias("asked")))
    back = by_age.where("age > 0").groupBy("age").agg(F.sum("buyers").alias("buyers"), F.sum("gmv").cast("double").alias("gmv"))
    rates = reached.join(back, "age").select("age", (F.col("buyers") / F.col("asked")).alias("buyer_rate"), (F.col("gmv") / F.col("asked")).alias("gmv_rate"))
    ahead = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("ahead"))
    expected = (cohorts.select("size", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"), "reached")
                .withColumn("age", F.col("reached") + F.col("ahead")).join(rates, "age")
                .groupBy("ahead").agg(F.sum(F.col("size") * F.col("buyer_rate")).alias("buyers"), F.sum(F.col("size") * F.col("gmv_rate")).alias("gmv")))
    return ahead.join(expected, "ahead", "left").select(
        month_label(F.add_months(month_start(last), F.col("ahead"))).alias("month"),
        F.coalesce("buyers", F.lit(0.0)).alias("expected_buyers"), F.coalesce("gmv", F.lit(0.0)).alias("expected_gmv")).orderBy("month")


def product_demand_forecast(spark: SparkSession, source: str | Tables, as_of: str = "2018-06-01", horizon_days: int = 28,
                            half_life_days: float = 180.0, status: str = DELIVERED) -> DataFrame:
    """Units that each product sold before ``as_of`` will sell in the ``horizon_days`` after it.

    A product is expected to keep its share of what all products sold in the last ``horizon_days``.
    The share is taken over its whole past, with units counting half as much for every
    ``half_life_days`` that they lie back: most products sell too rarely for the last weeks alone to
    tell.  ``actual_units`` is what then sold.
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    items = delivered_items(tables(spark, source), status, order_cols=("order_purchase_timestamp",), item_cols=("product_id",))
    age = F.datediff(cut, F.col("order_purchase_timestamp"))
    past = F.col("order_purchase_timestamp") < cut
    # Shares are added up in decimals, so that they don't depend on the order of the rows.
    weight = F.pow(F.lit(0.5), age / F.lit(half_life_days)).cast("decimal(20,18)")
    products = items.groupBy("product_id").agg(
        F.count_if(past).alias("past_units"), F.sum(F.when(past, weight)).cast("double").alias("weight"),
        F.count_if(past & (age <= horizon_days)).alias("recent"),
        F.count_if(~past & (F.col("order_purchase_timestamp") < cut + F.expr(f"INTERVAL {int(horizon_days)} DAYS"))).alias("actual_units"))
    market = products.agg((F.sum("recent") / F.sum("weight")).alias("level")).scalar()
    return products.where("past_units > 0").select("product_id", "past_units", "actual_units", (F.col("weight") * market).alias("expected_units"))
