"""Payment analyses: yearly payment mix, instalment use and a yearly pivot by payment type.

Payment types compare exactly as stored.  Payments are reduced to (order, type) grain before
they meet the order table; the delivered-order filter is pushed into the order scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import year_label
from emporium.functions.numeric import round_money, round_ratio
from emporium.operators.marts import DELIVERED, orders_with_status
from emporium.sources.tables import Tables, tables

DEFAULT_PIVOT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
_TS = "order_purchase_timestamp"


def payment_mix_by_year(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Per year and payment type: orders (an order paid two ways counts under both), rounded
    total, percentage of the year's rounded total, mean instalments and average order value."""
    t = tables(spark, source)
    per_type = (t.order_payments.groupBy("order_id", "payment_type")
                .agg(F.sum("payment_value").alias("_value"), F.sum("payment_installments").alias("_inst"),
                     F.count(F.lit(1)).alias("_rows")))
    orders = orders_with_status(t, status, "order_id", _TS).select("order_id", year_label(F.col(_TS)).alias("year"))
    j = per_type.join(orders, "order_id")
    g = j.groupBy("year", "payment_type").agg(
        F.count(F.lit(1)).alias("order_cnt"), F.sum("_value").alias("_value"),
        F.sum("_inst").alias("_inst"), F.sum("_rows").alias("_rows"))
    # (year, type) rows are few: the year total is a small window over them.
    g = g.withColumn("_year_total", F.round(F.sum("_value").over(Window.partitionBy("year")), 0))
    rounded = F.round("_value", 0)
    return g.select(
        "year", "payment_type", "order_cnt", rounded.cast("double").alias("total_payment"),
        round_ratio(rounded * 100, F.col("_year_total"), 1).alias("payment_pct"),
        round_ratio(F.col("_inst"), F.col("_rows"), 1).alias("avg_installments"),
        round_ratio(F.col("_value"), F.col("order_cnt"), 0, scale=2).alias("avg_order_value"),
    ).orderBy("year", F.col("total_payment").desc(), "payment_type")


def installment_mix(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Payment rows of delivered orders by group (credit card, boleto, other): rows, value and
    the share paid in more than one instalment."""
    t = tables(spark, source)
    delivered = orders_with_status(t, status, "order_id")
    p = t.order_payments.join(delivered, "order_id", "left_semi")
    group = (F.when(F.col("payment_type") == "credit_card", "credit_card")
             .when(F.col("payment_type") == "boleto", "boleto").otherwise("other"))
    g = p.groupBy(group.alias("payment_group")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("_value"),
        F.count_if(F.col("payment_installments") > 1).alias("_multi"))
    return g.select("payment_group", "payments", round_money(F.col("_value"), 2).alias("value"),
                    round_ratio(F.col("_multi"), F.col("payments"), 4).alias("multi_installment_share")
                    ).orderBy("payment_group")


def payment_pivot(spark: SparkSession, source: str | Tables,
                  types: tuple[str, ...] | list[str] = DEFAULT_PIVOT_TYPES, status: str = DELIVERED) -> DataFrame:
    """Yearly payment value with one column per listed type (null where a type has no row)."""
    t = tables(spark, source)
    orders = orders_with_status(t, status, "order_id", _TS).select("order_id", year_label(F.col(_TS)).alias("year"))
    j = t.order_payments.select("order_id", "payment_type", "payment_value").join(orders, "order_id")
    wide = j.groupBy("year").pivot("payment_type", list(types)).agg(F.sum("payment_value"))
    return wide.select("year", *[round_money(F.col(f"`{ty}`"), 2).alias(ty) for ty in types]).orderBy("year")
