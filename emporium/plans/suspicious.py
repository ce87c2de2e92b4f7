"""Orders that look wrong: odd prices, fake sales, cash-out, zero value and voucher abuse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import month_label
from emporium.operators.components import connected_components
from emporium.operators.positions import exact_quantiles_by
from emporium.session import saved
from emporium.sources.tables import Tables, tables


def _odd_prices(items: DataFrame, k: float) -> DataFrame:
    """Orders with an item whose price lies outside the quartile fences of its product.

    Fences are compared with each different price of a product, not with each item, so a product
    that sells very often costs no more than its prices.
    """
    prices = items.select("product_id", "price")
    quartiles = exact_quantiles_by(prices, ["product_id"], "price", {"q1": "0.25", "q3": "0.75"})
    reach = F.lit(Decimal(str(k))) * (F.col("q3") - F.col("q1"))
    odd = prices.distinct().join(quartiles, "product_id").where(
        (F.col("price") < F.col("q1") - reach) | (F.col("price") > F.col("q3") + reach))
    return items.join(odd.select("product_id", "price"), ["product_id", "price"], "left_semi").select("order_id").distinct()


def _fake_sales(t: Tables, least: int) -> DataFrame:
    """Orders of buyers who bought from one seller in ``least`` or more orders of one month."""
    orders = t.order_headers.select("order_id", "customer_id", month_label(F.col("order_purchase_timestamp")).alias("month")).join(
        t.customers.select("customer_id", "customer_unique_id"), "customer_id")
    sales = t.order_items.select("order_id", "seller_id").distinct().join(orders, "order_id")
    group = ["customer_unique_id", "seller_id", "month"]
    many = sales.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return sales.join(many, group, "left_semi").select("order_id").distinct()


def _payment_reasons(t: Tables, vouchers: int) -> DataFrame:
    """``(order_id, reason)`` for orders whose payments don't fit."""
    paid = t.order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), F.count_if(F.col("payment_type") == "voucher").alias("vouchers"))
    worth = t.order_items.groupBy("order_id").agg((F.sum("price") + F.sum("freight_value")).alias("worth"))
    reasons = F.array(F.when(F.col("paid") > F.coalesce("worth", F.lit(0)), "cash_out"), F.when(F.col("paid") == 0, "zero_value"),
                      F.when(F.col("vouchers") >= vouchers, "voucher_abuse"))
    return (paid.join(worth, "order_id", "left").select("order_id", F.explode(F.array_compact(reasons)).alias("reason"))
            .join(t.order_headers, "order_id", "left_semi"))


def suspicious_orders(spark: SparkSession, source: str | Tables, k: float = 1.5, fake_orders: int = 3,
                      vouchers: int = 5) -> DataFrame:
    """One row per order, of any status, and reason to look at it.

    ``wrong_price``: an item's price is beyond ``k`` quartile ranges of its product's quartiles.
    ``fake_sales``: the buyer has ``fake_orders`` or more orders with one seller in a month.
    ``cash_out``: more was paid than price and freight.  ``zero_value``: the payments sum to 0.
    ``voucher_abuse``: ``vouchers`` or more payments by voucher.
    """
    t = tables(spark, source)
    known = t.order_headers.select("order_id")
    odd = _odd_prices(t.order_items, k).join(known, "order_id", "left_semi")
    return (odd.withColumn("reason", F.lit("wrong_price"))
            .unionByName(_fake_sales(t, fake_orders).withColumn("reason", F.lit("fake_sales")))
            .unionByName(_payment_reasons(t, vouchers)))


def copied_review_rings(spark: SparkSession, source: str | Tables, min_words: int = 10) -> DataFrame:
    """Orders with a review text that another buyer posted too, and the ring of buyers behind it.

    Buyers with a text in common belong to one ring, as do those they are linked to through others.
    Texts of fewer than ``min_words`` words are too common to tell.  Each text ties its buyers to one
    of them, so the links are no more than the reviews.
    """
    t = tables(spark, source)
    plain = F.trim(F.regexp_replace(F.lower("review_comment_message"), r"(?U)\s+", " "))
    texts = (t.order_reviews.select("order_id", plain.alias("text")).where(F.size(F.split("text", " ")) >= min_words)
             .select("order_id", F.sha2("text", 256).alias("text")))
    posts = saved(texts.join(t.order_headers.select("order_id", "customer_id"), "order_id")
                  .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
                  .select("order_id", "customer_unique_id", "text").distinct())
    copied = posts.groupBy("text").agg(F.min("customer_unique_id").alias("first"), F.max("customer_unique_id").alias("last")).where("first <> last")
    rows = saved(posts.join(copied, "text").select("order_id", "customer_unique_id", "first"))
    roots = connected_components(rows.select("customer_unique_id", "first"))
    members = rows.select("customer_unique_id").distinct().join(roots, F.col("customer_unique_id") == F.col("node"), "left").select(
        "customer_unique_id", F.coalesce("root", "customer_unique_id").alias("ring_id"))
    rings = members.join(members.groupBy("ring_id").agg(F.count("*").alias("ring_buyers")), "ring_id")
    return rows.select("order_id", "customer_unique_id").distinct().join(rings, "customer_unique_id").select(
        "order_id", "customer_unique_id", "ring_id", "ring_buyers")
