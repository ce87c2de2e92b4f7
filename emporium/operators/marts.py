"""Joined views that most analyses start from.

Each view reads only the columns it needs, so Spark prunes the Parquet scans, and the status
filter is pushed into the order scan.  Child tables are reduced to order grain before they meet
the order table where the analysis allows it, which shrinks the rows that cross the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.sources.tables import Tables

DELIVERED = "delivered"


def orders_with_status(t: Tables, status: str | None = DELIVERED, *cols: str) -> DataFrame:
    """Order headers with exactly the given status (``None`` keeps every status)."""
    oh = t.order_headers
    if status is not None:
        oh = oh.where(F.col("order_status") == F.lit(status))
    return oh.select(*(cols or oh.columns))


def delivered_items(t: Tables, status: str | None = DELIVERED, order_cols: tuple[str, ...] = (),
                    item_cols: tuple[str, ...] = ("price",)) -> DataFrame:
    """Item rows of orders with the status (inner join on ``order_id``)."""
    orders = orders_with_status(t, status, "order_id", *order_cols)
    items = t.order_items.select("order_id", *item_cols)
    return items.join(orders, "order_id")


def order_amounts(t: Tables) -> DataFrame:
    """One row per ``order_id`` in the items: exact sum of price and item rows, any status."""
    return (t.order_items.groupBy("order_id")
            .agg(F.sum("price").alias("order_amount"), F.count(F.lit(1)).alias("item_rows")))


def order_sales(t: Tables, status: str | None = DELIVERED, *order_cols: str) -> DataFrame:
    """One row per order with the status that has items: ``gmv`` (exact sum of price), ``items``.

    Items are summed per order before the join, so the join meets one row per order; the
    aggregate is already hash-partitioned on ``order_id`` and the join reuses that partitioning.
    """
    orders = orders_with_status(t, status, "order_id", *order_cols)
    sums = (t.order_items.groupBy("order_id")
            .agg(F.sum("price").alias("gmv"), F.count(F.lit(1)).alias("items")))
    return sums.join(orders, "order_id")


def category_map(t: Tables) -> DataFrame:
    """Products with a translated category: ``product_id``, source and English category name.

    The match on the source name is exact; null and untranslated categories drop.
    """
    translation = t.category_translation.select("product_category_name", "product_category_name_english")
    products = (t.products.select("product_id", "product_category_name")
                .where(F.col("product_category_name").isNotNull()))
    return products.join(translation, "product_category_name")


def categorized_items(t: Tables, status: str | None = DELIVERED,
                      order_cols: tuple[str, ...] = (),
                      item_cols: tuple[str, ...] = ("price",)) -> DataFrame:
    """Item rows of orders with the status whose product has a translated category.

    Adds ``category`` (the English name) and ``product_category_name`` (the source name).
    """
    items = t.order_items.select("order_id", *dict.fromkeys(("product_id",) + item_cols))
    cats = category_map(t).withColumnRenamed("product_category_name_english", "category")
    # Orders come last: the rows then lie by order, as sums per category and order need them.
    return items.join(cats, "product_id").join(orders_with_status(t, status, "order_id", *order_cols), "order_id")


def buyer_orders(t: Tables, status: str | None = DELIVERED, *order_cols: str) -> DataFrame:
    """Orders with the status and their buyer (``customer_unique_id``; inner join)."""
    orders = orders_with_status(t, status, "order_id", "customer_id", *order_cols)
    customers = t.customers.select("customer_id", "customer_unique_id")
    return orders.join(customers, "customer_id")


def with_buyer_days(orders: DataFrame, name: str, per_day: Column, over_days: Column) -> DataFrame:
    """``orders`` with ``_day``, the day of purchase, and ``name``, a value taken from all days of the buyer.

    ``per_day`` reduces a buyer's orders of one day to ``_value``, and ``over_days`` is a window
    expression over the rows ``(customer_unique_id, _day, _value)``.  The result meets the orders
    by buyer and day, so a buyer with a large share of all orders is spread over many tasks, and no
    task holds more of a buyer than one row for each day.  Orders without a buyer drop.
    """
    day = F.coalesce(F.to_date("order_purchase_timestamp"), F.to_date(F.lit("0001-01-01")))
    orders = orders.withColumn("_day", day)
    keys = ["customer_unique_id", "_day"]
    days = orders.groupBy(*keys).agg(per_day.alias("_value")).select(*keys, over_days.alias(name))
    return orders.join(days, keys)


def buyer_sales(t: Tables, status: str | None = DELIVERED, *order_cols: str) -> DataFrame:
    """Orders with the status that have items, with buyer, ``gmv`` and ``items``."""
    sales = order_sales(t, status, "customer_id", *order_cols)
    customers = t.customers.select("customer_id", "customer_unique_id")
    return sales.join(customers, "customer_id")


def share(part: Column, whole: Column) -> Column:
    """Unrounded share as a double, null when ``whole`` is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
