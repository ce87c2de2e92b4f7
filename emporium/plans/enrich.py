"""The item-grain wide order table and its summary."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import month_label, weekday_name
from emporium.operators.rollups import payment_rollup_of, review_rollup_of
from emporium.sources.store import store_table
from emporium.sources.tables import SCHEMAS, Tables, tables

FACT_COLUMNS = (
    "order_id", "order_item_id", "customer_id", "order_status", "order_purchase_timestamp",
    "product_id", "seller_id", "price", "freight_value", "product_category_name",
    "product_category_name_english", "total_payment", "payment_methods", "payment_types",
    "avg_review_score", "customer_unique_id", "customer_state", "purchase_year",
    "purchase_month", "purchase_weekday", "purchase_hour")


def purchase_time_fields(orders: DataFrame) -> DataFrame:
    """Adds purchase year, 'yyyy-MM' month, full English weekday name and hour."""
    ts = F.col("order_purchase_timestamp")
    return orders.withColumns({
        "purchase_year": F.year(ts),
        "purchase_month": month_label(ts),
        "purchase_weekday": weekday_name(ts),
        "purchase_hour": F.hour(ts),
    })


def purchase_time_features(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Every order (any status) with its purchase year, month, weekday and hour."""
    return purchase_time_fields(tables(spark, source).order_headers)


def _with_own_names(t: Tables, names: list[str]) -> dict[str, DataFrame]:
    """The stored tables, where a column that several have, and that does not join them, is named for its table."""
    frames = {name: t.stored(name) for name in names}
    count = Counter(c for df in frames.values() for c in df.columns)
    fixed = {c for name in names for c in SCHEMAS[name].names} | set(FACT_COLUMNS)
    return {name: df.withColumnsRenamed({c: f"{name}_{c}" for c in df.columns if c not in SCHEMAS[name].names
                                         and (count[c] > 1 or c in fixed)}) for name, df in frames.items()}


def order_item_fact(spark: SparkSession, source: str | Tables) -> DataFrame:
    """One row per item of every order (any status), or one row for an order with no items.

    Order-grain inputs (customers, payment and review rollups) are joined to the orders before
    the items multiply them; those joins share the ``order_id`` partitioning.  Products are then
    looked up per item.  The listed columns come first, followed by every other column of the
    joined tables; those of one name get the name of their table in front.
    """
    t = tables(spark, source)
    own = _with_own_names(t, ["order_headers", "customers", "order_items", "products", "category_translation"])
    orders = (own["order_headers"].join(own["customers"], "customer_id", "left")
              .join(payment_rollup_of(t.order_payments), "order_id", "left")
              .join(review_rollup_of(t.order_reviews), "order_id", "left"))
    wide = (orders.join(own["order_items"], "order_id", "left")
            .join(own["products"], "product_id", "left")
            .join(own["category_translation"], "product_category_name", "left"))
    wide = purchase_time_fields(wide)
    rest = [c for c in wide.columns if c not in FACT_COLUMNS]
    return wide.select(*FACT_COLUMNS, *rest)


def store_order_item_fact(spark: SparkSession, source: str | Tables, folder: str | None = None) -> DataFrame:
    """Build the wide table, store it as the newest ``order_item_fact`` and return the stored rows."""
    return store_table(order_item_fact(spark, source), "order_item_fact", folder)


def fact_summary(spark: SparkSession, source: str | Tables) -> DataFrame:
    """One row: rows, columns, column list and first and last purchase time of the wide table."""
    return summary_of(order_item_fact(spark, source))


def summary_of(fact: DataFrame) -> DataFrame:
    """The one-row summary of a built wide table."""
    return fact.agg(F.count(F.lit(1)).alias("rows"),
                    F.min("order_purchase_timestamp").alias("first_purchase"),
                    F.max("order_purchase_timestamp").alias("last_purchase")).select(
        "rows", F.lit(len(fact.columns)).alias("columns"),
        F.lit(",".join(fact.columns)).alias("column_names"), "first_purchase", "last_purchase")
