"""Checks of the loaded tables for broken links and contradictory values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import trim_space
from emporium.sources.store import store_table
from emporium.sources.tables import Tables, tables

# Checks that a key is found in another table: name, table, key column, other table.
LINKS = (
    ("order_without_customer", "order_headers", "customer_id", "customers"),
    ("order_without_items", "order_headers", "order_id", "order_items"),
    ("order_without_payment", "order_headers", "order_id", "order_payments"),
    ("item_without_order", "order_items", "order_id", "order_headers"),
    ("item_without_product", "order_items", "product_id", "products"),
    ("item_without_seller", "order_items", "seller_id", "sellers"),
    ("payment_without_order", "order_payments", "order_id", "order_headers"),
    ("review_without_order", "order_reviews", "order_id", "order_headers"),
    ("category_without_translation", "products", "product_category_name", "category_translation"),
)


def value_checks() -> list[tuple[str, str, Column]]:
    """Checks of a row's own values: name, table, condition of a bad row."""
    status = F.lower(trim_space(F.col("order_status")))
    return [
        ("unclean_status", "order_headers", F.col("order_status") != status),
        ("delivered_without_date", "order_headers", (status == "delivered") & F.col("order_delivered_customer_date").isNull()),
        ("carrier_before_approval", "order_headers", F.col("order_delivered_carrier_date") < F.col("order_approved_at")),
    ]


def bad_rows(t: Tables, table: str) -> DataFrame:
    """The rows of ``table`` that fail a check, once for each, with its name as ``failed_check``."""
    rows = t.stored(table)
    found = [rows.where(bad).withColumn("failed_check", F.lit(name)) for name, of, bad in value_checks() if of == table]
    for name, of, key, other in LINKS:
        if of == table:
            known = t[other].select(key).distinct()
            found.append(rows.where(F.col(key).isNotNull()).join(known, key, "left_anti").select(*rows.columns, F.lit(name).alias("failed_check")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def audit_marketplace_tables(spark: SparkSession, source: str | Tables, folder: str | None = None) -> DataFrame:
    """Check the tables, store the bad rows and return how many fail each check, 0 included.

    The bad rows of a table are stored as the newest ``rejected_<table>``; the tables themselves
    stay as they are.  A null never fails a check, other than a missing delivery date.
    """
    t = tables(spark, source)
    checks = [(name, of) for name, of, *_ in (*value_checks(), *LINKS)]
    counts = None
    for table in dict.fromkeys(of for _, of in checks):
        stored = store_table(bad_rows(t, table), f"rejected_{table}", folder)
        found = stored.groupBy(F.col("failed_check").alias("check_name")).agg(F.count("*").alias("n"))
        counts = found if counts is None else counts.unionByName(found)
    return (spark.createDataFrame(checks, "check_name string, table_name string").join(counts, "check_name", "left")
            .select("check_name", "table_name", F.coalesce("n", F.lit(0)).alias("bad_rows")).orderBy("table_name", "check_name"))
