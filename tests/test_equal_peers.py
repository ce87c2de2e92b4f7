"""Sellers and categories that are all alike stand at their mean, neither above nor below it."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.plans import basics, categories, enrich
from emporium.sources.tables import SCHEMAS, TABLE_NAMES, Tables
from tests.fixtures import market

PEERS = 7
SCORES = (5, 4, 4)  # a mean that no double holds exactly


def alike(spark) -> Tables:
    """Made-up orders: each seller sells one category's product in as many orders of equal worth."""
    orders = [(p * 10 + i, p, i) for p in range(PEERS) for i in range(3)]
    when = dt.datetime(2018, 1, 5)
    data = {
        "order_headers": [(o, o, "delivered", when, None, None, None, None) for o, _, _ in orders],
        "order_items": [(o, 1, p, p, None, Decimal("10.00"), Decimal("0.00")) for o, p, _ in orders],
        "order_reviews": [(o, o, s, None, None, None, None) for o, p, i in orders for s in SCORES[: i + 1]],
        "products": [(p, f"c{p}", *[None] * 7) for p in range(PEERS)],
        "category_translation": [(f"c{p}", f"category {p}") for p in range(PEERS)],
    }
    return Tables(spark, frames={n: spark.createDataFrame(data.get(n, []), SCHEMAS[n]).repartition(3) for n in TABLE_NAMES})


def test_no_category_beats_its_equals(spark):
    assert categories.niche_categories(spark, alike(spark)).count() == 0


def test_stored_columns_are_counted_and_kept(spark, scratch):
    t = alike(spark)
    for name in TABLE_NAMES:
        frame = t[name].withColumn("loyalty", F.lit("gold")) if name == "customers" else t[name]
        frame.write.parquet(f"{scratch}/{name}.parquet")
    shapes = {r.table_name: r.column_count for r in basics.table_shapes(spark, scratch).collect()}
    assert shapes == {n: len(SCHEMAS[n]) + (n == "customers") for n in TABLE_NAMES}
    assert "loyalty" in enrich.order_item_fact(spark, scratch).columns


def thirds(spark, **products) -> Tables:
    """Made-up sellers 1 and 2 with a mean score of 13/3: one over three orders, one within each of its orders."""
    orders = [(i, i, "2018-01-05") for i in range(1, 6)]
    items = [(1, 1, 10, 1), (2, 1, 10, 1), (3, 1, 10, 1), (4, 2, 15, 2), (5, 2, 15, 2)]
    reviews = [(1, 5), (2, 4), (3, 4), *((o, s) for o in (4, 5) for s in SCORES)]
    return market(spark, orders, items, reviews=reviews, **products)


def test_extra_columns_of_one_name_all_stay(spark):
    t = market(spark, [(1, 1, "2018-01-05")], [(1, 1, 5)], products={1: "a"})
    for name in ("order_headers", "customers", "products"):
        t._frames[name] = t[name].withColumns({"updated_at": F.lit(name), "price" if name == "products" else "note": F.lit("x")})
    fact = enrich.order_item_fact(spark, t)
    row = fact.first()
    assert [row[f"{n}_updated_at"] for n in ("order_headers", "customers", "products")] == ["order_headers", "customers", "products"]
    assert row.products_price == "x" and row.price == 5 and len(set(fact.columns)) == len(fact.columns)
    assert enrich.fact_summary(spark, t).first()["rows"] == 1
