"""Small queries, one per building block the analyses use (projections, filters, joins,
aggregates, windows, sorts, unions and scalar functions), each over the marketplace tables.

They document and test each construct on its own; the analyses compose the same constructs.
Queries whose natural output grows with the data (row-level joins and projections) return every
row; global orders use distributed positions rather than a single-partition window.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import month_label, year_label
from emporium.functions.numeric import round_money, round_ratio
from emporium.operators.marts import (DELIVERED, buyer_orders, category_map, order_amounts, orders_with_status,
                                      with_buyer_days)
from emporium.operators.positions import global_positions, tile_of
from emporium.operators.rollups import payment_rollup_of
from emporium.sources.tables import TABLE_NAMES, Tables, tables

_TS = "order_purchase_timestamp"


def table_scan(spark: SparkSession, source: str | Tables, name: str = "order_headers") -> DataFrame:
    """Register the tables as temporary views and scan one by name under an alias."""
    t = tables(spark, source)
    for table in TABLE_NAMES:
        t[table].createOrReplaceTempView(table)
    return spark.table(name).alias("t")


def project_alias(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Select and rename columns and add a literal."""
    oh = tables(spark, source).order_headers
    return oh.select(F.col("order_id").alias("id"), F.col("order_status").alias("status"),
                     F.lit("order").alias("record_type"))


def filter_equal(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals a literal (pushed into the scan)."""
    return orders_with_status(tables(spark, source), status)


def filter_in_list(spark: SparkSession, source: str | Tables,
                   statuses: tuple[str, ...] = ("shipped", "invoiced", "processing", "approved", "created")) -> DataFrame:
    """Orders still open: status in a list."""
    oh = tables(spark, source).order_headers
    return oh.where(F.col("order_status").isin(list(statuses))).select("order_id", "order_status", _TS)


def filter_compare_and(spark: SparkSession, source: str | Tables, since: str = "2018-01-01") -> DataFrame:
    """Orders purchased on or after a date that arrived after their estimated date."""
    oh = tables(spark, source).order_headers
    return oh.where((F.col(_TS) >= F.lit(_dt.datetime.fromisoformat(since)))
                    & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))).select(
        "order_id", _TS, "order_delivered_customer_date", "order_estimated_delivery_date")


def filter_or(spark: SparkSession, source: str | Tables, low: str = "10.00", high: str = "1000.00") -> DataFrame:
    """Order amounts outside a band."""
    a = order_amounts(tables(spark, source))
    return a.where((F.col("order_amount") > F.lit(Decimal(high))) | (F.col("order_amount") < F.lit(Decimal(low)))
                   ).select("order_id", "order_amount")


def filter_having(spark: SparkSession, source: str | Tables, min_orders: int = 100, status: str = DELIVERED) -> DataFrame:
    """Categories with at least ``min_orders`` orders (a filter on an aggregate)."""
    t = tables(spark, source)
    items = t.order_items.select("order_id", "product_id").join(orders_with_status(t, status, "order_id"), "order_id")
    c = items.join(category_map(t), "product_id").groupBy(F.col("product_category_name_english").alias("category"))
    return c.agg(F.count_distinct("order_id").alias("orders")).where(F.col("orders") >= min_orders)


def case_when(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Delivery class of every order; the first matching branch wins."""
    oh = tables(spark, source).order_headers
    cls = (F.when(F.col("order_delivered_customer_date").isNull(), "not_delivered")
           .when(F.to_date("order_delivered_customer_date") <= F.to_date("order_estimated_delivery_date"), "on_time")
           .otherwise("late"))
    return oh.select("order_id", cls.alias("delivery_class"))


def cte_subquery(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Delivered orders of repeat buyers: a per-buyer count is formed once and reused."""
    o = buyer_orders(tables(spark, source), status, _TS)
    counted = with_buyer_days(o, "orders", F.count(F.lit(1)), F.sum("_value").over(Window.partitionBy("customer_unique_id")))
    return counted.where(F.col("orders") > 1).select("customer_unique_id", "order_id", _TS, "orders")


def join_inner(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Items of delivered orders (one-to-many inner equi-join)."""
    t = tables(spark, source)
    return t.order_items.select("order_id", "order_item_id", "price").join(
        orders_with_status(t, status, "order_id", _TS), "order_id")


def join_snowflake(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Delivered items with category, buyer state and seller state (six tables)."""
    t = tables(spark, source)
    items = t.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
    orders = orders_with_status(t, status, "order_id", "customer_id")
    customers = t.customers.select("customer_id", "customer_state")
    sellers = t.sellers.select("seller_id", "seller_state")
    return (items.join(orders, "order_id").join(customers, "customer_id").join(category_map(t), "product_id")
            .join(sellers, "seller_id")
            .select("order_id", "order_item_id", F.col("product_category_name_english").alias("category"),
                    "customer_state", "seller_state", "price"))


def join_left_expand(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Every order with its items, orders without items kept once with nulls."""
    t = tables(spark, source)
    return t.order_headers.select("order_id", "order_status").join(
        t.order_items.select("order_id", "order_item_id", "price"), "order_id", "left")


def join_left_lookup(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Every item with its product's category (many-to-one lookup)."""
    t = tables(spark, source)
    return t.order_items.select("order_id", "order_item_id", "product_id").join(
        t.products.select("product_id", "product_category_name"), "product_id", "left")


def join_preaggregated(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Every order with its payments reduced to one row first."""
    t = tables(spark, source)
    return t.order_headers.select("order_id", "order_status").join(
        payment_rollup_of(t.order_payments).select("order_id", "total_payment", "payment_methods"), "order_id", "left")


def join_back_to_detail(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Delivered orders with their buyer's first purchase time attached."""
    o = buyer_orders(tables(spark, source), status, _TS)
    first = F.min("_value").over(Window.partitionBy("customer_unique_id"))
    return with_buyer_days(o, "first_purchase", F.min(_TS), first).select(
        "order_id", "customer_unique_id", _TS, "first_purchase")


def join_aggregates(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Monthly category GMV joined to the month's total for its share."""
    t = tables(spark, source)
    items = t.order_items.select("order_id", "product_id", "price").join(
        orders_with_status(t, status, "order_id", _TS), "order_id").join(category_map(t), "product_id")
    items = items.withColumn("month", month_label(F.col(_TS)))
    fine = items.groupBy("month", F.col("product_category_name_english").alias("category")).agg(F.sum("price").alias("gmv"))
    coarse = items.groupBy("month").agg(F.sum("price").alias("month_gmv"))
    return fine.join(coarse, "month").select("month", "category", round_money(F.col("gmv"), 2).alias("gmv"),
                                            round_ratio(F.col("gmv"), F.col("month_gmv"), 4, scale=2).alias("share"))


def join_cross_scalar(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Orders whose amount exceeds the mean order amount (a one-row statistic as a scalar)."""
    a = order_amounts(tables(spark, source))
    mean = a.select(F.avg("order_amount")).scalar()
    return a.where(F.col("order_amount") > mean).select("order_id", "order_amount")


def agg_group_keys(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Orders per purchase month (an expression) and status (a column)."""
    oh = tables(spark, source).order_headers
    return oh.groupBy(month_label(F.col(_TS)).alias("month"), "order_status").agg(F.count(F.lit(1)).alias("orders"))


def agg_sum(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Exact sums of price and freight per seller."""
    it = tables(spark, source).order_items
    return it.groupBy("seller_id").agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value"))


def agg_avg(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Mean review score per order status (nulls skipped), rounded exactly to 2 places."""
    t = tables(spark, source)
    r = t.order_reviews.select("order_id", "review_score").join(t.order_headers.select("order_id", "order_status"),
                                                              "order_id")
    g = r.groupBy("order_status").agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
    return g.select("order_status", round_ratio(F.col("_s"), F.col("_n"), 2).alias("avg_review_score"))


def agg_count(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Row counts of every review score, and of all rows (score null)."""
    r = tables(spark, source).order_reviews
    per = r.groupBy("review_score").agg(F.count(F.lit(1)).alias("rows"))
    total = r.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(None).cast("int").alias("review_score"), "rows")
    return per.unionByName(total)


def agg_count_distinct(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Distinct orders and distinct products sold per month (two exact distinct counts)."""
    t = tables(spark, source)
    j = t.order_items.select("order_id", "product_id").join(t.order_headers.select("order_id", _TS), "order_id")
    return j.groupBy(month_label(F.col(_TS)).alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("product_id").alias("products"))


def agg_min_max(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """First and last delivered purchase of every buyer."""
    o = buyer_orders(tables(spark, source), status, _TS)
    return o.groupBy("customer_unique_id").agg(F.min(_TS).alias("first_purchase"), F.max(_TS).alias("last_purchase"))


def agg_conditional_flag(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per buyer: 1 if any of their orders was canceled, else 0."""
    o = buyer_orders(tables(spark, source), None, "order_status")
    return o.groupBy("customer_unique_id").agg(
        F.max(F.when(F.col("order_status") == "canceled", 1).otherwise(0)).alias("has_canceled"))


def agg_ratio(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per seller: item GMV per distinct order, rounded exactly to 2 places."""
    it = tables(spark, source).order_items
    g = it.groupBy("seller_id").agg(F.sum("price").alias("_gmv"), F.count_distinct("order_id").alias("orders"))
    return g.select("seller_id", "orders", round_ratio(F.col("_gmv"), F.col("orders"), 2, scale=2).alias("gmv_per_order"))


def win_grand_total(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Payment rows per type with the share of all rows (a total over the small grouped table)."""
    p = tables(spark, source).order_payments
    g = p.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"))
    return g.select("payment_type", "payments",
                    round_ratio(F.col("payments"), F.sum("payments").over(Window.partitionBy()), 4).alias("share"))


def win_running_sum(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Category GMV (whole units) with the running sum in descending order; ties share a value."""
    t = tables(spark, source)
    items = t.order_items.select("order_id", "product_id", "price").join(
        orders_with_status(t, status, "order_id"), "order_id").join(category_map(t), "product_id")
    c = items.groupBy(F.col("product_category_name_english").alias("category")).agg(F.round(F.sum("price"), 0).alias("gmv"))
    w = Window.orderBy(F.col("gmv").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return c.select("category", F.col("gmv").cast("double").alias("gmv"),
                    F.sum("gmv").over(w).cast("double").alias("running_gmv"))


def win_row_number_global(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Every delivered order's position in purchase order (ties by id), computed distributed."""
    o = orders_with_status(tables(spark, source), status, "order_id", _TS)
    p = global_positions(o, [F.col(_TS).asc(), F.col("order_id").asc()], "position")
    return p.select("order_id", _TS, F.col("position").cast("int"))


def win_ntile(spark: SparkSession, source: str | Tables, tiles: int = 4, status: str = DELIVERED) -> DataFrame:
    """Buyers' GMV quartile (``ntile`` by GMV ascending, ties by id), computed distributed."""
    t = tables(spark, source)
    sales = t.order_items.select("order_id", "price").join(orders_with_status(t, status, "order_id", "customer_id"),
                                                           "order_id")
    b = sales.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy(
        "customer_unique_id").agg(F.sum("price").alias("gmv"))
    p = global_positions(b, [F.col("gmv").asc(), F.col("customer_unique_id").asc()], "_p", total="_n")
    return p.select("customer_unique_id", "gmv", tile_of(F.col("_p"), F.col("_n"), tiles).alias("tile"))


def win_lag(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Monthly order counts with the previous month with orders (the month table is small)."""
    oh = orders_with_status(tables(spark, source), status, _TS)
    m = oh.groupBy(month_label(F.col(_TS)).alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    return m.select("month", "orders", F.lag("orders").over(Window.orderBy("month")).alias("prev_orders"))


def win_partition_aggregate(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Every seller's item GMV next to the total and count over sellers of its state.

    The whole-partition aggregate is computed as a per-state aggregate joined back, so a state
    holding most sellers is never gathered into one task.
    """
    t = tables(spark, source)
    s = t.order_items.groupBy("seller_id").agg(F.sum("price").alias("gmv")).join(
        t.sellers.select("seller_id", "seller_state"), "seller_id")
    per_state = s.groupBy("seller_state").agg(F.sum("gmv").alias("state_gmv"),
                                              F.count(F.lit(1)).alias("state_sellers"))
    return s.join(per_state, "seller_state").select("seller_state", "seller_id", "gmv", "state_gmv", "state_sellers")


def sort_multi_key(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Sellers by state ascending, then item rows descending, then id."""
    t = tables(spark, source)
    s = t.order_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items")).join(
        t.sellers.select("seller_id", "seller_state"), "seller_id")
    return s.orderBy(F.col("seller_state").asc(), F.col("items").desc(), F.col("seller_id").asc())


def top_k(spark: SparkSession, source: str | Tables, k: int = 10) -> DataFrame:
    """The ``k`` largest orders by amount (ties by id)."""
    a = order_amounts(tables(spark, source))
    return a.orderBy(F.col("order_amount").desc(), F.col("order_id")).limit(k).select("order_id", "order_amount")


def top_k_per_group(spark: SparkSession, source: str | Tables, k: int = 3, status: str = DELIVERED) -> DataFrame:
    """The ``k`` best-selling products of each category by GMV (ties by product id)."""
    t = tables(spark, source)
    items = t.order_items.select("order_id", "product_id", "price").join(
        orders_with_status(t, status, "order_id"), "order_id")
    p = items.groupBy("product_id").agg(F.sum("price").alias("gmv")).join(category_map(t), "product_id")
    rank = F.row_number().over(Window.partitionBy("product_category_name_english").orderBy(
        F.col("gmv").desc(), F.col("product_id")))
    return p.select(F.col("product_category_name_english").alias("category"), "product_id", "gmv",
                    rank.alias("rank")).where(F.col("rank") <= k)


def sort_by_list(spark: SparkSession, source: str | Tables,
                 order: tuple[str, ...] = ("delivered", "shipped", "canceled")) -> DataFrame:
    """Status counts ordered by position in a list; unlisted statuses get position 0 and come first."""
    oh = tables(spark, source).order_headers
    g = oh.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    pos = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in order]), F.col("order_status")), F.lit(0))
    return g.select("order_status", "orders", pos.cast("int").alias("list_position")).orderBy(
        "list_position", "order_status")


def union_all(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Order references from items, payments and reviews as one bag of (source, order_id) rows."""
    t = tables(spark, source)
    return (t.order_items.select(F.lit("items").alias("source"), "order_id")
            .union(t.order_payments.select(F.lit("payments"), "order_id"))
            .union(t.order_reviews.select(F.lit("reviews"), "order_id")))


def fn_parse_timestamp(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Purchase times written as text and parsed back to time stamps without zone."""
    oh = tables(spark, source).order_headers
    text = F.date_format(_TS, "yyyy-MM-dd HH:mm:ss")
    return oh.select("order_id", text.alias("purchase_text"), F.to_timestamp_ntz(text).alias("parsed"))


def fn_datediff(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Calendar days from purchase to delivery (time of day ignored), null if not delivered."""
    oh = tables(spark, source).order_headers
    return oh.select("order_id", F.datediff("order_delivered_customer_date", _TS).alias("days_to_deliver"))


def fn_round(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Order amounts rounded half away from zero to 0, 1 and 2 places."""
    a = order_amounts(tables(spark, source))
    return a.select("order_id", *[round_money(F.col("order_amount"), d).alias(f"amount_{d}") for d in (0, 1, 2)])


def fn_nullif(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Freight as a share of price per item, null where the freight is 0 (guarded divisor)."""
    it = tables(spark, source).order_items
    return it.select("order_id", "order_item_id",
                     round_ratio(F.col("price"), F.nullif(F.col("freight_value"), F.lit(Decimal("0.00"))), 4,
                                 scale=2).alias("price_per_freight"))


def fn_coalesce(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Every order's summed review score, 0 for orders without reviews."""
    t = tables(spark, source)
    s = t.order_reviews.groupBy("order_id").agg(F.sum("review_score").alias("_s"))
    return t.order_headers.select("order_id").join(s, "order_id", "left").select(
        "order_id", F.coalesce(F.col("_s"), F.lit(0)).cast("bigint").alias("review_points"))


def fn_arithmetic(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per item: price plus and minus freight, twice the price, and freight over price."""
    it = tables(spark, source).order_items
    p, f = F.col("price"), F.col("freight_value")
    return it.select("order_id", "order_item_id", (p + f).alias("total"), (p - f).alias("margin"),
                     (p * 2).alias("double_price"), round_ratio(f, p, 4, scale=2).alias("freight_ratio"))


def calendar_labels(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Year text and month label of every purchase."""
    oh = tables(spark, source).order_headers
    return oh.select("order_id", year_label(F.col(_TS)).alias("year"), month_label(F.col(_TS)).alias("month"))
