"""Category analyses: Pareto ranking, growth, ratings against sales, stars, share trend, ABC
classes, concentration, correlation, niches, seller competition and freight share.

A category is the English name of the product's source category, matched exactly; null and
untranslated categories drop.  Item rows are first reduced to (category, order) grain, so an
order counts once per category.  The per-category tables are bounded by the translation table,
so windows across categories (totals, ranks, medians) run on a few dozen rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import month_label
from emporium.functions.numeric import EXACT_SCORE, SAME_MEAN, round_double, round_money, round_ratio
from emporium.operators.marts import DELIVERED, categorized_items
from emporium.operators.rollups import review_sums_of
from emporium.sources.tables import Tables, tables

DEFAULT_GROWTH_CATEGORIES = ("health_beauty", "watches_gifts", "bed_bath_table", "sports_leisure",
                             "computers_accessories")

def _all() -> Window:
    """A window over the whole (small) table."""
    return Window.partitionBy()


def _category_orders(t: Tables, status: str, *extra: str) -> DataFrame:
    """(category, order_id, extra...) grain: exact gmv and item rows."""
    ci = categorized_items(t, status, order_cols=("order_purchase_timestamp",))
    if "month" in extra:
        ci = ci.withColumn("month", month_label(F.col("order_purchase_timestamp")))
    return ci.groupBy("category", "order_id", *extra).agg(F.sum("price").alias("gmv"),
                                                         F.count(F.lit(1)).alias("items"))


def category_totals(t: Tables, status: str = DELIVERED) -> DataFrame:
    """One row per category: exact ``gmv``, distinct ``orders`` and item rows."""
    return (_category_orders(t, status).groupBy("category")
            .agg(F.sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("orders"),
                 F.sum("items").alias("items")))


def category_gmv(t: Tables, status: str, *extra: str) -> DataFrame:
    """One row per category (and ``month`` if asked for) with its exact ``gmv``."""
    items = categorized_items(t, status, order_cols=("order_purchase_timestamp",) if extra else ())
    if extra:
        items = items.withColumn("month", month_label(F.col("order_purchase_timestamp")))
    return items.groupBy("category", *extra).agg(F.sum("price").alias("gmv"))


def category_pareto(spark: SparkSession, source: str | Tables, n: int = 10,
                    status: str = DELIVERED) -> DataFrame:
    """Top ``n`` categories by rounded GMV with share, cumulative share (ties share one value)
    and rank; shares are taken over all categories before the cut."""
    c = category_totals(tables(spark, source), status)
    c = c.withColumn("gmv_r", F.round("gmv", 0))
    desc = Window.orderBy(F.col("gmv_r").desc())
    c = c.select(
        "category", "gmv_r", F.col("orders").alias("order_cnt"),
        F.sum("gmv_r").over(_all()).alias("_total"),
        F.sum("gmv_r").over(desc.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.row_number().over(Window.orderBy(F.col("gmv_r").desc(), F.col("category"))).alias("rank"))
    return c.where(F.col("rank") <= n).orderBy("rank").select(
        "category", F.col("gmv_r").cast("double").alias("gmv"), "order_cnt",
        round_ratio(F.col("gmv_r"), F.col("_total"), 3).alias("gmv_share"),
        round_ratio(F.col("_cum"), F.col("_total"), 3).alias("cumulative_share"),
        F.col("rank").cast("int"))


def category_mom_growth(spark: SparkSession, source: str | Tables,
                        categories: tuple[str, ...] | list[str] = DEFAULT_GROWTH_CATEGORIES,
                        status: str = DELIVERED) -> DataFrame:
    """Monthly rounded GMV of the chosen categories against their previous month with sales."""
    t = tables(spark, source)
    ci = categorized_items(t, status, order_cols=("order_purchase_timestamp",)).where(
        F.col("category").isin(list(categories)))
    m = (ci.groupBy("category", month_label(F.col("order_purchase_timestamp")).alias("month"))
         .agg(F.round(F.sum("price"), 0).alias("gmv")))
    prev = F.lag("gmv").over(Window.partitionBy("category").orderBy("month"))
    m = m.withColumn("_prev", prev)
    return m.select(
        "month", "category", F.col("gmv").cast("double").alias("gmv"),
        F.col("_prev").cast("double").alias("prev_month_gmv"),
        round_ratio(F.col("gmv") - F.col("_prev"), F.col("_prev"), 3).alias("mom_growth")
    ).orderBy("category", "month")


def _rating_sales_source_grain(t: Tables, status: str) -> DataFrame:
    """(source category, English name, order) grain with review sums of the order."""
    ci = categorized_items(t, status)
    per_order = (ci.groupBy("product_category_name", "category", "order_id")
                 .agg(F.sum("price").alias("gmv"), F.count(F.lit(1)).alias("items")))
    return per_order.join(review_sums_of(t.order_reviews), "order_id")


def category_rating_sales(spark: SparkSession, source: str | Tables, min_orders: int = 100,
                          status: str = DELIVERED) -> DataFrame:
    """Per source category: orders, mean score, GMV, mean item price and AOV, where each item row
    is paired with every review row of its order (unreviewed orders drop, an order with two
    review rows counts twice).

    The pairing is computed without multiplying rows: reviews are reduced to (sum, count) per
    order, and an item's weight in every mean is its order's review-row count.
    """
    j = _rating_sales_source_grain(tables(spark, source), status)
    g = (j.groupBy("product_category_name", F.col("category").alias("product_category_name_english"))
         .agg(F.count(F.lit(1)).alias("order_cnt"),
              F.sum(F.col("items") * F.col("score_sum")).alias("_score_sum"),
              F.sum(F.col("items") * F.col("score_rows")).alias("_rows"),
              F.sum(F.col("gmv") * F.col("score_rows")).alias("_gmv")))
    g = g.where(F.col("order_cnt") >= min_orders)
    return g.select(
        "product_category_name", "product_category_name_english", "order_cnt",
        round_ratio(F.col("_score_sum"), F.col("_rows"), 2).alias("avg_review_score"),
        round_money(F.col("_gmv"), 2).alias("total_gmv"),
        round_ratio(F.col("_gmv"), F.col("_rows"), 2, scale=2).alias("avg_product_price"),
        round_ratio(F.col("_gmv"), F.col("order_cnt"), 2, scale=2).alias("avg_order_value"),
    ).orderBy(F.col("avg_review_score").desc(), F.col("total_gmv").desc(), "product_category_name")


def category_rating_sales_per_order(spark: SparkSession, source: str | Tables, min_orders: int = 100,
                                    status: str = DELIVERED) -> DataFrame:
    """As :func:`category_rating_sales`, but each order's reviews are first reduced to one mean,
    so no order counts twice; unreviewed orders drop."""
    j = _rating_sales_source_grain(tables(spark, source), status)
    order_score = F.col("score_sum").cast("double") / F.col("score_rows").cast("double")
    g = (j.groupBy("product_category_name", F.col("category").alias("product_category_name_english"))
         .agg(F.count(F.lit(1)).alias("order_cnt"),
              F.sum(order_score * F.col("items")).alias("_score_items"),
              F.sum("items").alias("_items"),
              F.sum("gmv").alias("_gmv")))
    g = g.where(F.col("order_cnt") >= min_orders)
    return g.select(
        "product_category_name", "product_category_name_english", "order_cnt",
        round_double(F.col("_score_items") / F.col("_items"), 2).alias("avg_review_score"),
        round_money(F.col("_gmv"), 2).alias("total_gmv"),
        round_ratio(F.col("_gmv"), F.col("_items"), 2, scale=2).alias("avg_product_price"),
        round_ratio(F.col("_gmv"), F.col("order_cnt"), 2, scale=2).alias("avg_order_value"),
    ).orderBy(F.col("avg_review_score").desc(), F.col("total_gmv").desc(), "product_category_name")


def category_stars(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Flag categories whose orders, AOV and GMV all reach the medians across categories."""
    c = category_totals(tables(spark, source), status)
    c = c.withColumn("_aov", F.col("gmv").cast("double") / F.col("orders").cast("double"))
    star = ((F.col("orders") >= F.median("orders").over(_all()))
            & (F.col("_aov") >= F.median("_aov").over(_all()))
            & (F.col("gmv").cast("double") >= F.median(F.col("gmv").cast("double")).over(_all())))
    return c.select("category", "orders",
                    round_ratio(F.col("gmv"), F.col("orders"), 2, scale=2).alias("aov"),
                    round_money(F.col("gmv"), 2).alias("gmv"),
                    F.when(star, 1).otherwise(0).alias("star")).orderBy("category")


def category_share_trend(spark: SparkSession, source: str | Tables, n: int = 5,
                         status: str = DELIVERED) -> DataFrame:
    """Monthly GMV and share of month for the overall top ``n`` categories, 0 where a top
    category had no sales in a month.

    Items are summed once per month and category.  That small table is ranked, and each of its
    months looks up the top names among its own sums.
    """
    c = category_gmv(tables(spark, source), status, "month")
    c = c.withColumn("_total", F.sum("gmv").over(Window.partitionBy("category")))
    c = c.withColumn("_rank", F.dense_rank().over(Window.orderBy(F.col("_total").desc(), F.col("category"))))
    c = c.withColumn("_top", F.collect_set(F.when(F.col("_rank") <= n, F.col("category"))).over(_all()))
    months = c.groupBy("month").agg(
        F.sum("gmv").alias("_month"), F.first("_top").alias("_top"),
        F.map_from_entries(F.collect_list(F.struct("category", "gmv"))).alias("_gmv"))
    long = months.select("month", "_month", "_gmv", F.explode("_top").alias("category"))
    gmv = F.coalesce(F.try_element_at("_gmv", F.col("category")), F.lit(Decimal("0.00")))
    return long.select("month", "category", round_money(gmv, 2).alias("gmv"),
                       round_ratio(gmv, F.col("_month"), 4, scale=2).alias("share")).orderBy("month", "category")


def category_abc(spark: SparkSession, source: str | Tables, cuts: tuple[float, float] = (0.8, 0.95),
                 status: str = DELIVERED) -> DataFrame:
    """Class categories core, potential or tail by the GMV share of the categories ranked
    before them (so the first category is always core)."""
    a, b = (F.lit(Decimal(str(x))) for x in cuts)
    c = category_gmv(tables(spark, source), status)
    order = Window.orderBy(F.col("gmv").desc(), F.col("category"))
    c = c.select("category", "gmv", F.sum("gmv").over(_all()).alias("_total"),
                 F.coalesce(F.sum("gmv").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(Decimal("0.00"))).alias("_before"),
                 F.row_number().over(order).alias("rank"))
    cls = (F.when(F.col("_before") < a * F.col("_total"), "core")
           .when(F.col("_before") < b * F.col("_total"), "potential").otherwise("tail"))
    return c.select("category", round_money(F.col("gmv"), 2).alias("gmv"),
                    round_ratio(F.col("gmv"), F.col("_total"), 4, scale=2).alias("share"),
                    round_ratio(F.col("_before"), F.col("_total"), 4, scale=2).alias("share_before"),
                    F.col("rank").cast("int"), cls.alias("abc_class")).orderBy("rank")


def _cents(col):
    return (col * F.lit(100)).cast("decimal(38,0)")


def category_concentration(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Top-1 and top-10 GMV share, categories needed for 80% of GMV, and the HHI (exact)."""
    c = category_gmv(tables(spark, source), status)
    order = Window.orderBy(F.col("gmv").desc(), F.col("category"))
    c = c.select("category", "gmv", F.row_number().over(order).alias("_rank"),
                 F.sum("gmv").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                 F.sum("gmv").over(_all()).alias("_total"))
    total = F.max("_total")
    g = c.agg(F.max("gmv").alias("_top1"),
              F.sum(F.when(F.col("_rank") <= 10, F.col("gmv"))).alias("_top10"),
              F.min(F.when(F.col("_cum") >= F.lit(Decimal("0.8")) * F.col("_total"), F.col("_rank"))).alias("_k80"),
              F.sum(_cents(F.col("gmv")) * _cents(F.col("gmv"))).alias("_sq"),
              total.alias("_total"), F.count(F.lit(1)).alias("categories"))
    return g.select(round_ratio(F.col("_top1"), F.col("_total"), 4, scale=2).alias("top1_share"),
                    round_ratio(F.col("_top10"), F.col("_total"), 4, scale=2).alias("top10_share"),
                    F.col("_k80").cast("int").alias("categories_for_80"),
                    round_ratio(F.col("_sq"), _cents(F.col("_total")) * _cents(F.col("_total")), 4).alias("hhi"),
                    "categories")


def _category_scores(t: Tables, status: str) -> DataFrame:
    """Per category: distinct orders, exact gmv and the mean of its reviewed orders' scores."""
    per_order = _category_orders(t, status)
    scores = review_sums_of(t.order_reviews).select(
        "order_id", (F.col("score_sum").cast("double") / F.col("score_rows").cast("double")).alias("_score"))
    j = per_order.join(scores, "order_id", "left")
    return j.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv"),
                                     F.avg(F.col("_score").cast(EXACT_SCORE)).alias("score"))


def _pearson(x, y):
    varies = (F.max(x) - F.min(x) > float(SAME_MEAN)) & (F.max(y) - F.min(y) > float(SAME_MEAN))
    return F.when(varies, F.covar_samp(x, y) / (F.stddev_samp(x) * F.stddev_samp(y)))


def rating_sales_correlation(spark: SparkSession, source: str | Tables, min_orders: int = 100,
                             status: str = DELIVERED) -> DataFrame:
    """Pearson correlation across categories of mean order score with orders and with GMV."""
    s = _category_scores(tables(spark, source), status)
    s = s.where((F.col("orders") >= min_orders) & F.col("score").isNotNull())
    return s.agg(F.count(F.lit(1)).alias("categories"),
                 round_double(_pearson(F.col("score").cast("double"), F.col("orders").cast("double")), 4).alias("r_orders"),
                 round_double(_pearson(F.col("score").cast("double"), F.col("gmv").cast("double")), 4).alias("r_gmv"))


def niche_categories(spark: SparkSession, source: str | Tables, max_orders: int = 100,
                     status: str = DELIVERED) -> DataFrame:
    """Categories below ``max_orders`` orders whose mean score beats the mean over categories."""
    s = _category_scores(tables(spark, source), status)
    scored = F.count("score").over(_all()).cast("decimal(10,0)")
    s = s.withColumns({"_scored": scored, "_scores": F.sum("score").over(_all())})
    s = s.where((F.col("orders") < max_orders) & (F.col("score") - F.lit(SAME_MEAN) > F.col("_scores") / F.col("_scored")))
    return s.select("category", "orders", round_double(F.col("score").cast("double"), 2).alias("avg_score"),
                    round_double((F.col("_scores") / F.col("_scored")).cast("double"), 2).alias("overall_avg_score")).orderBy("category")


def category_competition(spark: SparkSession, source: str | Tables, top: int = 5,
                         status: str = DELIVERED) -> DataFrame:
    """Per category: sellers, the top sellers' share of GMV and the HHI over sellers (exact).

    Seller GMV is aggregated first; the top-``top`` cut is a rank filter that Spark applies per
    partition before the category shuffle, and the HHI and counts are plain aggregates, so no
    window holds all of a category's sellers together with their means.
    """
    ci = categorized_items(tables(spark, source), status, item_cols=("price", "seller_id"))
    s = ci.groupBy("category", "seller_id").agg(F.sum("price").alias("gmv"))
    totals = s.groupBy("category").agg(F.count(F.lit(1)).alias("sellers"), F.sum("gmv").alias("_total"),
                                       F.sum(_cents(F.col("gmv")) * _cents(F.col("gmv"))).alias("_sq"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.col("gmv").desc(), F.col("seller_id")))
    tops = s.withColumn("_r", rank).where(F.col("_r") <= top).groupBy("category").agg(F.sum("gmv").alias("_top"))
    j = totals.join(tops, "category")
    return j.select("category", "sellers",
                    round_ratio(F.col("_top"), F.col("_total"), 4, scale=2).alias("top5_share"),
                    round_ratio(F.col("_sq"), _cents(F.col("_total")) * _cents(F.col("_total")), 4).alias("hhi")
                    ).orderBy("category")


def category_freight_share(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Freight against price of delivered items per translated category: items, GMV, freight,
    mean freight per item and freight as a share of GMV, the categories whose shipping weighs
    most on their price first.

    Every item row counts once.  The sums are additive, so a category holding a large share of
    all items is combined map-side into one partial row per task before the category shuffle.
    """
    items = categorized_items(tables(spark, source), status, item_cols=("price", "freight_value"))
    g = items.groupBy("category").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("_gmv"),
                                      F.sum("freight_value").alias("_freight"))
    return g.select(
        "category", "items", round_money(F.col("_gmv"), 2).alias("gmv"),
        round_money(F.col("_freight"), 2).alias("freight"),
        round_ratio(F.col("_freight"), F.col("items"), 2, scale=2).alias("avg_freight_per_item"),
        round_ratio(F.col("_freight"), F.col("_gmv"), 4, scale=2).alias("freight_share"),
    ).orderBy(F.col("freight_share").desc_nulls_last(), "category")
