"""Buyer analyses: RFM scores and segments, cohorts and retention, order sequence, repurchase
funnels, purchase frequency and repeat-buyer GMV.

A buyer is a ``customer_unique_id``; orders reach it through their ``customer_id``.  Per-buyer
tables grow with the data, so nothing here ranks buyers in one partition: quartile tiles come
from the exact places where they meet (:mod:`emporium.operators.positions`), and per-buyer sequences are
built from days, which also splits buyers with very many orders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import month_label
from emporium.functions.numeric import round_ratio
from emporium.operators.marts import DELIVERED, buyer_orders, buyer_sales, category_map, with_buyer_days
from emporium.operators.positions import tile_by_cuts, tile_cuts
from emporium.session import saved
from emporium.sources.tables import Tables, tables

BUYER = "customer_unique_id"
_TS = "order_purchase_timestamp"
# The approximate scores look up a metric's place among so many quantiles.
_STEPS = 100


def _all() -> Window:
    """A window over the whole (small) table."""
    return Window.partitionBy()


def _as_date(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value)))


def rfm_metrics(t: Tables, as_of: str | _dt.date = "2018-10-01", status: str = DELIVERED) -> DataFrame:
    """Per buyer with delivered items: recency (days from last purchase date to ``as_of``),
    frequency (distinct orders) and monetary (GMV rounded to whole units, as a decimal)."""
    s = buyer_sales(t, status, _TS)
    g = s.groupBy(BUYER).agg(F.max(_TS).alias("_last"), F.count(F.lit(1)).alias("frequency"),
                             F.sum("gmv").alias("_gmv"))
    return g.select(BUYER, F.datediff(_as_date(as_of), F.to_date("_last")).cast("int").alias("recency"),
                    "frequency", F.round("_gmv", 0).alias("_monetary"))


def _scored(t: Tables, as_of, status: str) -> DataFrame:
    m = saved(rfm_metrics(t, as_of, status).withColumn("_past", -F.col("recency")))
    scores = {"_past": "r_score", "frequency": "f_score", "_monetary": "m_score"}
    cuts = tile_cuts(m, list(scores), BUYER, 4)
    return m.withColumns({score: tile_by_cuts(F.col(of), F.col(BUYER), cuts[of]) for of, score in scores.items()}).drop("_past")


def rfm_scores(spark: SparkSession, source: str | Tables, as_of: str | _dt.date = "2018-10-01",
               status: str = DELIVERED) -> DataFrame:
    """Recency, frequency and monetary quartile tiles (4 best) for every buyer.

    Tiles are exact ``ntile(4)`` over all buyers, ties broken by buyer id ascending.  Only the three
    places where each metric's tiles meet are looked for, so buyers are never sorted.
    """
    s = _scored(tables(spark, source), as_of, status)
    return s.select(BUYER, "recency", "frequency", F.col("_monetary").cast("double").alias("monetary"),
                    "r_score", "f_score", "m_score")


def _segment(r: Column, f: Column, m: Column) -> Column:
    hr, hf, hm = r >= 3, f >= 3, m >= 3
    return (F.when(hr & hf & hm, "high_value")
            .when(hr & ~hf, "new_or_developing")
            .when(~hr & hf & hm, "at_risk")
            .when(~hr & ~hf, "lost")
            .otherwise("regular"))


def rfm_segments(spark: SparkSession, source: str | Tables, as_of: str | _dt.date = "2018-10-01",
                 status: str = DELIVERED) -> DataFrame:
    """Buyers per RFM segment with share and mean recency, frequency and monetary value."""
    s = _scored(tables(spark, source), as_of, status)
    s = s.withColumn("rfm_segment", _segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    g = s.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("user_cnt"),
                                     F.sum("recency").alias("_r"), F.sum("frequency").alias("_f"),
                                     F.sum("_monetary").alias("_m"))
    cnt = F.col("user_cnt")
    return g.select(
        "rfm_segment", "user_cnt",
        round_ratio(cnt * 100, F.sum("user_cnt").over(_all()), 1).alias("pct"),
        round_ratio(F.col("_r"), cnt, 1).alias("avg_recency"),
        round_ratio(F.col("_f"), cnt, 1).alias("avg_frequency"),
        round_ratio(F.col("_m"), cnt, 1).alias("avg_monetary"),
    ).orderBy(F.col("user_cnt").desc(), "rfm_segment")


def _buyer_history(t: Tables, status: str) -> DataFrame:
    """Per buyer: first purchase month (cohort), delivered orders and the set of purchase months.

    The month set is bounded by the calendar span, not by the buyer's order count.
    """
    o = buyer_orders(t, status, _TS).withColumn("_month", month_label(F.col(_TS)))
    return o.groupBy(BUYER).agg(month_label(F.min(_TS)).alias("cohort_month"),
                                F.count(F.lit(1)).alias("orders"),
                                F.collect_set("_month").alias("months"))


def buyer_cohorts(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Each buyer's cohort: the month of their first delivered order."""
    o = buyer_orders(tables(spark, source), status, _TS)
    return o.groupBy(BUYER).agg(month_label(F.min(_TS)).alias("cohort_month"))


def cohort_retention(spark: SparkSession, source: str | Tables, from_month: str = "2017-01",
                     status: str = DELIVERED) -> DataFrame:
    """Per cohort and later month: buyers of the cohort who bought again that month, and their
    percentage of the cohort.  ``from_month`` filters cohorts after they are formed."""
    h = _buyer_history(tables(spark, source), status)
    sizes = h.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("total_users"))
    back = (h.select("cohort_month", F.explode("months").alias("purchase_month"))
            .where(F.col("purchase_month") > F.col("cohort_month"))
            .groupBy("cohort_month", "purchase_month").agg(F.count(F.lit(1)).alias("repurchase_users")))
    j = back.join(sizes, "cohort_month").where(F.col("cohort_month") >= F.lit(from_month))
    return j.select("cohort_month", "total_users", "purchase_month", "repurchase_users",
                    round_ratio(F.col("repurchase_users") * 100, F.col("total_users"), 1).alias("retention_pct")
                    ).orderBy("cohort_month", "purchase_month")


def order_sequence(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Number each buyer's delivered orders by purchase time, ties by order id.

    Orders are numbered within each day of a buyer, after the count of the buyer's earlier days,
    so a buyer holding a large share of all orders is split by day across tasks.
    """
    o = buyer_orders(tables(spark, source), status, _TS).select(BUYER, "order_id", _TS)
    before = Window.partitionBy(BUYER).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    o = with_buyer_days(o, "_earlier", F.count(F.lit(1)), F.coalesce(F.sum("_value").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(BUYER, "_day").orderBy(_TS, "order_id"))
    return o.select(BUYER, "order_id", _TS, (F.col("_earlier") + place).cast("int").alias("order_seq"))


def _step_label(k: int) -> str:
    return f"orders_{k}_plus"


def repurchase_funnel(spark: SparkSession, source: str | Tables, depth: int = 3,
                      status: str = DELIVERED) -> DataFrame:
    """Buyers with at least 1, 2, ... ``depth`` delivered orders; always ``depth`` rows."""
    o = buyer_orders(tables(spark, source), status)
    per_buyer = o.groupBy(BUYER).agg(F.count(F.lit(1)).alias("_n"))
    wide = per_buyer.agg(*[F.count_if(F.col("_n") >= k).alias(f"_s{k}") for k in range(1, depth + 1)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(_step_label(k)).alias("step"), F.col(f"_s{k}").cast("bigint").alias("count"))
        for k in range(1, depth + 1)])).alias("_v")).select("_v.step", "_v.count")


def funnel_by_cohort(spark: SparkSession, source: str | Tables, depth: int = 3,
                     status: str = DELIVERED) -> DataFrame:
    """Per cohort and step k: buyers with at least k delivered orders and the conversion from
    step k-1."""
    h = _buyer_history(tables(spark, source), status)
    wide = h.groupBy("cohort_month").agg(
        *[F.count_if(F.col("orders") >= k).alias(f"_s{k}") for k in range(1, depth + 1)])
    steps = []
    for k in range(1, depth + 1):
        conv = F.lit(None).cast("double") if k == 1 else round_ratio(F.col(f"_s{k}"), F.col(f"_s{k - 1}"), 4)
        steps.append(F.struct(F.lit(k).alias("step"), F.col(f"_s{k}").cast("bigint").alias("buyers"),
                              conv.alias("conversion")))
    return (wide.select("cohort_month", F.explode(F.array(*steps)).alias("_v"))
            .select("cohort_month", "_v.step", "_v.buyers", "_v.conversion")
            .orderBy("cohort_month", "step"))


def purchase_frequency_mix(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Share of buyers with 1, 2-3 and 4 or more delivered orders."""
    o = buyer_orders(tables(spark, source), status)
    per_buyer = o.groupBy(BUYER).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.when(F.col("_n") == 1, "1").when(F.col("_n") <= 3, "2-3").otherwise("4+")
    g = per_buyer.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("buyers"))
    return g.select("bucket", "buyers",
                    round_ratio(F.col("buyers"), F.sum("buyers").over(_all()), 4).alias("share")).orderBy("bucket")


def repeat_buyer_gmv(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """One-time against repeat buyers (orders with items): buyers, GMV and share of GMV."""
    s = buyer_sales(tables(spark, source), status)
    per_buyer = s.groupBy(BUYER).agg(F.count(F.lit(1)).alias("_n"), F.sum("gmv").alias("_gmv"))
    kind = F.when(F.col("_n") == 1, "one_time").otherwise("repeat")
    g = per_buyer.groupBy(kind.alias("buyer_type")).agg(F.count(F.lit(1)).alias("buyers"),
                                                      F.sum("_gmv").alias("_gmv"))
    return g.select("buyer_type", "buyers", F.round("_gmv", 2).cast("double").alias("gmv"),
                    round_ratio(F.col("_gmv"), F.sum("_gmv").over(_all()), 4, scale=2).alias("gmv_share")
                    ).orderBy("buyer_type")


def monthly_buyers_approx(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Distinct buyers per month, as a double.

    One distinct count serves every month: tasks drop repeated (month, buyer) pairs before the
    shuffle, so it costs no more than sketches with an exact count for small months beside them.
    """
    orders = buyer_orders(tables(spark, source), status, _TS).select(month_label(F.col(_TS)).alias("month"), BUYER)
    return (orders.groupBy("month").agg(F.count_distinct(BUYER).cast("double").alias("buyers_approx"))
            .orderBy("month"))


def rfm_scores_approx(spark: SparkSession, source: str | Tables, as_of: str | _dt.date = "2018-10-01",
                      accuracy: int = 100_000, status: str = DELIVERED) -> DataFrame:
    """RFM scores from approximate quantiles; buyers with equal values share a score.

    Each metric's quantiles, a ``_STEPS``-th apart, come from one global aggregate of mergeable
    sketches (rank error about ``1/accuracy``), so buyers are never sorted.  A value that very many
    buyers have, such as a single order, spans several tiles and gets the one in its middle; for
    some of those buyers the exact score is then further away than the next tile.
    """
    m = rfm_metrics(tables(spark, source), as_of, status).withColumns(
        {"monetary": F.col("_monetary").cast("double"), "_past": -F.col("recency")})
    scores = {"_past": "r_score", "frequency": "f_score", "monetary": "m_score"}
    steps = [i / _STEPS for i in range(1, _STEPS)]
    quantiles = m.agg(*(F.percentile_approx(F.col(of).cast("double"), steps, accuracy).alias(of) for of in scores)).first()

    def score(of: str) -> Column:
        known = F.lit(quantiles[of] or [0.0])
        below = F.size(F.filter(known, lambda x: x < F.col(of)))
        upto = F.size(F.filter(known, lambda x: x <= F.col(of)))
        return F.floor((below + upto + 1) * 4 / (2 * _STEPS) + 1).cast("int").alias(scores[of])

    return m.select(BUYER, "recency", "frequency", "monetary", *map(score, scores))


def buyer_profile(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """One row per buyer with delivered orders: where they live, what and when they buy, how they pay
    and how they rate.

    Favourites are the most frequent values, the smallest of equally frequent ones.  Items, payments
    and reviews are each reduced on their own before they meet, so none of them counts double.  All
    favourites come from one table of counted values, where a buyer has a row for each different one.
    """
    t = tables(spark, source)
    orders = buyer_orders(t, status, _TS).select("order_id", "customer_id", BUYER, _TS)
    sums = t.order_items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    scores = t.order_reviews.groupBy("order_id").agg(F.avg("review_score").alias("score"))
    latest = F.max(F.struct(_TS, "order_id", "customer_id"))
    facts = (orders.join(sums, "order_id", "left").join(scores, "order_id", "left").groupBy(BUYER).agg(
        F.count("*").alias("orders"), F.min(_TS).alias("first_purchase"), F.max(_TS).alias("last_purchase"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(28,2)").alias("gmv"), F.avg("score").alias("avg_review_score"),
        latest.alias("latest")))

    def values(rows: DataFrame, kind: str, value: Column) -> DataFrame:
        return rows.select(BUYER, F.lit(kind).alias("kind"), value.alias("value"))

    of_order = orders.select("order_id", BUYER)
    categories = t.order_items.select("order_id", "product_id").join(
        category_map(t).select("product_id", "product_category_name_english"), "product_id").join(of_order, "order_id")
    paid = t.order_payments.select("order_id", "payment_type").where("payment_type IS NOT NULL").distinct().join(of_order, "order_id")
    counted = (values(categories, "category", F.col("product_category_name_english"))
               .unionByName(values(paid, "payment", F.col("payment_type")))
               .unionByName(values(orders, "hour", F.date_format(_TS, "HH")))
               .groupBy(BUYER, "kind", "value").agg((-F.count("*")).alias("order")))

    def favourite(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct("order", "value")))["value"]

    favourites = counted.groupBy(BUYER).agg(favourite("category").alias("favourite_category"),
                                            favourite("payment").alias("favourite_payment"), favourite("hour").cast("int").alias("usual_hour"))
    places = t.customers.select("customer_id", "customer_state", "customer_city")
    return (facts.join(favourites, BUYER).withColumn("customer_id", F.col("latest.customer_id")).join(places, "customer_id")
            .select(BUYER, "customer_state", "customer_city", "orders", "first_purchase", "last_purchase", "gmv",
                    "favourite_category", "favourite_payment", "usual_hour", "avg_review_score"))
