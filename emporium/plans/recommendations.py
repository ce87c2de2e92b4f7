"""Products to offer to buyers who don't have them yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.marts import DELIVERED, buyer_orders
from emporium.session import saved
from emporium.sources.tables import Tables, tables

BUYER = "customer_unique_id"

# A buyer's products are compared with each other in groups of about this size.
GROUP = 50
# So many of the products most often bought along with a product are kept.
NEIGHBOURS = 30


def bought_along(owned: DataFrame) -> DataFrame:
    """``(product_id, other_id, weight)``: the share of a product's owners who also have the other one.

    ``owned`` has one row per buyer and product.  The products of a buyer with very many are dealt
    at random into groups, and only those of one group are compared, so such a buyer costs in
    proportion to the products and not to their square.
    """
    sizes = owned.groupBy(BUYER).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    dealt = owned.join(sizes, BUYER).withColumn("group", F.pmod(F.xxhash64("product_id", BUYER), F.col("groups")))
    baskets = dealt.groupBy(BUYER, "group").agg(F.collect_list("product_id").alias("products")).where(F.size("products") > 1)
    pairs = (baskets.select("products", F.explode("products").alias("product_id"))
             .select("product_id", F.explode("products").alias("other_id")).where("product_id <> other_id")
             .groupBy("product_id", "other_id").agg(F.count("*").alias("together")))
    owners = owned.groupBy("product_id").agg(F.count("*").alias("owners"))
    others = pairs.join(owners.toDF("other_id", "other_owners"), "other_id")
    best = Window.partitionBy("product_id").orderBy(F.col("together").desc(), F.col("other_owners").desc(), "other_id")
    return (others.withColumn("place", F.row_number().over(best)).where(F.col("place") <= NEIGHBOURS)
            .join(owners, "product_id").select("product_id", "other_id", (F.col("together") / F.col("owners")).alias("weight"), "other_owners"))


def product_recommendations(spark: SparkSession, source: str | Tables, as_of: str = "2018-06-01", n: int = 10,
                            status: str = DELIVERED) -> DataFrame:
    """``n`` products for each buyer, best first, among those that others had bought before ``as_of``.

    First come products that owners of the buyer's own products bought along with them, then those
    with most owners.  Fewer than ``n`` are given only if there are no more that the buyer lacks.
    """
    t = tables(spark, source)
    orders = buyer_orders(t, status, "order_purchase_timestamp").where(F.col("order_purchase_timestamp") < F.lit(as_of).cast("timestamp_ntz"))
    owned = saved(t.order_items.select("order_id", "product_id").join(orders.select("order_id", BUYER), "order_id")
                  .select(BUYER, "product_id").distinct())
    offers = (owned.join(bought_along(owned), "product_id").groupBy(BUYER, F.col("other_id").alias("product_id"))
              .agg(F.sum(F.col("weight").cast("decimal(20,12)")).alias("weight"), F.max("other_owners").alias("owners"))
              .join(owned, [BUYER, "product_id"], "left_anti"))
    best = Window.partitionBy(BUYER).orderBy(F.col("weight").desc(), F.col("owners").desc(), "product_id")
    related = (offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
               .groupBy(BUYER).agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "product_id"))), lambda x: x["product_id"]).alias("related")))
    buyers = owned.groupBy(BUYER).agg(F.collect_list("product_id").alias("owned"))
    # A buyer may own, or be offered already, so many of the most popular products at most.
    most = (buyers.agg(F.max(F.size("owned"))).first()[0] or 0) + 2 * n
    popular = owned.groupBy("product_id").agg(F.count("*").alias("owners")).orderBy(F.col("owners").desc(), "product_id").limit(most)
    ranked = F.transform(F.sort_array(F.collect_list(F.struct((-F.col("owners")).alias("order"), "product_id"))), lambda x: x["product_id"])
    top = popular.agg(ranked.alias("top")).scalar()
    nothing = F.array().cast("array<bigint>")
    fill = F.array_except(F.slice(top, 1, F.size("owned") + 2 * n), F.col("owned"))
    listed = buyers.join(related, BUYER, "left").select(BUYER, F.slice(F.array_distinct(F.concat(
        F.coalesce("related", nothing), fill)), 1, n).alias("listed"))
    return listed.select(BUYER, F.posexplode("listed").alias("rank", "product_id")).withColumn("rank", F.col("rank") + 1)
