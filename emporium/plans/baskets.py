"""What is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.marts import DELIVERED, categorized_items
from emporium.sources.tables import Tables, tables


def categories_bought_together(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Pairs of categories found in the same orders, each pair in both directions.

    ``confidence`` is the share of the orders with ``category`` that also hold ``other_category``;
    ``lift`` compares it with the other category's share of all orders.  Orders with equal sets of
    categories are counted first, and pairs are formed once for each set, so neither the number of
    orders nor the items of a large one multiply.
    """
    orders = categorized_items(tables(spark, source), status).groupBy("order_id").agg(
        F.sort_array(F.collect_set("category")).alias("held"))
    sets = orders.groupBy("held").agg(F.count("*").alias("orders"))
    # From here on the rows are bounded by the categories: one for each, or for each pair.
    single = sets.select("orders", F.explode("held").alias("category")).groupBy("category").agg(F.sum("orders").alias("n"))
    baskets = F.coalesce(sets.agg(F.sum("orders")).scalar(), F.lit(0))
    pairs = (sets.where(F.size("held") > 1).select("orders", "held", F.explode("held").alias("category"))
             .select("orders", "category", F.explode("held").alias("other_category"))
             .where("category <> other_category")
             .groupBy("category", "other_category").agg(F.sum("orders").alias("pair_orders")))
    found = pairs.join(single, "category").join(single.select(F.col("category").alias("other_category"), F.col("n").alias("m")), "other_category")
    pair = F.col("pair_orders").cast("double")
    return found.select("category", "other_category", "pair_orders", (pair / F.col("n")).alias("confidence"),
                        (pair * baskets / (F.col("n") * F.col("m"))).alias("lift")).orderBy("category", "other_category")
