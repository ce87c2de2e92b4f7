"""Order amount quartiles and IQR outliers.

An order amount is the exact sum of its item prices, over every status.  Quartiles are exact
continuous percentiles, found from the number of orders at each distinct amount; the fences
are exact decimals and reach the outlier filters as one scalar subquery.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.marts import order_amounts
from emporium.operators.positions import exact_quantiles
from emporium.sources.store import store_table
from emporium.sources.tables import Tables, tables


def amount_fences(amounts: DataFrame, k: float | str | Decimal = 1.5) -> DataFrame:
    """One row: orders, q1, q3, iqr and the lower and upper fences, all exact decimals."""
    q = exact_quantiles(amounts, "order_amount", {"q1": 0.25, "q3": 0.75})
    kk = F.lit(Decimal(str(k)))
    iqr = F.col("q3") - F.col("q1")
    return q.select(F.col("n").alias("orders"), "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - kk * iqr).alias("lower_fence"), (F.col("q3") + kk * iqr).alias("upper_fence"))


def order_amount_quartiles(spark: SparkSession, source: str | Tables, k: float = 1.5) -> DataFrame:
    """Exact quartiles, IQR and outlier fences of order amounts (no rounding)."""
    f = amount_fences(order_amounts(tables(spark, source)), k)
    return f.select("orders", *[F.col(c).cast("double").alias(c)
                                for c in ("q1", "q3", "iqr", "lower_fence", "upper_fence")])


def _fenced(t: Tables, k) -> tuple[DataFrame, Column]:
    amounts = order_amounts(t).select("order_id", "order_amount")
    stats = amount_fences(amounts, k)
    fences = stats.select(F.struct("q3", "iqr", "lower_fence", "upper_fence").alias("f")).scalar()
    return amounts, fences


def _flag(amount: Column, fences: Column) -> Column:
    return (F.when(amount > fences.getField("upper_fence"), "high")
            .when(amount < fences.getField("lower_fence"), "low").otherwise("normal"))


def order_outliers(spark: SparkSession, source: str | Tables, k: float = 1.5, limit: int = 50) -> DataFrame:
    """The first ``limit`` IQR outliers: high before low, then amount descending, order id."""
    amounts, fences = _fenced(tables(spark, source), k)
    flagged = amounts.withColumn("flag", _flag(F.col("order_amount"), fences)).where(F.col("flag") != "normal")
    return (flagged.orderBy(F.when(F.col("flag") == "high", 1).otherwise(2), F.col("order_amount").desc(),
                            F.col("order_id"))
            .limit(limit)
            .select("order_id", "order_amount",
                    F.round(fences.getField("upper_fence"), 0).cast("double").alias("upper_bound"), "flag"))


def order_outliers_as_written(spark: SparkSession, source: str | Tables, k: float = 1.5,
                              limit: int = 50) -> DataFrame:
    """The outlier listing with the literal filter whose lower cut is anchored on q3
    (``amount < q3 - k*iqr``), so normal orders pass it and, listed first, fill the limit."""
    amounts, fences = _fenced(tables(spark, source), k)
    kk = F.lit(Decimal(str(k)))
    lower_q3 = fences.getField("q3") - kk * fences.getField("iqr")
    kept = amounts.where((F.col("order_amount") > fences.getField("upper_fence"))
                         | (F.col("order_amount") < lower_q3))
    flagged = kept.withColumn("flag", _flag(F.col("order_amount"), fences))
    position = F.when(F.col("flag") == "normal", 1).when(F.col("flag") == "high", 2).otherwise(3)
    return (flagged.orderBy(position, F.col("order_amount").desc(), F.col("order_id"))
            .limit(limit)
            .select("order_id", "order_amount",
                    F.round(fences.getField("upper_fence"), 0).cast("double").alias("upper_bound"), "flag"))


def orders_without_outliers(spark: SparkSession, source: str | Tables, k: float = 1.5) -> DataFrame:
    """Every order (any status) that is not an IQR outlier; orders without items are kept."""
    t = tables(spark, source)
    amounts, fences = _fenced(t, k)
    j = t.order_headers.select("order_id", "order_status").join(amounts, "order_id", "left")
    outlier = ((F.col("order_amount") > fences.getField("upper_fence"))
               | (F.col("order_amount") < fences.getField("lower_fence")))
    return j.where(F.col("order_amount").isNull() | ~outlier).select("order_id", "order_status", "order_amount")


def store_orders_without_outliers(spark: SparkSession, source: str | Tables, folder: str | None = None) -> DataFrame:
    """Store the cleaned orders as the newest ``orders_without_outliers`` and return the stored rows."""
    return store_table(orders_without_outliers(spark, source), "orders_without_outliers", folder)


def order_amount_quartiles_approx(spark: SparkSession, source: str | Tables, accuracy: int = 100_000,
                                  k: float = 1.5) -> DataFrame:
    """Approximate quartiles of order amounts (rank error about ``orders / accuracy``) from one
    mergeable sketch aggregate; every returned quartile is an actual order amount."""
    amounts = order_amounts(tables(spark, source))
    g = amounts.agg(F.count(F.lit(1)).alias("orders"),
                    F.percentile_approx("order_amount", [0.25, 0.75], accuracy).alias("_q"))
    q1, q3 = F.col("_q").getItem(0), F.col("_q").getItem(1)
    kk = F.lit(Decimal(str(k)))
    return g.select("orders", q1.cast("double").alias("q1"), q3.cast("double").alias("q3"),
                    (q1 - kk * (q3 - q1)).cast("double").alias("lower_fence"),
                    (q3 + kk * (q3 - q1)).cast("double").alias("upper_fence"))
