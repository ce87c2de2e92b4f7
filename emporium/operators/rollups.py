"""Order-grain rollups of the many-per-order child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payment_rollup_of(payments: DataFrame) -> DataFrame:
    """One row per order: exact total paid, distinct methods and the sorted method list.

    The method set per order is small (one entry per payment type), so it is collected with a
    map-side partial aggregate; nulls are skipped by ``collect_set``.
    """
    return (payments.groupBy("order_id")
            .agg(F.sum("payment_value").alias("total_payment"),
                 F.array_sort(F.collect_set("payment_type")).alias("_types"))
            .select("order_id", "total_payment",
                    F.size("_types").cast("bigint").alias("payment_methods"),
                    F.array_join("_types", "|").alias("payment_types")))


def review_rollup_of(reviews: DataFrame) -> DataFrame:
    """One row per order: the mean score over all its review rows, repeats included."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("avg_review_score"))


def review_sums_of(reviews: DataFrame) -> DataFrame:
    """One row per order: sum and count of its review scores, for exact means later on."""
    return reviews.groupBy("order_id").agg(F.sum("review_score").alias("score_sum"),
                                           F.count(F.lit(1)).alias("score_rows"))
