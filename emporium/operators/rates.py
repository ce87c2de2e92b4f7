"""Rates learned from counts per combination of features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_learned_rate(asked: DataFrame, seen: DataFrame, features: list[str], hit: str, name: str = "probability",
                      weight: float = 30.0) -> DataFrame:
    """``asked`` with the chance that ``hit`` (0 or 1) is 1, as learned from the rows of ``seen``.

    Both tables have the ``features``, which must not be null and take few values each, the most
    telling ones first.  A combination's rate is drawn towards that of the combination without its
    last feature, as if ``weight`` rows of the latter had been seen as well, and so on up to the rate
    of all rows.  So rare and new combinations get a rate too.  Only counts per combination leave
    the tasks; their number, and so the size of the broadcast, is bounded by the features' values.
    """
    counts = seen.groupBy(*features).agg(F.count("*").alias("_rows"), F.sum(hit).alias("_hits"))
    new = asked.select(*features).distinct().select(*features, F.lit(0).alias("_rows"), F.lit(0).alias("_hits"))
    rates = counts.unionByName(new).groupBy(*features).agg(F.sum("_rows").alias("_rows"), F.sum("_hits").alias("_hits"))
    every = Window.partitionBy()
    rate = (F.sum("_hits").over(every) + 0.5) / (F.sum("_rows").over(every) + 1.0)
    rates = rates.withColumn("_rate", rate)
    for i in range(len(features)):
        alike = Window.partitionBy(*features[:i + 1])
        rates = rates.withColumn("_rate", (F.sum("_hits").over(alike) + F.col("_rate") * weight)
                                 / (F.sum("_rows").over(alike) + weight))
    return asked.join(F.broadcast(rates.select(*features, F.col("_rate").alias(name))), features)
