from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions.numeric import round_money, round_ratio, round_ratio_decimal


@pytest.mark.parametrize("num,den,places,scale,want", [
    (Decimal("2.01"), 2, 2, 2, 1.01),        # exact half rounds away from zero
    (Decimal("-2.01"), 2, 2, 2, -1.01),
    (Decimal("420.50"), 1, 0, 2, 421.0),
    (Decimal("1.00"), 3, 4, 2, 0.3333),
    (Decimal("2.00"), 3, 4, 2, 0.6667),
    (Decimal("5.00"), 0, 2, 2, None),         # zero divisor gives null
    (Decimal("0.00"), 7, 1, 2, 0.0),
    (Decimal("1.05"), Decimal("-2.10"), 1, 2, -0.5),
])
def test_round_ratio(spark, num, den, places, scale, want):
    df = spark.createDataFrame([(num, Decimal(den))], "n decimal(18,2), d decimal(18,2)")
    got = df.select(round_ratio(F.col("n"), F.col("d"), places, scale=scale)).first()[0]
    assert got == want


def test_round_ratio_of_integers_and_decimal_form(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 8)], "a long, b long")
    got = [tuple(r) for r in df.select(round_ratio(F.col("a"), F.col("b"), 0),
                                       round_ratio_decimal(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [(3.0, Decimal("2.50")), (-3.0, Decimal("-2.50")), (0.0, Decimal("0.13"))]


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "x decimal(18,3)")
    assert [r[0] for r in df.select(round_money(F.col("x"), 2)).collect()] == [1.01, -1.01]
