"""Distributed positions, tiles and quantiles equal Spark's single-partition built-ins."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.positions import exact_quantiles, exact_quantiles_by, global_positions, tile_by_cuts, tile_cuts, tile_of


def _data(spark, n, distinct, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.randrange(distinct)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, v long")


@pytest.mark.parametrize("n,distinct,tiles", [(0, 3, 4), (1, 1, 4), (3, 2, 4), (6, 6, 4), (101, 3, 4), (1000, 1, 4),
                                              (997, 50, 7)])
def test_tiles_equal_ntile(spark, n, distinct, tiles):
    df = _data(spark, n, distinct, seed=n)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_positions(df, order, "p", total="n").select(
        "id", "p", tile_of(F.col("p"), F.col("n"), tiles).alias("t"))
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p"),
                     F.ntile(tiles).over(Window.orderBy(*order)).alias("t"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_positions_do_not_depend_on_partition_count(spark):
    df = _data(spark, 500, 5, seed=1)
    order = [F.col("v").asc(), F.col("id").asc()]
    a = sorted(map(tuple, global_positions(df, order, partitions=1).collect()))
    b = sorted(map(tuple, global_positions(df.repartition(13), order, partitions=11).collect()))
    assert a == b


def test_ranges_grow_with_the_rows(spark):
    # 100 rows at 7 per range take 15 ranges, more than the session's shuffle partitions.
    df = _data(spark, 100, 4, seed=2)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = global_positions(df, order, "p", rows_per_range=7)
    want = df.select("id", "v", F.row_number().over(Window.orderBy(*order)).alias("p"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("values", [[1, 80, 100, 104, 108, 112, 116, 120, 500], [Decimal("1.01"), Decimal("1.02")],
                                    [7], [3, 3, 3, 3, 9]])
def test_exact_quantiles(spark, values):
    rows = [(i, Decimal(str(v))) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, x decimal(18,2)")
    got = exact_quantiles(df, "x", {"q1": 0.25, "q3": 0.75}).first()
    s = sorted(Decimal(str(v)) for v in values)

    def cont(f):
        h = (len(s) - 1) * Decimal(str(f))
        lo = int(h)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (h - lo) * (s[hi] - s[lo])

    assert got["n"] == len(values)
    assert got["q1"] == cont(0.25) and got["q3"] == cont(0.75)


def test_quartile_edge_vector(spark):
    # The lower fence case: quartiles 100 and 116, fences 76 and 140.
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate([1, 80, 100, 104, 108, 112, 116, 120, 500])],
                               "id long, x decimal(18,2)")
    got = exact_quantiles(df, "x", {"q1": 0.25, "q3": 0.75}).first()
    assert (got["q1"], got["q3"]) == (Decimal("100"), Decimal("116"))


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([], "id long, x decimal(18,2)")
    got = exact_quantiles(df, "x", {"q1": 0.25}).first()
    assert got["n"] == 0 and got["q1"] is None


@pytest.mark.parametrize("n,tiles", [(0, 4), (1, 4), (3, 4), (6, 4), (500, 4), (333, 7)])
def test_tiles_by_cuts_equal_ntile(spark, n, tiles):
    rnd = random.Random(n)
    ids = [rnd.randrange(-2**63, 2**63) for _ in range(n // 2)] + rnd.sample(range(-400, 400), n - n // 2)
    df = spark.createDataFrame([(i, rnd.choice((1, 1, 1, 2, 5)), Decimal(rnd.randrange(-300, 300)) / 100) for i in ids],
                               "id long, v int, w decimal(18,2)")
    cuts = tile_cuts(df, ["v", "w"], "id", tiles)
    got = df.select("id", *(tile_by_cuts(F.col(c), F.col("id"), cuts[c]) for c in ("v", "w")))
    want = df.select("id", *(F.ntile(tiles).over(Window.orderBy(c, "id")) for c in ("v", "w")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_quantiles_of_groups(spark):
    rnd = random.Random(3)
    rows = [(g, Decimal(rnd.randrange(50)) / 100) for g in range(9) for _ in range(g * 3)] + [(None, Decimal(1)), (1, None)]
    df = spark.createDataFrame(rows, "g long, x decimal(18,2)")
    got = {r.g: (r.n, r.q) for r in exact_quantiles_by(df, ["g"], "x", {"q": "0.3"}).collect()}
    for g in (None, *range(1, 9)):
        assert got[g] == tuple(exact_quantiles(df.where(F.col("g").eqNullSafe(F.lit(g))), "x", {"q": "0.3"}).first())
    assert len(got) == 9
