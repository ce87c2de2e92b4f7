"""Exact global positions, tiles and quantiles without a single-partition window.

``row_number()`` or ``ntile()`` over a window without ``partitionBy`` sends every row to one task.
Here rows are range-partitioned on a total order instead; each partition sorts its own range,
the few per-partition row counts become offsets, and a row's position is its partition's offset
plus its place inside the partition.  Heavy ties (for example the many buyers with one order)
are spread over partitions by the tie-breaking key, so no partition holds a whole tie group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir

_PART_SHIFT = 33  # monotonically_increasing_id() keeps the partition index above bit 33
_ROW_MASK = (1 << _PART_SHIFT) - 1

_VALUE = "decimal(30,2)"

# Rows one task sorts and numbers within a range partition; the number of ranges grows with
# the input so a partition stays this size however large the input is.
ROWS_PER_RANGE = 2_000_000


def global_positions(df: DataFrame, order_by: list[Column], name: str = "position",
                     total: str | None = None, partitions: int | None = None,
                     rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add the exact 1-based position of each row in ``order_by``, which must be a total order.

    ``total``, if given, names a column holding the number of rows.  Unless ``partitions`` is
    given, the input is first checkpointed to the shared checkpoint folder and its row count
    sets the number of ranges (at least ``spark.sql.shuffle.partitions``, at most
    ``rows_per_range`` rows each); the range sampling and the shuffle then read that copy
    instead of computing the input twice.  The range-partitioned and sorted rows are
    checkpointed too, so counts and positions are taken from the same partitions even if an
    executor is lost and a stage is recomputed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions
    if n is None:
        df = df.checkpoint(eager=True)
        floor = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
        n = max(floor, -(-df.count() // max(rows_per_range, 1)))
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = (ranged
              .withColumn("_part", F.shiftright(F.col("_row_id"), _PART_SHIFT))
              .withColumn("_idx", F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK))))
    sizes = ranged.groupBy("_part").agg((F.max("_idx") + 1).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a window over it is cheap, and the broadcast is bounded by ``n``.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    out = (ranged.join(F.broadcast(offsets), "_part")
           .withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1)))
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_row_id", "_part", "_idx", "_offset", "_total", "_rows")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based position among ``total`` rows.

    Tiles hold ``total div tiles`` rows, and the first ``total mod tiles`` tiles one more.
    """
    q = F.call_function("div", total, F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = r * (q + 1)
    return F.when(position <= big, F.call_function("div", position - 1, q + 1) + 1).otherwise(
        r + F.call_function("div", position - 1 - big, q) + 1).cast("int")


def tile_cuts(df: DataFrame, values: list[str], id_col: str, tiles: int) -> dict[str, list[tuple[Decimal, int]]]:
    """Where each of the first ``tiles - 1`` tiles ends in the order of (value, id), for each of ``values``.

    ``values`` are numbers of up to two decimals and ``id_col`` a unique 64-bit integer; ``df`` is
    read several times, so it should be saved.  The value at a cut is found from the number of rows
    of each different value; the id, among the rows of that value, 16 bits at a time.  So nothing is
    sorted, and only the cuts leave the tasks.
    """
    count = df.count()
    if not count:
        return {name: [] for name in values}
    ends = [t * (count // tiles) + min(t, count % tiles) for t in range(1, tiles)]
    long = df.select(F.explode(F.array(*(F.struct(F.lit(v).alias("of"), F.col(v).cast(_VALUE).alias("value")) for v in values))).alias("x"))
    upto = F.sum("rows").over(Window.partitionBy("of").orderBy("value"))
    held = F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda e: (e <= F.col("upto")) & (e > F.col("upto") - F.col("rows")))
    found = (long.groupBy("x.of", "x.value").agg(F.count("*").alias("rows")).withColumn("upto", upto)
             .select("of", "value", F.explode(held).alias("end"), (F.col("upto") - F.col("rows")).alias("before")).collect())
    cuts = [(r["of"], r["value"], r["end"] - r["before"], None) for r in found for e in ends if e == r["end"]]
    for shift in (48, 32, 16, 0):
        prefix = F.shiftright(F.col(id_col), shift)
        near = [(F.col(of).cast(_VALUE) == F.lit(value)) & (F.lit(True) if known is None else F.shiftright(F.col(id_col), shift + 16) == known)
                for of, value, _, known in cuts]
        hits = df.select(F.explode(F.array_compact(F.array(*(F.when(c, F.lit(i)) for i, c in enumerate(near))))).alias("cut"), prefix.alias("prefix"))
        upto = F.sum("rows").over(Window.partitionBy("cut").orderBy("prefix"))
        rank = F.element_at(F.array(*(F.lit(rank).cast("long") for _, _, rank, _ in cuts)), F.col("cut") + 1)
        steps = (hits.groupBy("cut", "prefix").agg(F.count("*").alias("rows")).withColumn("upto", upto)
                 .where((rank <= F.col("upto")) & (rank > F.col("upto") - F.col("rows"))).collect())
        for r in steps:
            of, value, rank, _ = cuts[r["cut"]]
            cuts[r["cut"]] = (of, value, rank - (r["upto"] - r["rows"]), r["prefix"])
    return {name: sorted((value, known) for of, value, _, known in cuts if of == name) for name in values}


def tile_by_cuts(value: Column, id_col: Column, cuts: list[tuple[Decimal, int]]) -> Column:
    """The 1-based tile of a row, given where each tile but the last ends."""
    tile = F.lit(1)
    for end, last in cuts:
        beyond = (value.cast(_VALUE) > F.lit(end)) | ((value.cast(_VALUE) == F.lit(end)) & (id_col > F.lit(last)))
        tile = tile + beyond.cast("int")
    return tile.cast("int")


def exact_quantiles(df: DataFrame, value: str, fractions: dict[str, float | str | Decimal]) -> DataFrame:
    """One row: ``n`` and, for each named fraction ``f``, the continuous percentile of ``value``.

    The percentile is the value at position ``1 + (n - 1) f`` in ascending order, interpolated
    linearly between its two neighbours in exact decimal arithmetic.  ``value`` must be a
    decimal or an integer; nulls are left out.  Without values, ``n`` is 0 and the percentiles null.

    Rows are reduced to a count for each distinct value before they are ordered, so one task
    orders no more rows than there are different amounts of money, however many orders there are.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = counts.select(
        value, "_rows", F.sum("_rows").over(Window.partitionBy()).alias("_n"),
        F.sum("_rows").over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"))
    n = F.col("_n")

    def at(position: Column) -> Column:
        held = (position <= F.col("_upto")) & (position > F.col("_upto") - F.col("_rows"))
        return F.max(F.when(held, F.col(value)))

    aggs = [F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")]
    parts = []
    for label, frac in fractions.items():
        f = F.lit(Decimal(str(frac)))
        h = (n - 1) * f
        base = F.floor(h)
        lo = base + 1
        hi = F.least(lo + 1, n)
        aggs += [at(lo).alias(f"_{label}_lo"), at(hi).alias(f"_{label}_hi"), F.max(h - base).alias(f"_{label}_frac")]
        parts.append(label)
    stats = ranked.agg(*aggs)
    return stats.select(
        "n",
        *[(F.col(f"_{p}_lo") + F.col(f"_{p}_frac") * (F.col(f"_{p}_hi") - F.col(f"_{p}_lo"))).alias(p)
          for p in parts])


def exact_quantiles_by(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float | str | Decimal]) -> DataFrame:
    """As :func:`exact_quantiles`, for each group of ``keys``: one row with the keys, ``n`` and the percentiles.

    Groups without values have no row.  A group is ordered by its different values and their counts,
    so one with very many rows does not fill a task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(value))
    ranked = counts.select(*keys, value, "_rows", F.sum("_rows").over(Window.partitionBy(*keys)).alias("_n"), upto.alias("_upto"))
    aggs, places = [F.max("_n").alias("n")], {}
    for label, fraction in fractions.items():
        place = (F.col("_n") - 1) * F.lit(Decimal(str(fraction)))
        low = F.floor(place)
        for end, rank in (("lo", low + 1), ("hi", F.least(low + 2, F.col("_n")))):
            held = (rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_rows"))
            aggs.append(F.max(F.when(held, F.col(value))).alias(f"_{label}_{end}"))
        aggs.append(F.max(place - low).alias(f"_{label}_part"))
        places[label] = F.col(f"_{label}_lo") + F.col(f"_{label}_part") * (F.col(f"_{label}_hi") - F.col(f"_{label}_lo"))
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, "n", *(column.alias(label) for label, column in places.items()))
