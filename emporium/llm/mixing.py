"""Mixing of sources to target weights by Pareto order sampling.

A source whose target is r times its size takes every document floor(r) times for certain.  The
rest is a sample in which longer documents are likelier: the chance of inclusion grows with the root
of the length, and the longest may be certain.  Each document draws random odds u / (1 - u), which
are divided by the odds of its inclusion, and documents enter in ascending order of that quotient
until the source reaches its target.  The order of a source is found through sums over narrow bins of it and one sort
inside the bin where it is cut, so no task sorts a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.text import boxed, unboxed
from emporium.session import saved

BINS = 1 << 16
#: Tasks over which a join by source spreads each source.
SPREAD = 64
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], growth: float, most: float) -> DataFrame:
    """Rows ``(source, source_size, target)`` for rows ``(source, size)``.

    Sources in order of their names, null last, take ``weights`` in turn and share ``growth``
    times all sizes by them.  A target stops at ``most`` times the source's size; the excess is
    shared among the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows order one row per source.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = filling.rowsBetween(Window.unboundedPreceding, -1)
    others = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(growth)) - F.coalesce(F.sum("cap").over(capped), F.lit(0.0)))
             / F.sum("weight").over(others))
    # The level at the first source that stays under its cap holds for all after it.
    return (sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
            .withColumn("open", F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
            .withColumn("level", F.max("open").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def pareto_rank(draw: Column, inclusion: Column) -> Column:
    """Random odds by inclusion odds, q, mapped to q / (1 + q) in [0, 1]; the order is the same."""
    chosen, random = draw * (1 - inclusion), (1 - draw) * inclusion
    return F.coalesce(F.try_divide(chosen, chosen + random), F.lit(1.0))


def inclusion(size: Column, factor: Column) -> Column:
    """The chance that the sample takes a document of ``size`` words."""
    return F.least(F.lit(1.0), factor * F.sqrt(size + 1))


def _factors(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows ``(of, factor)``: the factor at which a source's sample is expected to have the words ``wanted``.

    Sources are looked at by different sizes, of which there are no more than words in the longest
    text.  The longest documents are certain; the first size that is not gives the factor.
    """
    sizes = sized.groupBy(F.col("source").alias("in"), "size").agg(F.count("*").alias("docs")).join(
        plan.select(F.col("source").alias("of"), "wanted"), F.col("in").eqNullSafe(F.col("of")))
    longest = Window.partitionBy("of").orderBy(F.col("size").desc())
    words, root = F.col("docs") * F.col("size"), F.sqrt(F.col("size") + 1)
    left = F.col("wanted") - F.coalesce(F.sum(words).over(longest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    factor = F.try_divide(left, F.sum(words * root).over(longest.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (sizes.select("of", "size", factor.alias("factor")).where(F.col("factor") * F.sqrt(F.col("size") + 1) <= 1)
            .groupBy("of").agg(F.max_by("factor", "size").alias("factor")))


def _with_source(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``sized`` with the row of its ``source``, which a large source meets in many tasks."""
    sources = sources.withColumnRenamed("source", "of").withColumn(
        "spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    sized = sized.withColumn("spread", F.floor(F.col("draw") * SPREAD).cast("int"))
    return sized.join(sources, "spread").where(F.col("source").eqNullSafe(F.col("of"))).drop("spread")


def plan_mix(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), growth: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """One row per source with its size, target, ``whole`` copies, ``factor`` of inclusion and ``cut``.

    ``sized`` has the columns ``source``, ``size`` and ``draw``, a uniform random number.
    """
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(sized, weights, growth, most).withColumn("whole", F.floor(ratio)).withColumn(
        "wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = saved(plan.join(_factors(sized, plan), F.col("source").eqNullSafe(F.col("of")), "left")
                 .withColumn("factor", F.coalesce("factor", F.lit(0.0))).drop("of"))
    ranked = (_with_source(sized, plan.select("source", "factor", "wanted"))
              .withColumn("rank", pareto_rank(F.col("draw"), inclusion(F.col("size"), F.col("factor"))))
              .withColumn("bin", F.floor(F.col("rank") * BINS)))
    before = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (ranked.groupBy("of", "bin", "wanted").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))))
    cut_bins = bins.where("before < wanted AND before + words >= wanted").select(
        F.col("of").alias("cut_of"), F.col("bin").alias("cut_bin"), "before")
    inside = ranked.join(cut_bins, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("bin") == F.col("cut_bin")))
    upto = Window.partitionBy("of").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("before") + F.sum("size").over(upto)
    # A document enters if that brings the source nearer to its target.
    cuts = (inside.withColumn("total", total).groupBy("of", "cut_bin").agg(
        F.max(F.when(F.col("total") - F.col("size") / 2 <= F.col("wanted"), F.col("rank"))).alias("last"))
        .select(F.col("of").alias("cut_of"), F.coalesce("last", F.col("cut_bin") / BINS - 1e-12).alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left")
            .select("source", "source_size", "target", "whole", "factor",
                    F.coalesce("cut", F.when(F.col("wanted") > 0, F.lit(1.0)).otherwise(-1.0)).alias("cut")))


def with_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Add ``source``, ``size`` and ``draw``, which depends on seed, id and text alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11)
    return docs.withColumns({"size": word_count(F.col(text_col)), "draw": bits / float(1 << 53),
                             "source": F.col(source_col)})


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with its source's plan and ``copies``, how often the mix takes each row."""
    entered = pareto_rank(F.col("draw"), inclusion(F.col("size"), F.col("factor"))) <= F.col("cut")
    return (_with_source(sized, plan).drop("of")
            .withColumn("copies", F.col("whole") + F.when(entered, 1).otherwise(0)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0, **shares) -> DataFrame:
    """The mix: each row of ``docs`` as often as the mix takes it, with the same columns.

    ``shares`` are the weights, growth and most copies of ``plan_mix``.  Texts without words, or
    null, have size 0; a null source is a source of its own.  Rows alike in id and text enter
    together.  The same input gives the same mix.
    """
    rows = boxed(docs, id=F.col(id_col), text=F.col(text_col), source=F.col(source_col))
    sized = with_sizes(rows, "id", "text", "source", seed).drop("id", "text")
    plan = plan_mix(saved(sized.select("source", "size", "draw")), **shares)
    taken = with_copies(sized, plan).where("copies > 0")
    return unboxed(taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: size, its source's size and target, and the words that the mix takes of it."""
    sized = saved(with_sizes(docs, "doc_id", "text", "source", 0).select("doc_id", "source", "size", "draw"))
    return with_copies(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
