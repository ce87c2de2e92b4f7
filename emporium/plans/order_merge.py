"""The wide order table kept current by merging new orders and reviews into it.

The table lies in monthly parts.  A merge reads the parts that can hold an order of the news and
rewrites those in which a row is added or changes.  Beside the wide rows lie the review scores
behind their means, since a late review changes the mean of an order stored long ago.

Wide rows are costly to shuffle.  What a merge must know about stored orders is therefore found from
few columns, and a month in which late reviews change few orders is rewritten where it lies.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emporium.operators.rollups import review_rollup_of
from emporium.plans.enrich import order_item_fact
from emporium.session import saved, shared_dir
from emporium.sources.parts import UNDATED, commit_parts, current_parts, part_of, parts_with, read_parts, write_parts
from emporium.sources.tables import Tables, tables

ROWS, SCORES = "rows", "scores"
SCORE_COLUMNS = ("order_id", "review_id", "review_score")
#: So many changed orders at most are sent to every task that rewrites months where they lie.
SENT_ORDERS = 500_000


def _home(spark: SparkSession, folder: str | None) -> str:
    return (folder or f"{shared_dir(spark)}/tables/order_item_months").rstrip("/")


def read_merged_orders(spark: SparkSession, folder: str | None = None) -> DataFrame | None:
    """The stored wide table, or None before the first merge."""
    home = _home(spark, folder)
    parts = [p for p in current_parts(spark, home) if p.dataset == ROWS]
    return read_parts(spark, home, parts) if parts else None


def _changes(before: DataFrame, after: DataFrame) -> list[Row]:
    """Per part: ``added`` rows, and ``changed`` ones that were stored and now differ or are gone."""
    old = before.select(F.struct(*after.columns).alias("old"))
    new = after.select(F.struct(*after.columns).alias("new"))
    same_item = (F.col("old.order_id") == F.col("new.order_id")) & F.col("old.order_item_id").eqNullSafe(F.col("new.order_item_id"))
    was = F.when(F.col("old").isNotNull(), F.struct(
        part_of("old.purchase_month").alias("part"), F.lit(0).alias("added"), F.lit(1).alias("changed")))
    now = F.when(F.col("new").isNotNull(), F.struct(
        part_of("new.purchase_month").alias("part"), F.col("old").isNull().cast("int").alias("added"), F.lit(0).alias("changed")))
    return (old.join(new, same_item, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.explode(F.array_compact(F.array(was, now))).alias("x")).groupBy("x.part")
            .agg(F.sum("x.added").alias("added"), F.sum("x.changed").alias("changed")).collect())


def _edited(rows: DataFrame, edits: DataFrame, send: bool) -> DataFrame:
    """Stored rows without the orders that are replaced, and with the new mean scores of others; ``send``: few edits."""
    edits = edits.select(F.struct("order_id", "purchase_month", "replaced", "mean").alias("_edit"))
    same_order = (F.col("order_id") == F.col("_edit.order_id")) & F.col("purchase_month").eqNullSafe(F.col("_edit.purchase_month"))
    score = F.when(F.col("_edit").isNull(), F.col("avg_review_score")).otherwise(F.col("_edit.mean"))
    return (rows.join(F.broadcast(edits) if send else edits, same_order, "left").where("_edit IS NULL OR NOT _edit.replaced")
            .withColumn("avg_review_score", score).select(*rows.columns))


def _few(orders: dict[str, int]) -> list[str]:
    """The parts with the fewest changed orders, as many as stay within ``SENT_ORDERS`` together."""
    found, total = [], 0
    for part in sorted(orders, key=lambda p: (orders[p], p)):
        total += orders[part]
        if total > SENT_ORDERS:
            break
        found.append(part)
    return found


def merge_orders(spark: SparkSession, news: str | Tables, folder: str | None = None) -> DataFrame:
    """Merge ``news`` into the stored wide table; one row per month with the rows added, changed and kept.

    ``news`` holds new orders with all their items and payments, and new reviews of any order; its
    customers, products and translations are complete.  Afterwards the stored table equals
    :func:`order_item_fact` over everything merged so far.  The first merge builds it.

    An order or review that comes again replaces what was stored under its id, so merging the
    same news twice changes nothing, and a merge that was stopped can simply be run again.
    Reviews may come before their order; they wait for it.  Orders without id are left out.
    """
    home = _home(spark, folder)
    t = tables(spark, news)
    t = t.with_frames(order_headers=t.stored("order_headers").where("order_id IS NOT NULL"))
    new_scores = t.order_reviews.select(*SCORE_COLUMNS).where("order_id IS NOT NULL")
    parts = current_parts(spark, home)
    # Without stored parts there is nothing to look up, and the news is read as it is.
    kept = saved if parts else (lambda df: df)
    orders = kept(t.order_headers.select("order_id", F.lit(True).alias("replaced"))
                  .union(new_scores.select("order_id", F.lit(False))).groupBy("order_id").agg(F.max("replaced").alias("replaced")))
    near = parts_with(orders, parts)

    def stored(dataset: str, like: DataFrame) -> DataFrame:
        """The parts that can hold an order of the news."""
        found = [p for p in near if p.dataset == dataset]
        return read_parts(spark, home, found) if found else like.where("false")

    old_scores = kept(stored(SCORES, new_scores.withColumn("purchase_month", F.lit(None).cast("string")))
                      .join(orders, "order_id", "left_semi"))
    again = new_scores.select(F.col("order_id").alias("order"), F.col("review_id").alias("review")).distinct()
    scores = kept(old_scores.select(*SCORE_COLUMNS).join(
        again, (F.col("order_id") == F.col("order")) & F.col("review_id").eqNullSafe(F.col("review")), "left_anti").union(new_scores))

    built = order_item_fact(spark, t.with_frames(order_reviews=scores))
    before = stored(ROWS, built)
    if set(before.columns) != set(built.columns):
        raise ValueError(f"the stored table has other columns: {sorted(set(before.columns) ^ set(built.columns))}")
    known = kept(before.select("order_id", "purchase_month", "avg_review_score").join(orders, "order_id")
                 .groupBy("order_id", "purchase_month", "replaced")
                 .agg(F.max("avg_review_score").alias("score"), F.count(F.lit(1)).alias("rows")))
    means = review_rollup_of(scores).withColumnRenamed("avg_review_score", "mean")
    edits = kept(known.join(means, "order_id", "left").where(F.col("replaced") | ~F.col("score").eqNullSafe(F.col("mean"))))

    # The rows of the news become parts at once; those of a month that has stored rows are merged with them below.
    fresh = {ROWS: write_parts(built, home, ROWS)}
    rows = read_parts(spark, home, fresh[ROWS]) if fresh[ROWS] else before.where("false")
    months = (rows.select("order_id", "purchase_month")
              .union(known.where("NOT replaced").select("order_id", "purchase_month")).distinct())
    fresh[SCORES] = write_parts(scores.join(months, "order_id", "left"), home, SCORES)
    placed = read_parts(spark, home, fresh[SCORES]) if fresh[SCORES] else old_scores.where("false")

    edited = edits.groupBy(part_of("purchase_month").alias("part"), "replaced").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rows").alias("rows")).collect() if parts else []
    added, changed = Counter(), Counter({e.part: e.rows for e in edited if not e.replaced})
    touched = {ROWS: set(changed), SCORES: {p.part for p in fresh[SCORES]}}
    if any(e.replaced for e in edited):
        for c in _changes(before.join(edits.where("replaced"), "order_id", "left_semi"), rows):
            added[c.part] += c.added
            changed[c.part] += c.changed
            touched[ROWS].add(c.part)
    else:
        added.update({p.part: p.rows for p in fresh[ROWS]})
        touched[ROWS].update(added)
    if any(p.dataset == SCORES for p in near):
        columns = old_scores.columns
        both = placed.select(*columns, F.lit(1).alias("n")).union(old_scores.select(*columns, F.lit(-1)))
        moved = both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0").select(part_of("purchase_month")).distinct()
        touched[SCORES] = {r[0] for r in moved.collect()}

    edited_orders = Counter()
    for e in edited:
        edited_orders[e.part] += e.orders

    def edited_parts(old: list[Row], send: bool) -> DataFrame:
        here = edits.where(part_of("purchase_month").isin([p.part for p in old]))
        return _edited(read_parts(spark, home, old), here, send)

    def rewritten(dataset: str) -> list[Row]:
        """New parts in place of the touched ones."""
        new = {p.part: p for p in fresh[dataset] if p.part in touched[dataset]}
        old = {p.part: p for p in parts if p.dataset == dataset and p.part in touched[dataset]}
        written = [new[part] for part in new.keys() - old.keys()]
        light = _few({part: edited_orders[part] for part in old.keys() - new.keys()}) if dataset == ROWS else []
        if light:
            written += write_parts(edited_parts([old.pop(part) for part in light], True), home, dataset, spread=False)
        if old:
            rest = (edited_parts([*old.values()], False) if dataset == ROWS
                    else read_parts(spark, home, [*old.values()]).join(orders, "order_id", "left_anti"))
            more = [new[part] for part in new.keys() & old.keys()]
            written += write_parts(rest.unionByName(read_parts(spark, home, more)) if more else rest, home, dataset)
        return written

    merged = [p for p in parts if p.part not in touched[p.dataset]] + rewritten(ROWS) + rewritten(SCORES)
    if any(touched.values()):
        commit_parts(spark, home, merged)

    had = {p.part: p.rows for p in parts if p.dataset == ROWS}
    report = [(None if part == UNDATED else part, added[part], changed[part], had.get(part, 0) - changed[part])
              for part in sorted(p.part for p in merged if p.dataset == ROWS)]
    return spark.createDataFrame(report, "purchase_month string, rows_added long, rows_changed long, rows_kept long")
