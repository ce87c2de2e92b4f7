"""Merging new orders and reviews: what changes, what is left alone, repeats and stopped runs."""

import pytest

from emporium.plans import order_merge
from emporium.plans.enrich import order_item_fact
from emporium.plans.order_merge import merge_orders, read_merged_orders
from emporium.sources.parts import current_parts
from emporium.sources.tables import SCHEMAS
from tests.compare import same_rows
from tests.fixtures import golden_tables


def _news(spark, t, orders, reviews):
    """The given orders with their items and payments, and the given reviews."""
    own = {name: t[name].where(t[name].order_id.isin(orders)) for name in ("order_headers", "order_items", "order_payments")}
    return t.with_frames(**own, order_reviews=t.order_reviews.where(t.order_reviews.review_id.isin(reviews)))


def _files(spark, folder):
    return {(p.dataset, p.part): p.version for p in current_parts(spark, folder)}


def _report(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def _equals_rebuilt(spark, t, folder):
    want, got = order_item_fact(spark, t), read_merged_orders(spark, folder)
    assert got.columns == want.columns
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_merged_table_equals_a_rebuilt_one(spark, scratch):
    t = golden_tables(spark)
    # Review 103 comes before its order 2; review 102 changes the mean of order 1.
    first = _report(merge_orders(spark, _news(spark, t, [1, 4, 5, 6], [101, 103, 104, 105, 106]), scratch))
    assert first == {"2016-12": (1, 0, 0), "2017-01": (5, 0, 0)}
    before = _files(spark, scratch)
    news = _news(spark, t, [2, 3, 7, 8], [102])
    assert _report(merge_orders(spark, news, scratch)) == {
        "2016-12": (0, 0, 1), "2017-01": (0, 2, 3), "2017-02": (3, 0, 0), "2017-04": (1, 0, 0)}
    _equals_rebuilt(spark, t, scratch)
    after = _files(spark, scratch)
    assert after["rows", "2016-12"] == before["rows", "2016-12"] and after["rows", "2017-01"] != before["rows", "2017-01"]

    assert all(added == changed == 0 for added, changed, _ in _report(merge_orders(spark, news, scratch)).values())
    assert _files(spark, scratch) == after


def test_review_that_keeps_the_mean_counts_later(spark, scratch):
    t = golden_tables(spark)

    def review(number, score):
        return spark.createDataFrame([(number, 2, score, None, None, None, None)], SCHEMAS["order_reviews"])

    merge_orders(spark, t, scratch)
    stored = _files(spark, scratch)
    none = _news(spark, t, [], [])
    same = merge_orders(spark, none.with_frames(order_reviews=review(201, 4)), scratch)
    assert all(changed == 0 for _, changed, _ in _report(same).values())
    assert {k: v for k, v in _files(spark, scratch).items() if k[0] == "rows"} == {k: v for k, v in stored.items() if k[0] == "rows"}
    merge_orders(spark, none.with_frames(order_reviews=review(202, 1)), scratch)
    assert read_merged_orders(spark, scratch).where("order_id = 2").first().avg_review_score == 3.0  # 4, 4 and 1


def test_late_reviews_rewrite_a_month_where_it_lies(spark, scratch, monkeypatch, capsys):
    t = golden_tables(spark)
    merge_orders(spark, _news(spark, t, [*range(1, 9)], [101, 103, 104, 105, 106]), scratch)
    plans, write = [], order_merge.write_parts

    def watched(rows, *args, **options):
        if any("/rows/version=" in f for f in rows.inputFiles()) and "price" in rows.columns:
            capsys.readouterr()
            rows.explain()
            plans.append(capsys.readouterr().out)
        return write(rows, *args, **options)

    monkeypatch.setattr(order_merge, "write_parts", watched)
    report = _report(merge_orders(spark, _news(spark, t, [], [102]), scratch))
    assert report["2017-01"][1] == 2
    # The wide rows are neither dealt out by order nor by month.
    assert len(plans) == 1 and "hashpartitioning" not in plans[0] and "REBALANCE" not in plans[0].upper()
    _equals_rebuilt(spark, t, scratch)


def test_months_with_many_changed_orders_are_merged_alike(spark, scratch, monkeypatch):
    monkeypatch.setattr(order_merge, "SENT_ORDERS", 0)
    t = golden_tables(spark)
    merge_orders(spark, _news(spark, t, [1, 4, 5, 6], [101, 103, 104, 105, 106]), scratch)
    merge_orders(spark, _news(spark, t, [2, 3, 7, 8], [102]), scratch)
    _equals_rebuilt(spark, t, scratch)
    merge_orders(spark, _news(spark, t, [], [102]).with_frames(order_reviews=t.order_reviews.where("review_id = 102").selectExpr(
        *(c if c != "review_score" else "1 AS review_score" for c in t.order_reviews.columns))), scratch)
    reviews = t.order_reviews.selectExpr(
        *(c if c != "review_score" else "IF(review_id = 102, 1, review_score) AS review_score" for c in t.order_reviews.columns))
    _equals_rebuilt(spark, t.with_frames(order_reviews=reviews), scratch)


def test_order_that_comes_again_replaces_the_stored_one(spark, scratch):
    t = golden_tables(spark)
    merge_orders(spark, t, scratch)
    # Order 1 loses an item and moves to another month.
    moved = _news(spark, t, [1], []).with_frames(
        order_items=t.order_items.where("order_id = 1 AND order_item_id = 1"),
        order_headers=t.order_headers.where("order_id = 1").selectExpr(
            *(c if c != "order_purchase_timestamp" else "timestamp_ntz'2017-03-01 00:00:00' AS order_purchase_timestamp"
              for c in t.order_headers.columns)))
    report = _report(merge_orders(spark, moved, scratch))
    assert report["2017-01"] == (0, 2, 3) and report["2017-03"] == (0, 0, 0)
    got = read_merged_orders(spark, scratch).where("order_id = 1").collect()
    assert [(r.order_item_id, r.purchase_month, r.avg_review_score) for r in got] == [(1, "2017-03", 4.0)]


def test_stopped_merge_shows_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    t = golden_tables(spark)
    merge_orders(spark, _news(spark, t, [1, 4, 5, 6], [101]), scratch)
    stored = read_merged_orders(spark, scratch).collect()
    news = _news(spark, t, [2, 3, 7, 8], [102, 103, 104, 105, 106])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(order_merge, "commit_parts", stop)
        with pytest.raises(RuntimeError):
            merge_orders(spark, news, scratch)
    assert same_rows(read_merged_orders(spark, scratch).collect(), stored)[0]
    merge_orders(spark, news, scratch)
    _equals_rebuilt(spark, t, scratch)


def test_empty_news_and_orders_without_id(spark, scratch):
    t = golden_tables(spark)
    assert merge_orders(spark, _news(spark, t, [], []), scratch).count() == 0
    assert read_merged_orders(spark, scratch) is None
    nameless = t.order_headers.limit(1).selectExpr("CAST(NULL AS long) AS order_id", *t.order_headers.columns[1:])
    merge_orders(spark, t.with_frames(order_headers=t.order_headers.union(nameless)), scratch)
    _equals_rebuilt(spark, t, scratch)
