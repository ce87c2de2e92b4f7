"""Stored tables hold what was built, and the newest version is the one read."""

from emporium.plans import enrich, outliers
from emporium.sources.store import read_latest
from tests.compare import same_rows
from tests.fixtures import golden_tables


def test_wide_table_and_cleaned_orders_are_stored(spark, scratch):
    t = golden_tables(spark)
    for name, store, build in (
            ("order_item_fact", enrich.store_order_item_fact, enrich.order_item_fact),
            ("orders_without_outliers", outliers.store_orders_without_outliers, outliers.orders_without_outliers)):
        want = build(spark, t)
        spark.range(3).write.parquet(f"{scratch}/{name}/data/version=half")  # a write that was stopped
        for got in (store(spark, t, scratch), read_latest(spark, f"{scratch}/{name}")):
            assert got.columns == want.columns
            ok, why = same_rows(got.collect(), want.collect())
            assert ok, why
