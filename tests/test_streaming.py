"""Streamed reports equal their batch forms while files arrive in steps, including items that
arrive before their orders, and after restarts from the checkpoint."""

import os

import pyarrow.parquet as pq
import pytest

from emporium.plans import basics, delivery, sales
from emporium.streaming import reports as streams
from tests.compare import same_rows


def _arrive(src, landing, table, rows_from, rows_to, part):
    data = pq.read_table(f"{src}/{table}.parquet").slice(rows_from, rows_to - rows_from)
    os.makedirs(f"{landing}/{table}.parquet", exist_ok=True)
    pq.write_table(data, f"{landing}/{table}.parquet/part-{part:03d}.parquet")


def test_streams_track_batch_results(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    landing = f"{scratch}/landing"
    n_orders = pq.ParquetFile(f"{src}/order_headers.parquet").metadata.num_rows
    n_items = pq.ParquetFile(f"{src}/order_items.parquet").metadata.num_rows
    for name in ("customers", "products"):
        _arrive(src, landing, name, 0, 10 ** 9, 0)
    steps = [
        [("order_items", 0, n_items // 2)],                                    # items before their orders
        [("order_headers", 0, n_orders // 3)],
        [("order_headers", n_orders // 3, n_orders), ("order_items", n_items // 2, n_items)],
    ]
    checks = [(streams.monthly_gmv_stream, sales.monthly_gmv), (streams.order_status_mix_stream, basics.order_status_mix),
              (streams.delivery_timeliness_stream, delivery.delivery_timeliness)]
    for k, step in enumerate(steps):
        for table, a, b in step:
            _arrive(src, landing, table, a, b, k + 1)
        if not os.path.exists(f"{landing}/order_headers.parquet"):
            continue
        for stream, batch in checks:
            got = stream(spark, landing, f"{scratch}/{stream.__name__}").collect()
            ok, why = same_rows(got, batch(spark, landing).collect())
            assert ok, f"step {k} {stream.__name__}: {why}"
    # A restart with nothing new changes nothing.
    again = streams.monthly_gmv_stream(spark, landing, f"{scratch}/monthly_gmv_stream").collect()
    ok, why = same_rows(again, sales.monthly_gmv(spark, src).collect())
    assert ok, why


def test_stream_resumes_inside_a_batch(spark, data_root, scratch, monkeypatch):
    """A new order log starts every second batch, and one batch fails after its orders were logged."""
    src = f"{data_root}/sf0.001"
    n_orders = pq.ParquetFile(f"{src}/order_headers.parquet").metadata.num_rows
    _arrive(src, f"{scratch}/in", "order_items", 0, 10 ** 9, 0)
    for k in range(5):
        _arrive(src, f"{scratch}/in", "order_headers", n_orders * k // 5, n_orders * (k + 1) // 5, k)
    monkeypatch.setattr(streams, "BATCHES_PER_LOG", 2)
    write = streams.write_version

    def stopped(df, folder, version):
        if int(version) == 3:
            raise RuntimeError("stopped")
        return write(df, folder, version)

    monkeypatch.setattr(streams, "write_version", stopped)
    with pytest.raises(Exception, match="stopped"):
        streams.monthly_gmv_stream(spark, f"{scratch}/in", f"{scratch}/home", max_files_per_trigger=1)
    monkeypatch.setattr(streams, "write_version", write)
    got = streams.monthly_gmv_stream(spark, f"{scratch}/in", f"{scratch}/home", max_files_per_trigger=1).collect()
    ok, why = same_rows(got, sales.monthly_gmv(spark, src).collect())
    assert ok, why


def test_streams_lie_where_later_sessions_look(spark):
    shared = spark.conf.get("spark.checkpoint.dir")
    assert streams.stream_home(spark, "x", "/in", None).startswith(f"{shared}/streams/x-")
