"""CSV ingest on small hand-written exports (all rows invented for the tests)."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from emporium.sources.csv_ingest import ingest_marketplace_csv, read_marketplace_csv
from emporium.sources.tables import SCHEMAS, TABLE_NAMES, Tables

SAMPLE = {
    "order_headers": {"order_id": "1", "customer_id": "10", "order_status": "delivered",
                      "order_purchase_timestamp": "2017-01-02 03:04:05", "order_approved_at": "",
                      "order_delivered_carrier_date": "2017-01-03 00:00:00.123456",
                      "order_delivered_customer_date": "", "order_estimated_delivery_date": "2017-01-20 00:00:00"},
    "customers": {"customer_id": "10", "customer_unique_id": "100", "customer_zip_code_prefix": "1234",
                  "customer_city": "NA", "customer_state": "SP"},
    "order_items": {"order_id": "1", "order_item_id": "1", "product_id": "5", "seller_id": "7",
                    "shipping_limit_date": "2017-01-04 00:00:00", "price": "10.50", "freight_value": "0.00"},
    "order_payments": {"order_id": "1", "payment_sequential": "1", "payment_type": "voucher",
                       "payment_installments": "1", "payment_value": "10.50"},
    "order_reviews": {"review_id": "9", "order_id": "1", "review_score": "4",
                      "review_comment_title": "null",
                      "review_comment_message": '"Line one\r\nline ""two"", still one field"',
                      "review_creation_date": "2017-01-21 00:00:00", "review_answer_timestamp": "2017-01-22 10:00:00"},
    "products": {"product_id": "5", "product_category_name": "cama", "product_name_length": "",
                 "product_description_length": "", "product_photos_qty": "", "product_weight_g": "0",
                 "product_length_cm": "1", "product_height_cm": "2", "product_width_cm": "3"},
    "sellers": {"seller_id": "7", "seller_zip_code_prefix": "99", "seller_city": "são paulo ", "seller_state": "SP"},
    "geolocation": {"geolocation_zip_code_prefix": "1234", "geolocation_lat": "-23.5", "geolocation_lng": "-46.6",
                    "geolocation_city": "São Paulo", "geolocation_state": "SP"},
    "category_translation": {"product_category_name": "cama", "product_category_name_english": "bed_bath_table"},
}
# The last column written (reversed order) is the first of the schema; give one table an empty
# last field to check that a CR LF record still reads it as null.
SAMPLE["products"] = {"product_category_name": "", **{k: v for k, v in SAMPLE["products"].items()
                                                      if k != "product_category_name"}}


def write_exports(folder, overrides=None):
    files = {}
    for name in TABLE_NAMES:
        row = dict(SAMPLE[name], **(overrides or {}).get(name, {}))
        cols = list(reversed(list(row)))  # columns in another order than the schema
        text = ",".join(cols) + "\r\n" + ",".join(row[c] for c in cols) + "\r\n"
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "wb") as fh:
            if name == "category_translation":
                fh.write(b"\xef\xbb\xbf" + text.encode("latin-1"))
            else:
                fh.write(text.encode("utf-8"))
        files[name] = path
    return files


def test_ingest_writes_typed_tables(spark, scratch):
    files = write_exports(f"{scratch}")
    report = {r[0]: (r[1], r[2]) for r in ingest_marketplace_csv(spark, scratch, f"{scratch}/out", files).collect()}
    assert report == {name: (1, len(SCHEMAS[name])) for name in TABLE_NAMES}
    t = Tables(spark, f"{scratch}/out")
    for name in TABLE_NAMES:
        assert t[name].schema == SCHEMAS[name] or [f.dataType for f in t[name].schema] == [
            f.dataType for f in SCHEMAS[name]]
    review = t.order_reviews.first()
    assert review["review_comment_message"] == 'Line one\r\nline "two", still one field'
    assert review["review_comment_title"] == "null"  # words stay text
    assert t.customers.first()["customer_city"] == "NA"
    header = t.order_headers.first()
    assert header["order_approved_at"] is None and header["order_delivered_carrier_date"].microsecond == 123456
    assert t.sellers.first()["seller_city"] == "são paulo "
    assert t.products.first()["product_category_name"] is None
    assert t.category_translation.columns == ["product_category_name", "product_category_name_english"]


def test_latin1_translation_decodes_accents(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "wb") as fh:
        fh.write(b"\xef\xbb\xbf" + "product_category_name,product_category_name_english\r\nbebês,baby\r\n".encode("latin-1"))
    df = read_marketplace_csv(spark, path, "category_translation")
    assert [tuple(r) for r in df.collect()] == [("bebês", "baby")]


def test_unparseable_timestamp_fails(spark, scratch):
    files = write_exports(scratch, {"order_headers": {"order_purchase_timestamp": "junk"}})
    df = read_marketplace_csv(spark, files["order_headers"], "order_headers")
    with pytest.raises(Exception, match="unparseable"):
        df.select(F.max("order_purchase_timestamp")).collect()


def test_existing_target_is_not_replaced(spark, scratch):
    files = write_exports(scratch)
    ingest_marketplace_csv(spark, scratch, f"{scratch}/out", files)
    with pytest.raises(Exception):
        ingest_marketplace_csv(spark, scratch, f"{scratch}/out", files)


def test_records_with_line_breaks_are_read_by_many_tasks(spark, scratch):
    rng = random.Random(5)
    pieces = ["a", "é", "\n", "\r\n", '"', ",", " ", "\n\n", "long text " * 12, '"\n"', "\r"]
    rows = [(i, i, rng.randrange(1, 6), rng.choice([None, "t"]), "".join(rng.choices(pieces, k=rng.randrange(9))) or None, None, None)
            for i in range(300)]
    for name, half in (("a", rows[:200]), ("b", rows[200:])):
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8-sig") as fh:
            csv.writer(fh).writerows([SCHEMAS["order_reviews"].names, *half])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for cut in ("70b", "1000b", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
            got = read_marketplace_csv(spark, scratch, "order_reviews").collect()
            assert sorted(map(tuple, got)) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
