"""The nine marketplace tables, their fixed schemas and a lazy bundle that reads them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_MONEY = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()
_INT = T.IntegerType()
_STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", _ID), ("customer_id", _ID), ("order_status", _STR),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "customers": _schema(
        ("customer_id", _ID), ("customer_unique_id", _ID), ("customer_zip_code_prefix", _INT),
        ("customer_city", _STR), ("customer_state", _STR)),
    "order_items": _schema(
        ("order_id", _ID), ("order_item_id", _INT), ("product_id", _ID), ("seller_id", _ID),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY)),
    "order_payments": _schema(
        ("order_id", _ID), ("payment_sequential", _INT), ("payment_type", _STR),
        ("payment_installments", _INT), ("payment_value", _MONEY)),
    "order_reviews": _schema(
        ("review_id", _ID), ("order_id", _ID), ("review_score", _INT),
        ("review_comment_title", _STR), ("review_comment_message", _STR),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "products": _schema(
        ("product_id", _ID), ("product_category_name", _STR), ("product_name_length", _INT),
        ("product_description_length", _INT), ("product_photos_qty", _INT),
        ("product_weight_g", _INT), ("product_length_cm", _INT), ("product_height_cm", _INT),
        ("product_width_cm", _INT)),
    "sellers": _schema(
        ("seller_id", _ID), ("seller_zip_code_prefix", _INT), ("seller_city", _STR),
        ("seller_state", _STR)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _INT), ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()), ("geolocation_city", _STR),
        ("geolocation_state", _STR)),
    "category_translation": _schema(
        ("product_category_name", _STR), ("product_category_name_english", _STR)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class Tables:
    """A bundle of the marketplace tables as lazy DataFrames.

    Tables come either from a folder (``<root>/<name>.parquet``, read with the fixed schema, so
    a column of the wrong type fails the scan instead of changing results) or from DataFrames
    handed in directly.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self._read: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not given")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in SCHEMAS:
            raise KeyError(name)
        # One scan definition per table and bundle: DataFrames are immutable, and reusing one
        # saves listing the files again for every reference.
        if name not in self._read:
            self._read[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._read[name]

    def stored(self, name: str) -> DataFrame:
        """The table with every column it is stored with; those without a fixed type come last."""
        if name in self._frames:
            return self._frames[name]
        known = SCHEMAS[name]
        others = [f for f in self.spark.read.parquet(self.path(name)).schema if f.name not in known.names]
        return self.spark.read.schema(T.StructType([*known, *others])).parquet(self.path(name)) if others else self[name]

    def with_frames(self, **frames: DataFrame) -> Tables:
        """The same bundle with some tables replaced."""
        return Tables(self.spark, self.root, {**self._frames, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Normalise a folder path or a bundle into a :class:`Tables` bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
