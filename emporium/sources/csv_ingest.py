"""Ingest of the marketplace CSV exports into Parquet tables.

Each export has a header; columns are matched by header name, never by position, and cast to
the table's fixed schema.  A non-empty value that does not parse as its column's type fails the
job.  Only empty fields are null (text such as ``NA`` stays text).  Quoted fields may hold line
breaks and doubled quotes.  A file with such line breaks is still read by many tasks: whether a
line starts a record follows from the number of quotes before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.tables import SCHEMAS, TABLE_NAMES

# Byte-order mark as read in UTF-8 and as its three bytes read in Latin-1.
_BOMS = ("﻿", "ï»¿")

# Per-table reader settings of the exports: the translation table comes in Latin-1, and review
# text may hold line breaks inside quotes.
DEFAULT_ENCODINGS = {"category_translation": "ISO-8859-1"}
MULTI_LINE_TABLES = frozenset({"order_reviews"})


def _clean_name(name: str) -> str:
    for bom in _BOMS:
        if name.startswith(bom):
            name = name[len(bom):]
    return name


def _typed(raw: Column, name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    parsed = raw.try_cast(dtype)
    bad = raw.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"unparseable value in column {name}: "), raw)
    return F.when(bad, F.raise_error(message)).otherwise(parsed).alias(name)


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of UTF-8 CSV files as ``record``, without headers, where quoted fields may hold line breaks.

    Spark cuts a file into blocks anywhere.  A line starts a record if the quotes before it are even
    in number; those of earlier blocks are added up from one row for each block.  Lines that a block
    starts with, but that belong to a record of an earlier one, join it there.
    """
    block = ["file", "start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), (F.length(F.regexp_replace("value", '[^"]', "")) % 2).alias("quotes"))
    in_block = Window.partitionBy(*block).orderBy("at")
    lines = lines.select("value", *block, F.row_number().over(in_block).alias("line"),
                         ((F.sum("quotes").over(in_block) - F.col("quotes")) % 2).alias("open"), "quotes")

    def last(opened: int) -> Column:
        return F.max(F.when(F.col("open") == opened, F.struct("start", "line")))

    # One row for each block: whether it starts inside quotes, and the last record that starts before it.
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.sum("quotes").alias("quotes"), last(0).alias("even"), last(1).alias("odd"))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    blocks = blocks.select(*block, "inside", F.last(F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd")), True)
                           .over(before).alias("earlier"))
    starts = F.when(F.col("open") == F.col("inside"), F.struct("start", "line"))
    owned = lines.join(blocks, block).withColumn("owner", F.coalesce(F.last(starts, True).over(
        Window.partitionBy(*block).orderBy("line")), "earlier"))
    parts = F.sort_array(F.collect_list(F.struct("start", "line", "value")))
    records = owned.groupBy("file", "owner").agg(F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("record"))
    return records.where("owner.start > 0 OR owner.line > 1").select(
        F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


def read_marketplace_csv(spark: SparkSession, path: str, table: str, encoding: str | None = None,
                         multi_line: bool | None = None) -> DataFrame:
    """Read one export as the table's fixed schema."""
    schema = SCHEMAS[table]
    encoding = encoding or DEFAULT_ENCODINGS.get(table, "UTF-8")
    multi_line = table in MULTI_LINE_TABLES if multi_line is None else multi_line
    options = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}
    # Records with line breaks can only be told apart by many tasks in UTF-8.
    by_record = multi_line and encoding.upper() == "UTF-8"
    raw = spark.read.options(**options, header=True, inferSchema=False, encoding=encoding,
                             multiLine=multi_line and not by_record).csv(path)
    if by_record:
        fields = ", ".join(f"c{i} STRING" for i in range(len(raw.columns)))
        parsed = F.from_csv("record", fields, {**options, "multiLine": "true"})
        raw = quoted_records(spark, path).select(parsed.alias("r")).select("r.*").toDF(*raw.columns)
    raw = raw.toDF(*[_clean_name(c) for c in raw.columns])
    # Records end at a line feed, so a carriage return inside a quoted field stays intact; one
    # ending a CR LF record is removed from the record's last field (and its header name).
    last = raw.columns[-1]
    raw = raw.withColumnRenamed(last, last.rstrip("\r"))
    last = raw.columns[-1]
    stripped = F.regexp_replace(F.col(f"`{last}`"), "\r$", "")
    raw = raw.withColumn(last, F.when(stripped != "", stripped))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table}: header lacks columns {missing}")
    return raw.select(*[_typed(F.col(f"`{f.name}`"), f.name, f.dataType) for f in schema.fields])


def ingest_marketplace_csv(spark: SparkSession, csv_dir: str, out_dir: str,
                           files: dict[str, str] | None = None) -> DataFrame:
    """Load the nine exports and write each as ``<out_dir>/<table>.parquet``.

    ``files`` maps a table to its export path; by default ``<csv_dir>/<table>.csv``.  Target
    folders must not exist yet, so an earlier load is never replaced by accident.  Returns one
    row per table: rows read and columns written.
    """
    files = files or {name: f"{csv_dir.rstrip('/')}/{name}.csv" for name in TABLE_NAMES}
    parts = []
    for name in TABLE_NAMES:
        target = f"{out_dir.rstrip('/')}/{name}.parquet"
        table = read_marketplace_csv(spark, files[name], name)
        table.write.mode("errorifexists").parquet(target)
        written = spark.read.parquet(target)
        parts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(written.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
