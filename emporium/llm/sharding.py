"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

Each group starts as a partial partition: its size in one shard and nothing in the others.  The two
partial partitions with the largest spread between their fullest and emptiest shard are combined,
one in descending and one in ascending order, until one is left.  Tasks do this over blocks of
groups; the partial partitions that the blocks end with are combined in the same way, so no task
and no driver sees all groups.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.text import boxed, unboxed
from emporium.session import saved

#: Partial partitions that one task combines.
BLOCK_NODES = 8_000
#: Rows of a shard that one task numbers, on average.
SLOT_ROWS = 500_000


def difference(vectors: np.ndarray) -> np.ndarray:
    """Combine partial partitions, the rows of ``vectors`` in descending order.

    Returns for each row the shard of the result that each of its entries went to; shards are
    numbered from the fullest on.
    """
    count, shards = vectors.shape
    nodes = list(vectors)
    heap = [(int(v[-1] - v[0]), i) for i, v in enumerate(nodes)]
    heapq.heapify(heap)
    steps = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = nodes[a] + nodes[b][::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        heapq.heappush(heap, (int(total[-1] - total[0]), len(nodes)))
        steps.append((a, b, order))
        nodes.append(total)
        nodes[a] = nodes[b] = None
    went = np.empty((len(nodes), shards), np.int32)
    went[-1] = np.arange(shards)
    for at in range(len(nodes) - 1, count - 1, -1):
        a, b, order = steps[at - count]
        went[a][order] = went[at]
        went[b] = went[a][::-1]
    return went[:count]


def _placed(groups: DataFrame, shards: int, block_nodes: int) -> DataFrame:
    """Rows ``(node, shard)`` for ``groups``, rows ``(node, size)``."""

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["node", "entry"])
        node, _ = pd.factorize(block["node"])
        vectors = np.zeros((node.max() + 1, shards), np.int64)
        vectors[node, block["entry"]] = block["size"]
        return block.assign(went=difference(vectors)[node, block["entry"]])

    levels, count = [], groups.count()
    parts = groups.select("node", F.lit(0).alias("entry"), "size")
    while True:
        blocks = max(1, math.ceil(count / block_nodes))
        dealt = parts.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
        levels.append(saved(dealt.groupBy("block").applyInPandas(
            place, "node long, entry int, size long, block long, went int")))
        if blocks == 1:
            break
        parts = levels[-1].groupBy(F.col("block").alias("node"), F.col("went").alias("entry")).agg(
            F.sum("size").alias("size"))
        count = blocks
    found = levels.pop().select("node", "entry", F.col("went").alias("shard"))
    while levels:
        above = found.toDF("block", "went", "shard")
        found = levels.pop().join(above, ["block", "went"]).select("node", "entry", "shard")
    return found.select("node", "shard")


def assign_shards(docs: DataFrame, size: Column, same: list[Column], id_col: str = "doc_id", shards: int = 40,
                  block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, a gapless number from 0 within the shard.

    Shards get nearly equal sums of ``size``, a positive integer.  Rows alike in the ``same``
    expressions form a group and go to one shard; only a group larger than an even share of all
    data is split, at random by id, into parts of about half a share.  Nulls in ``same`` are equal.
    Repeated rows count as often as they stand.  Columns named shard or slot are replaced.
    """
    keys = [f"same_{i}" for i in range(len(same))]
    rows = boxed(docs, id=F.col(id_col), size=size, **dict(zip(keys, same)))
    groups = saved(rows.groupBy(*keys).agg(F.sum("size").alias("size")))
    share = (groups.agg(F.sum("size")).first()[0] or 0) / shards
    # At most as many groups as there are shards are larger than a share.
    large = F.broadcast(groups.where(F.col("size") > share).select(
        *(F.col(k).alias(f"large_{k}") for k in keys), F.ceil(F.col("size") * 2 / share).alias("parts")))
    alike = F.lit(True)
    for k in keys:
        alike = alike & F.col(k).eqNullSafe(F.col(f"large_{k}"))
    rows = rows.join(large, alike, "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0))).drop(*large.columns)
    keys.append("piece")
    units = saved(rows.groupBy(*keys).agg(F.sum("size").alias("size"))
                  .withColumn("node", F.monotonically_increasing_id()))
    placed = saved(units.join(_placed(units, shards, block_nodes), "node").select(
        *(F.col(k).alias(f"unit_{k}") for k in keys), "shard"))
    alike = F.lit(True)
    for k in keys:
        alike = alike & F.col(k).eqNullSafe(F.col(f"unit_{k}"))
    found = rows.join(placed, alike).drop(*placed.columns[:-1])
    rest = [c for c in docs.columns if c not in ("shard", "slot")]
    return unboxed(_numbered(found, shards), rest, shard=F.col("shard"), slot=F.col("slot"))


def _numbered(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0, a range of hashed ids at a time."""
    ranges = max(1, math.ceil(rows.count() / shards / SLOT_ROWS))
    rows = rows.withColumn("range", F.pmod(F.xxhash64("id"), F.lit(ranges)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "range").count().select(
        "shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id"))
    return (rows.withColumn("place", place).join(starts, ["shard", "range"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("range", "start", "place"))


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a text; null is like an empty text."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus 16 for the record's frame."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shard_report(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Per document: size, checksum of the text, shard and slot, with shards of near equal bytes."""
    text = F.col("text")
    first, second = text_key(text)
    rows = docs.select("doc_id", text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                       first.alias("text_a"), second.alias("text_b"))
    found = assign_shards(rows, F.col("size"), [F.col("text_a"), F.col("text_b")], shards=shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
