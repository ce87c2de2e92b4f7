"""Near-duplicate detection by SimHash fingerprints and an index over their bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most ``d`` bytes, so they
are guaranteed to share ``8 - d`` bytes at equal positions.  The index lists each distinct
fingerprint under every choice of ``8 - d`` positions with the bytes found there: a pair that
reaches the guaranteed count meets in some list, and no list can hold more than the ``256 ** d``
values the other bytes take.  Within a list the shared bytes of each pair are tallied, pairs below
the count are dropped and the others verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.components import connected_components
from emporium.llm.text import boxed, unboxed
from emporium.session import saved

HASH_SEED = 42
_LOWER = bytes(range(256)).lower()
_CHUNK = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text (UTF-8) over its word shingles; bit i is the majority of their bits i."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """Rows ``(id, fingerprint)``; a text without words, or null, has fingerprint 0."""
    docs = docs.select(id_col, text_col)
    schema = docs.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=[id_col, "fingerprint"])

    return docs.mapInArrow(compute, schema)


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links between near fingerprints of one list, just enough to connect all that are connected."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            differing = left ^ at
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            for other in left[near]:
                yield int(at), int(other)
            reached.extend(left[near])
            left = left[~near]


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints at most ``max_bits`` bits apart."""
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # A row becomes one entry for each mask, so the small input is dealt to all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = prints.distinct().repartition(tasks).select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("positions", "shared_bytes"))
    lists = (entries.groupBy("positions", "shared_bytes").agg(F.collect_list("fingerprint").alias("prints"))
             .where(F.size("prints") > 1).select("prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [p for x in batch.column(0) for p in spanning_links(x.values.to_numpy().view(np.uint64), max_bits)]
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return lists.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per input row: id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits (at most 3);
    ``component_id`` is the smallest id reachable over links, the document's own included.  Null
    and empty texts share fingerprint 0 and are linked like any others.  A null id never names a
    component unless the component has no other.  Other columns are ignored.

    Copies meet as one distinct fingerprint before anything is compared, so a large group of
    copies costs one index entry.
    """
    prints = saved(with_fingerprint(docs, id_col, text_col, shingle_words))
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    rooted = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            **options) -> DataFrame:
    """One document of each component: that of the smallest id, then text hash; null ids come last.

    Documents without id, or of different texts under one id, are judged by their texts like all others.
    """
    text = F.col(text_col)
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    keyed = boxed(docs, row_key=key, text=text)
    found = near_duplicates(keyed, "row_key", "text", **options)
    kept = found.where("row_key = component_id").select("row_key").distinct()
    return unboxed(keyed.drop("text").join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]), docs.columns)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: the fingerprint in hexadecimal and the id of its component."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
