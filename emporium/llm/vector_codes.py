"""Short codes for vectors by product quantization in whole numbers.

Vectors become whole numbers and are cut into parts.  Each part has a codebook that starts with the
vectors of the smallest ids and is moved to the means of the parts nearest to its entries, for some
rounds.  A vector's code names the nearest entry of each part.

Tasks pack their vectors into chunks.  Within a chunk each part is sorted along a Hilbert curve and
cut into flat blocks of near points, stored with their bounding boxes and sums.  The distances of a
box rule out most entries for all of its points at once; where a single entry is left, the block's
sum stands for its points.  Only codebooks and their sums leave the tasks, whatever the number of
vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.session import saved

#: Vectors that a task packs together, and points in a block.
CHUNK = 16_384
BLOCK = 64
#: Tasks over which a join by label spreads each label.
SPREAD = 32
#: Components times ``scale`` must stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def hilbert_order(points: np.ndarray, bits: int = 4) -> np.ndarray:
    """The order of ``points``, rows of whole numbers, along a Hilbert curve through their bounding box."""
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    at = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # Turn each cell's axes as the curve enters it.
        low_bits = q - 1
        for i in range(len(at)):
            inside = (at[i] & q) != 0
            swapped = np.where(inside, 0, (at[0] ^ at[i]) & low_bits)
            at[0] ^= np.where(inside, low_bits, swapped)
            at[i] ^= swapped
        q >>= 1
    for i in range(1, len(at)):  # Gray code.
        at[i] ^= at[i - 1]
    flip = np.zeros_like(at[0])
    q = top
    while q > 1:
        flip ^= np.where((at[-1] & q) != 0, q - 1, 0)
        q >>= 1
    at ^= flip
    # The index has one bit of every axis for each level, the highest level first.
    keys = [np.packbits((at >> level & 1).astype(np.uint8), axis=0) for level in range(bits - 1, -1, -1)]
    return np.lexsort(np.concatenate(keys)[::-1])


class Blocks:
    """One part of the vectors of a chunk, in Hilbert order."""

    def __init__(self, points: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.order, self.low, self.high, self.sums = points, order, low, high, sums

    @classmethod
    def of(cls, part: np.ndarray) -> Blocks:
        order = hilbert_order(part)
        points = part[order]
        starts = np.arange(0, len(points), BLOCK)
        return cls(points, order, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
                   np.add.reduceat(points, starts))

    def pack(self) -> bytes:
        return b"".join(x.astype("<i4").tobytes() for x in (self.points, self.order, self.low, self.high)) + \
            self.sums.astype("<i8").tobytes()

    @classmethod
    def unpack(cls, data: bytes, count: int, width: int) -> Blocks:
        blocks = -(-count // BLOCK)
        ends = np.cumsum([count * width, count, blocks * width, blocks * width])
        whole = np.frombuffer(data, "<i4", ends[-1])
        points, order, low, high = np.split(whole.astype(np.int64), ends[:-1])
        sums = np.frombuffer(data, "<i8", offset=4 * int(ends[-1]))
        return cls(*(x.reshape(-1, width) if x is not order else x for x in (points, order, low, high, sums)))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block and entry whether the entry can be nearest to a point of the block."""
        least = np.zeros((len(self.low), len(entries)), np.int64)
        most = np.zeros_like(least)
        for low, high, entry in zip(self.low.T, self.high.T, entries.T):
            below, above = low[:, None] - entry, entry - high[:, None]
            least += np.maximum(np.maximum(below, above), 0) ** 2
            most += np.maximum(np.abs(below), np.abs(above)) ** 2
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray, block: int, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each point of a block, the first of equal ones, and the squared distance."""
        points = self.points[block * BLOCK:(block + 1) * BLOCK]
        near = entries[listed]
        largest = max(np.abs(points).max(), np.abs(near).max())
        # Floating point numbers are exact for whole numbers below 2**53 and multiply faster.
        kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
        p, e = points.astype(kind), near.astype(kind)
        distance = (e * e).sum(axis=1) - 2 * (p @ e.T) + (p * p).sum(axis=1)[:, None]
        best = distance.argmin(axis=1)
        return listed[best], distance[np.arange(len(best)), best].astype(np.int64)


def moved_sums(blocks: Blocks, entries: np.ndarray, totals: np.ndarray, counts: np.ndarray) -> None:
    """Add the points nearest to each entry to ``totals`` and their number to ``counts``."""
    for block, fits in enumerate(blocks.shortlists(entries)):
        listed = np.flatnonzero(fits)
        if len(listed) == 1:
            totals[listed[0]] += blocks.sums[block]
            counts[listed[0]] += len(blocks.points[block * BLOCK:(block + 1) * BLOCK])
        else:
            found, _ = blocks.nearest(entries, block, listed)
            np.add.at(totals, found, blocks.points[block * BLOCK:(block + 1) * BLOCK])
            np.add.at(counts, found, 1)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is not null and has only finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def _packed(vectors: DataFrame, parts: int, width: int, scale: int) -> DataFrame:
    """Chunks ``(rows, blocks)`` of ``vectors``, rows ``(row, vector)``."""
    schema = T.StructType().add("rows", T.ArrayType(vectors.schema["row"].dataType)).add("blocks", T.ArrayType(T.BinaryType()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def chunk() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            flat = pc.list_flatten(table["vector"]).to_numpy().astype(np.float64)
            whole = np.floor(flat * scale)
            if np.abs(whole).max() >= LARGEST:
                raise ValueError(f"vector components must be smaller than {LARGEST // scale}")
            points = whole.astype(np.int64).reshape(-1, parts * width)
            blocks = [Blocks.of(part).pack() for part in np.split(points, parts, axis=1)]
            rows = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table["row"].combine_chunks())
            return pa.RecordBatch.from_arrays([rows, pa.array([blocks], pa.list_(pa.binary()))], names=["rows", "blocks"])

        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= CHUNK:
                yield chunk()
                held, count = [], 0
        if count:
            yield chunk()

    return vectors.mapInArrow(pack, schema)


def _chunk_parts(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, list[Blocks]]]:
    for i in range(len(batch)):
        count = len(batch["rows"][i])
        yield i, [Blocks.unpack(x.as_py(), count, width) for x in batch["blocks"][i]]


def _improved(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its points, rounded down."""
    parts, size, width = codebooks.shape
    names = [f"x{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            for _, blocks in _chunk_parts(batch, width):
                for part in range(parts):
                    moved_sums(blocks[part], codebooks[part], totals[part], counts[part])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, counts[part, entry], *totals[part, entry].T)],
                                         names=["part", "entry", "n", *names])

    sums = chunks.select(F.transform("rows", lambda _: F.lit(0)).alias("rows"), "blocks").mapInArrow(
        add_up, "part long, entry long, n long, " + ", ".join(f"{x} long" for x in names))
    better = codebooks.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("n"), *map(F.sum, names)).collect():
        better[row[0], row[1]] = np.array(row[3:], np.int64) // row[2]
    return better


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
             entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The codes of ``vectors`` and the codebooks, an array ``[part, entry, component]``.

    The codes are a table of all columns of ``vectors`` but the vector, with ``codes``, the entry of
    each part, and ``error``, the squared distance to them in whole units of ``1 / scale``; columns
    of these names are replaced.  Rows
    whose vector is null or holds null or infinite components, or NaN, drop out.  All others must
    have one length, a multiple of ``parts``, else a ValueError is raised; so must vectors with
    components beyond ``LARGEST / scale``.  Repeated rows and ids are coded like any others.  With
    fewer rows than ``entries`` the codebooks are that much smaller; without any they are empty.
    """
    good = usable(vectors, vector_col)
    first = good.orderBy(id_col, vector_col).select(vector_col).limit(entries).collect()
    others = [F.col(c) for c in vectors.columns if c not in (vector_col, "codes", "error")]
    lengths = [r[0] for r in good.select(F.size(vector_col)).distinct().limit(2).collect()]
    if not first or lengths == [0]:
        none = good.select(*others, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return none, np.empty((parts, 0, 0), np.int64)
    if len(lengths) > 1 or lengths[0] % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    width = lengths[0] // parts
    start = np.floor(np.array([r[0] for r in first], np.float64) * scale).astype(np.int64)
    codebooks = np.stack(np.split(start, parts, axis=1))
    chunks = saved(_packed(good.select(F.struct(*others).alias("row"), F.col(vector_col).alias("vector")), parts, width, scale))
    for _ in range(rounds):
        codebooks = _improved(chunks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, blocks in _chunk_parts(batch, width):
                rows = batch["rows"][i].values
                codes, error = np.empty((len(rows), parts), np.int32), np.zeros(len(rows), np.int64)
                for part, part_blocks in enumerate(blocks):
                    for block, fits in enumerate(part_blocks.shortlists(codebooks[part])):
                        at = part_blocks.order[block * BLOCK:(block + 1) * BLOCK]
                        codes[at, part], distance = part_blocks.nearest(codebooks[part], block, np.flatnonzero(fits))
                        error[at] += distance
                listed = pa.FixedSizeListArray.from_arrays(codes.ravel(), parts).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([rows, listed, pa.array(error)], names=["row", "codes", "error"])

    schema = T.StructType().add("row", chunks.schema["rows"].dataType.elementType).add(
        "codes", T.ArrayType(T.IntegerType())).add("error", "long")
    coded = chunks.mapInArrow(encode, schema)
    return coded.select("row.*", "codes", "error"), codebooks


def code_report(vectors: DataFrame) -> DataFrame:
    """Per vector: its code in hexadecimal, its error, the error of all vectors of its label and a digest of the codebooks."""
    coded, codebooks = compress(vectors.select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = saved(coded.select("vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
                               "error", "label", F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD)).alias("deal")))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("to"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of")) & (F.col("deal") == F.col("to"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
