"""Removal of word passages that already occur in an earlier document.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  A window is removed from a
document if the same window also starts in a document with a smaller id, and removed windows that
touch or overlap merge into maximal intervals.

Documents are dealt into groups of like size by ranges of their ids.  A group sends each of its distinct hashes
once, whatever the number of its documents that hold it, to the bucket that the hash falls into;
the bucket answers with one bit a hash: whether a group of smaller ids has it.  Within the group
the order of documents is known.  No group sends to more than 256 buckets.  With more groups than
that, a bucket takes the hashes of 256 groups, merges them and asks the buckets of a next level, so
what is sent grows in proportion to the groups.  Hashes have 64 bits, so among n distinct windows about
n * n / 2**65 pairs are taken for equal by chance.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that one sender has at most, as a power of two.
FAN_BITS = 8
#: UTF-8 bytes of text in a group of documents, at most about; sets the memory that a task takes.
GROUP_BYTES = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C13)
_LAST = np.iinfo(np.int64).max


class _WordHashes(dict):
    """Word to 64-bit hash, kept for up to ``MOST`` words."""

    MOST = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def window_hashes(words: list[bytes], window: int, known: _WordHashes) -> np.ndarray:
    """The Rabin-Karp hash modulo 2**64 of each window, in order."""
    count = len(words) - window + 1
    if count < 1:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    out = values[:count].copy()
    for i in range(1, window):
        out *= BASE
        out += values[i:i + count]
    return out


class _Group:
    """The windows of a group of documents, in the order of the documents' ids."""

    def __init__(self, table: pa.Table, window: int):
        ids = table.column("id").to_numpy()
        self.rows = np.argsort(ids, kind="stable")
        self.ids = ids[self.rows]
        self.texts = table.column("text").cast(pa.binary()).combine_chunks()
        known = _WordHashes()
        found = [window_hashes(self.words(i), window, known) for i in range(len(ids))]
        self.ends = np.cumsum([0, *map(len, found)])
        self.hashes, self.first, self.place = np.unique(
            np.concatenate([*found, np.empty(0, np.uint64)]), return_index=True, return_inverse=True)

    def words(self, i: int) -> list[bytes]:
        return (self.texts[int(self.rows[i])].as_py() or b"").split()

    def known_earlier(self, elsewhere: np.ndarray) -> np.ndarray:
        """For each window whether a document with a smaller id has it; ``elsewhere``: other groups."""
        owner = np.repeat(self.ids, np.diff(self.ends))
        return elsewhere[self.place] | (owner[self.first][self.place] < owner)


def _planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte, so that the leading zeros compress."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _hashes(planes: bytes) -> np.ndarray:
    steps = np.frombuffer(planes, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def _sent(hashes: np.ndarray, ranks: np.ndarray, slot: int, level: int, bits: int, sender: int) -> pa.Table:
    """Sorted ``hashes``, cut by their next ``bits``, for the buckets below ``slot``; ``ranks`` has one for all or one each."""
    digits, starts = np.unique(hashes << np.uint64(level * bits) >> np.uint64(64 - bits), return_index=True)
    cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(hashes)])]
    return pa.table({
        "slot": pa.array([slot << bits | int(d) for d in digits], pa.int64()),
        "block": pa.array([sender >> bits] * len(cuts), pa.int64()), "sender": pa.array([sender] * len(cuts), pa.int64()),
        "ranks": pa.array([(ranks if len(ranks) == 1 else ranks[c]).astype(np.int32).tobytes() for c in cuts], pa.binary()),
        "hashes": pa.array([_planes(hashes[c]) for c in cuts], pa.binary())})


class _Bucket:
    """The hashes that some senders sent to one bucket, with the smallest rank that has each."""

    def __init__(self, messages: pa.Table):
        self.messages = messages
        lists = [_hashes(x.as_py()) for x in messages["hashes"]]
        ranks = [np.broadcast_to(np.frombuffer(x.as_py(), np.int32), len(y)) for x, y in zip(messages["ranks"], lists)]
        self.ends = np.cumsum([len(x) for x in lists])
        self.ranks = np.concatenate(ranks)
        self.hashes, self.place = np.unique(np.concatenate(lists), return_inverse=True)
        self.least = np.full(len(self.hashes), np.iinfo(np.int32).max, np.int32)
        np.minimum.at(self.least, self.place, self.ranks)

    def answers(self, elsewhere: np.ndarray | None = None) -> pa.Table:
        """For each sender and hash whether a smaller rank has it, here or ``elsewhere``."""
        earlier = self.least[self.place] < self.ranks
        if elsewhere is not None:
            earlier |= elsewhere[self.place]
        parts = np.split(earlier, self.ends[:-1])
        return pa.table({"slot": self.messages["slot"], "sender": self.messages["sender"], "n": pa.array([len(x) for x in parts], pa.int32()),
                         "earlier": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})


def _bits(answers: pa.Table) -> np.ndarray:
    """The answers to one sender in the order of its hashes."""
    answers = answers.sort_by("slot")
    found = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for n, x in zip(answers["n"].to_pylist(), answers["earlier"].to_pylist())]
    return np.concatenate([*found, np.empty(0, np.uint8)]).astype(bool)


_MESSAGE = "slot long, block long, sender long, ranks binary, hashes binary"
_ANSWER = "slot long, sender long, n int, earlier binary"


def _answered(messages: DataFrame, senders: int, level: int, bits: int) -> DataFrame:
    """The answers to ``messages``, which ``senders`` have sent to the buckets of a level."""
    if senders <= 1 << bits:
        return messages.groupBy("slot").applyInArrow(lambda table: _Bucket(table).answers(), _ANSWER)

    def ask(table: pa.Table) -> pa.Table:
        bucket = _Bucket(table)
        return _sent(bucket.hashes, bucket.least, table["slot"][0].as_py(), level + 1, bits, table["block"][0].as_py())

    def reply(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _Bucket(table).answers(_bits(answers))

    asked = messages.groupBy("slot", "block").applyInArrow(ask, _MESSAGE)
    above = _answered(asked, -(-senders >> bits), level + 1, bits).withColumn("asked_by", F.shiftright("slot", bits))
    return messages.groupBy("slot", "block").cogroup(above.groupBy("asked_by", "sender")).applyInArrow(reply, _ANSWER)


def removal_spans(removed: np.ndarray, window: int) -> np.ndarray:
    """Maximal ``[first word, word after the last]`` rows covered by the windows marked in ``removed``."""
    starts = np.flatnonzero(removed)
    new = np.diff(starts, prepend=-window - 1) > window
    last = np.append(new[1:], True)[:len(starts)]
    return np.stack([starts[new], starts[last] + window], axis=1)


def _grouped(docs: DataFrame, id_col: str, text_col: str, group_bytes: int) -> tuple[DataFrame, np.ndarray]:
    """Rows ``(part, id, text)`` and the rank of each part, which rises with the id.

    Each document weighs its bytes, in units of a quarter of the mean and rounded up, and ranges of
    ids are cut at equal weights.  An id that fills several ranges, as a null id may, is dealt by
    text over parts of one rank.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), F.col(text_col).alias("text"))
    octets = F.coalesce(F.octet_length("text"), F.lit(0))
    size, count = rows.agg(F.sum(octets), F.count("*")).first()
    if (size or 0) <= group_bytes:
        return rows.select(F.lit(0).alias("part"), "id", "text"), np.zeros(1, np.int64)
    unit = max(1, min(size // (4 * count), group_bytes))
    weighed = rows.select("id", (F.floor(octets / unit) + 1).cast("int").alias("weight"))
    parts = math.ceil(weighed.agg(F.sum("weight")).first()[0] * unit / group_bytes)
    cuts = weighed.select(F.explode(F.array_repeat("id", F.col("weight"))).alias("id")).agg(
        F.percentile_approx("id", [i / parts for i in range(1, parts)], max(10_000, 20 * parts))).first()[0]
    # A range has one part, or for an id that was cut at repeatedly: smaller ids, its own parts, larger ids.
    times = Counter(cuts)
    heavy = [(0, 0), *((x, n + 1 if n > 1 else 0) for x, n in sorted(times.items()))]
    ranks, first = [], []
    for _, own in heavy:
        first.append(len(ranks))
        ranks += [len(ranks), *[len(ranks) + 1] * own, *[len(ranks) + 1 + own] * (own > 0)]
    splits = [-math.inf, *(float(x) for x in sorted(times)), math.inf]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="dealt").transform(
        rows.withColumn("at", F.col("id").cast("double")))

    def of_range(values: list[int]) -> Column:
        return F.element_at(F.lit(np.array(values, np.int64)), F.col("dealt").cast("int") + 1)

    value, own = of_range([x for x, _ in heavy]), of_range([n for _, n in heavy])
    within = (F.when((own == 0) | (F.col("id") < value), 0).when(F.col("id") > value, own + 1)
              .otherwise(F.pmod(F.xxhash64("text"), own) + 1))
    return dealt.select((of_range(first) + within).cast("int").alias("part"), "id", "text"), np.array(ranks)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                   group_bytes: int = GROUP_BYTES, fan_bits: int = FAN_BITS) -> DataFrame:
    """One row per input row: id, ``n_words``, ``removed_spans`` and ``kept_text``.

    Spans are ``[first word, word after the last]`` pairs; ``kept_text`` has the kept words joined
    by one space.  Windows are judged on the input, not on what is left.  Ids are integers.  Rows
    with equal ids don't remove each other's words; a null id counts as the largest.  Null and
    empty texts have no words, and texts shorter than a window stay whole.  Other columns are
    ignored.
    """
    rows, ranks = _grouped(docs, id_col, text_col, group_bytes)
    parts = len(ranks)

    bits = min(fan_bits, max(1, (parts - 1).bit_length()))

    def send(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        return _sent(_Group(table, window).hashes, ranks[part:part + 1], 1, 0, bits, part)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, window)
        removed = group.known_earlier(_bits(answers))
        counts, spans, texts = [], [], []
        for i in range(len(group.ids)):
            words = group.words(i)
            found = removal_spans(removed[group.ends[i]:group.ends[i + 1]], window).tolist()
            counts.append(len(words))
            spans.append(found)
            for start, end in reversed(found):
                del words[start:end]
            texts.append(b" ".join(words))
        return pa.table({"id": pa.array(group.ids), "n_words": pa.array(counts, pa.int64()),
                         "removed_spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    sent = rows.groupBy("part").applyInArrow(send, _MESSAGE)
    # Both sides of a cogroup are dealt by hash, which differs between types of numbers.
    answers = _answered(sent, parts, 0, bits).withColumn("sender", F.col("sender").cast("int"))
    out = rows.groupBy("part").cogroup(answers.groupBy("sender")).applyInArrow(
        remove, "id long, n_words long, removed_spans array<array<int>>, kept_text string")
    real_id = F.when(F.col("id") != _LAST, F.col("id")).cast(docs.schema[id_col].dataType)
    return out.select(real_id.alias(id_col), "n_words", "removed_spans", "kept_text")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: words, removed words and a digest of the kept text."""
    n_removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return remove_repeats(docs).select("doc_id", "n_words", n_removed.alias("n_removed"),
                                       F.sha2("kept_text", 256).alias("kept_sha256"))
