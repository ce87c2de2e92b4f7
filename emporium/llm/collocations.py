"""Phrases whose words stand together far more often than chance would have it.

Tasks split texts into words and count every word sequence of up to ``longest`` words of a chunk of
text.  A sequence is named by a hash, which also says to which partition of the hashes its count
goes.  A partition first passes its counts through mergeable Misra-Gries summaries.  With room for
more sequences than the partition's occurrences divided by the least count, they keep every frequent
sequence.  A second pass counts exactly those that are left.  Each frequent sequence goes back to
one of the chunks that had it, whose word list spells it out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import saved

#: UTF-8 bytes of text whose sequences a task counts together, and that a slot of the hashes stands for.
CHUNK_BYTES = 8_000_000
#: Parts in which the phrases of a language are ranked before all of it is.
SPREAD = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_PIECE_ENDS = re.compile(rb"[.,;:!?\x0A-\x0D]")
_LOWER = bytes(range(256)).lower()
_NO_LANGUAGE = "und"


def piece_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of each piece of a text; pieces end at punctuation and line breaks."""
    for piece in _PIECE_ENDS.split(text.translate(_LOWER)):
        words = piece.replace(b"\t", b" ").split(b" ")
        found = [w for w in words if w]
        if found:
            yield found


class Chunk:
    """The words of some texts of one language, as numbers in a list of different words."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {}
        self.numbers: list[int] = []  # 0 stands between pieces.
        self.bytes = 0

    def add(self, text: bytes) -> None:
        for found in piece_words(text):
            self.numbers.extend([self.words.setdefault(w, len(self.words) + 1) for w in found])
            self.numbers.append(0)
        self.bytes += len(text)

    def sequences(self, longest: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all different word sequences in ascending order, their counts and their words."""
        at = np.array(self.numbers, np.int32)
        values = np.array([0, *(xxhash.xxh3_64_intdigest(w, seed) for w in self.words)], np.uint64)[at]
        whole = at > 0
        hashes, starts, lengths = [], [], []
        running = np.zeros(len(at), np.uint64)
        for n in range(1, longest + 1):
            running = running[:len(at) - n + 1] * _BASE + values[n - 1:]
            whole = whole[:len(running)] & (at[n - 1:] > 0) if n > 1 else whole
            start = np.flatnonzero(whole)
            mixed = (running[start] + np.uint64(n)) * _FINISH
            hashes.append(mixed ^ mixed >> np.uint64(32))
            starts.append(start)
            lengths.append(np.full(len(start), n, np.int8))
        found, first, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        start, length = np.concatenate(starts)[first], np.concatenate(lengths)[first]
        spelled = np.zeros((len(found), longest), np.int32)
        for n in range(longest):
            held = length > n
            spelled[held, n] = at[start[held] + n]
        return found, counts, spelled


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers, compressed; byte by byte, so that leading zeros lie together."""
    planes = (np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes() for x in arrays)
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpacked(data: bytes, *kinds: tuple[type, int]) -> list[np.ndarray]:
    """The arrays of ``data``, given the type and length of each."""
    sizes = [np.dtype(kind).itemsize for kind, _ in kinds]
    ends = np.cumsum([0, *(size * n for size, (_, n) in zip(sizes, kinds))]).tolist()
    planes = np.frombuffer(pa.decompress(data, ends[-1], codec="zstd"), np.uint8)
    return [np.ascontiguousarray(planes[a:b].reshape(size, -1).T).view(kind).ravel()
            for a, b, size, (kind, _) in zip(ends, ends[1:], sizes, kinds)]


_MESSAGE = pa.schema([("slot", pa.int64()), ("chunk", pa.int64()), ("lang", pa.string()), ("n", pa.int64()),
                      ("counts", pa.binary()), ("spelled", pa.binary()), ("words", pa.binary())])


def _messages(chunk: Chunk, lang: str, longest: int, slots: int) -> Iterator[tuple]:
    """What a chunk sends: its counts to the slots of their hashes, and its word list to a slot of its own.

    Slots that none of its sequences belongs to get nothing, so there are never more messages than
    different sequences in the chunk.
    """
    hashes, counts, spelled = chunk.sequences(longest, xxhash.xxh32_intdigest(lang.encode()))
    words = b" ".join(chunk.words)
    name = xxhash.xxh3_64_intdigest(words + lang.encode() + counts.tobytes()) >> 1
    slot, starts = np.unique((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32), return_index=True)
    for i, a, b in zip(slot.tolist(), starts, [*starts[1:], len(hashes)]):
        steps = np.diff(hashes[a:b], prepend=np.uint64(0))
        yield (i, name, lang, int(b - a), _packed(steps, counts[a:b].astype(np.int32)), _packed(spelled[a:b].ravel()), None)
    yield -1 - name, name, lang, np.count_nonzero(chunk.numbers), None, None, words


class Summary:
    """A mergeable Misra-Gries summary: with room for ``capacity`` keys it loses none that occurs more
    than the sum of all counts divided by ``capacity + 1``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            least = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            kept = self.counts > least
            self.keys, self.counts = self.keys[kept], self.counts[kept] - least


def frequent(messages: list[tuple[np.ndarray, np.ndarray]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that all ``messages`` of (keys, counts) together count ``least`` times or more, and their counts."""
    mass = sum(int(counts.sum()) for _, counts in messages)
    summary = Summary(mass // least + 1)
    waiting, size = [], 0
    for i, message in enumerate(messages):
        waiting.append(message)
        size += len(message[0])
        if size > summary.capacity or i == len(messages) - 1:
            summary.merge(*(np.concatenate(x) for x in zip(*waiting)))
            waiting, size = [], 0
    totals = np.zeros(len(summary.keys) + 1, np.int64)
    for keys, counts in messages:
        at = np.searchsorted(summary.keys, keys)
        known = np.append(summary.keys, np.uint64(0))[at] == keys
        np.add.at(totals, np.where(known, at, -1), counts)
    enough = totals[:-1] >= least
    return summary.keys[enough], totals[:-1][enough]


def _counted(messages: pa.Table, longest: int, least: int) -> pa.Table:
    """The frequent sequences of a slot, each with a chunk that had it; a word list passes as it is."""
    schema = pa.schema([("chunk", pa.int64()), ("lang", pa.string()), ("count", pa.int64()),
                        ("spelled", pa.list_(pa.int32())), ("words", pa.binary())])
    if messages["slot"][0].as_py() < 0:
        lists = messages.select(["chunk", "lang", "n", "words"])
        return pa.table([*lists.columns[:3], pa.nulls(len(lists), pa.list_(pa.int32())), lists["words"]], schema=schema)
    # Another order of the chunks in every slot deals the sequences over the chunks.
    names = messages["chunk"].to_pylist()
    order = sorted(range(len(names)), key=lambda i: xxhash.xxh32_intdigest(b"%d %d" % (messages["slot"][0].as_py(), names[i])))
    sent = []
    for i in order:
        n = messages["n"][i].as_py()
        steps, counts = _unpacked(messages["counts"][i].as_py(), (np.uint64, n), (np.int32, n))
        sent.append((np.cumsum(steps, dtype=np.uint64), counts))
    keys, counts = frequent(sent, least)
    left, out = np.ones(len(keys), bool), []
    for i, (hashes, _) in zip(order, sent):
        at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
        has = left & (hashes[at] == keys)
        left &= ~has
        if has.any():
            spelled, = _unpacked(messages["spelled"][i].as_py(), (np.int32, len(hashes) * longest))
            listed = pa.FixedSizeListArray.from_arrays(spelled.reshape(-1, longest)[at[has]].ravel(), longest)
            n = int(has.sum())
            out.append(pa.table([pa.array([names[i]] * n, pa.int64()), pa.array([messages["lang"][i].as_py()] * n, pa.string()),
                                 pa.array(counts[has]), listed.cast(pa.list_(pa.int32())), pa.nulls(n, pa.binary())], schema=schema))
    return pa.concat_tables(out) if out else schema.empty_table()


def _spelled_out(found: pa.Table, lists: pa.Table) -> pa.Table:
    """The sequences of a chunk as lists of words; an empty one stands where a sequence is shorter."""
    if not len(found):
        return pa.table({"lang": pa.array([], pa.string()), "words": pa.array([], pa.list_(pa.string())), "count": pa.array([], pa.int64())})
    words = pa.array([b"", *lists["word_list"][0].as_py().split(b" ")], pa.binary()).cast(pa.string())
    spelled = found["spelled"].combine_chunks()
    return pa.table({"lang": found["lang"], "words": pa.ListArray.from_arrays(spelled.offsets, words.take(spelled.values)),
                     "count": found["count"]})


def frequent_sequences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                       least: int = 10, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Rows ``(lang, phrase, n_words, count)`` for word sequences with ``least`` occurrences or more, and
    rows ``(lang, n)`` with the number of words of each language.

    Sequences don't cross the end of a piece.  Null languages count as ``und``, null texts have no words.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(_NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = math.ceil(size / chunk_bytes) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[str, Chunk] = {}

        def sent(lang: str) -> pa.RecordBatch:
            rows = list(_messages(chunks.pop(lang), lang, longest, slots))
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _MESSAGE)], schema=_MESSAGE)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                chunk = chunks.setdefault(lang, Chunk())
                chunk.add(text.as_py() or b"")
                if sum(c.bytes for c in chunks.values()) >= chunk_bytes:
                    yield sent(max(chunks, key=lambda x: chunks[x].bytes))
        for lang in list(chunks):
            if chunks[lang].words:
                yield sent(lang)

    messages = docs.mapInArrow(count, "slot long, chunk long, lang string, n long, counts binary, spelled binary, words binary")
    found = saved(messages.groupBy("slot").applyInArrow(
        lambda table: _counted(table, longest, least), "chunk long, lang string, count long, spelled array<int>, words binary"))
    lists, sequences = found.where("words IS NOT NULL"), found.where("words IS NULL")
    named = lists.select(F.col("chunk").alias("of"), F.col("words").alias("word_list"))
    spelled = sequences.groupBy("chunk").cogroup(named.groupBy("of")).applyInArrow(
        lambda a, b: _spelled_out(a, b), "lang string, words array<string>, count long")
    return (spelled.withColumn("words", F.array_remove("words", "")),
            lists.groupBy("lang").agg(F.sum("count").alias("n")))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _inner(words: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: _joined(F.slice(words, at, n)))))


def score(together: Column, first: Column, rest: Column) -> Column:
    """``1000000 * together ** 2 / (first * rest)`` in whole numbers, rounded down; exact for counts below 10**16."""
    a, left, right = (c.cast("decimal(16,0)") for c in (together, first, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right).cast("long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                 absorbed_percent: int = 50, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows ``(lang, phrase, a, l, r, n, score)`` for the phrases of two to ``longest`` words.

    ``a`` is how often the phrase occurs, at least ``least``; ``l`` and ``r`` are the same for its two
    parts at the weakest place to cut it, and ``n`` is the number of words of its language.  A phrase
    inside a longer one that makes up ``absorbed_percent`` or more of its occurrences drops out.
    Texts are split at punctuation and line breaks, and A to Z count as lower case.  Null languages
    are ``und``; null and empty texts, and empty tables, have no phrases.  Repeated rows count as
    often as they stand.  Other columns are ignored.
    """
    sequences, totals = frequent_sequences(docs, text_col, lang_col, longest, least, chunk_bytes)
    counts = saved(sequences.select("lang", "words", _joined(F.col("words")).alias("phrase"), "count"))
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("count", "a")
    longer = (phrases.where(F.size("words") > 2).select("lang", F.explode(F.array_distinct(_inner(F.col("words")))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * absorbed_percent))
    cuts = kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.slice("words", 1, F.col("k"))).alias("first"),
        _joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    parts = counts.where(F.size("words") < longest)
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(
        score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_report(docs: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language with the highest scores."""
    found = collocations(docs).withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each part first: a language with most phrases then leaves few for its last task.
    for keys in (["lang", "deal"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")
        found = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
