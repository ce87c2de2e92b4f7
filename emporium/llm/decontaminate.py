"""Removal of benchmark passages from training text with a generalised suffix automaton.

The automaton holds every run of consecutive words of every test item.  Training text streams
through it one word at a time while the length of the longest match that ends there is tracked, so
a text costs the same however many items there are.  A match is a leak when it reaches an item's
limit: ``min_words`` words, or the share ``coverage`` of the item where that is less (by default a
short item leaks only as a whole).

Words are compared with ASCII letters in lower case; every ASCII character that is neither letter
nor digit separates words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.text import unboxed
from emporium.session import saved

#: Words of test items held by one automaton; more items take further passes over the documents.
BLOCK_WORDS = 200_000

SPANS = T.ArrayType(T.ArrayType(T.IntegerType()))
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NEVER = math.inf


def normalised(text: bytes) -> bytes:
    """``text`` (UTF-8) with the same length, lower-case and with spaces between words only."""
    return text.translate(_PLAIN)


class SuffixAutomaton:
    """All word runs of the given items; ``limits[i]`` is the length from which item i counts."""

    def __init__(self, items: list[list[bytes]], limits: list[int]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.ends: dict[int, set[tuple[int, int]]] = {}
        for i, words in enumerate(items):
            self._mark(i, words, limits[i])
        # The match length from which a state completes some item's limit.  Shorter suffixes are
        # always matched too, so a limit met by the suffix link is met by the state.
        self.need = [_NEVER] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            own = min((limit for limit, _ in self.ends.get(state, ())), default=_NEVER)
            self.need[state] = min(own, self.need[self.link[state]])
        self._found: dict[tuple[int, int], tuple[int, frozenset[int]]] = {}
        self.longest = max(limits, default=0)

    def _add(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _exact(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is just one word longer, split off if need be."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = part
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.step[state]:
            return self._exact(state, word)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, word)
        return new

    def _mark(self, item: int, words: list[bytes], limit: int) -> None:
        """Note the item at each state that holds one of its runs of ``limit`` words."""
        state = 0
        for n, word in enumerate(words, 1):
            state = self.step[state][word]
            while self.length[self.link[state]] >= limit:
                state = self.link[state]
            if n >= limit:
                self.ends.setdefault(state, set()).add((limit, item))

    def _complete(self, state: int, matched: int) -> tuple[int, frozenset[int]]:
        """The longest limit reached by a match of ``matched`` words, and the items that count."""
        key = (state, min(matched, self.longest))
        if key not in self._found:
            reached = set()
            while state > 0:
                reached |= {x for x in self.ends.get(state, ()) if x[0] <= matched}
                state = self.link[state]
            self._found[key] = max(limit for limit, _ in reached), frozenset(item for _, item in reached)
        return self._found[key]

    def leaks(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Disjoint spans ``[first word, word after the last]`` that leak, and the leaked items."""
        step, link, length, need = self.step, self.link, self.length, self.need
        spans: list[list[int]] = []
        items: set[int] = set()
        state = matched = 0
        for i, word in enumerate(words):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = step[state].get(word)
            if after is None:
                continue
            state = after
            matched += 1
            if matched >= need[state]:
                width, found = self._complete(state, matched)
                items |= found
                spans.append([i + 1 - width, i + 1])
        return merged(spans), items


def merged(spans: list[list[int]]) -> list[list[int]]:
    """The union of ``spans`` as disjoint spans in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without_words(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", normalised(text))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' ids and words in blocks of about ``block_words`` words; at least one block."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        words = normalised((text or "").encode()).split()
        if words:
            block.append((item, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def _pass(docs: DataFrame, text_col: str, block: list[tuple[str | None, list[bytes]]],
          min_words: int, coverage: float) -> DataFrame:
    """Add what the items of one block match to the result columns."""
    limits = [min(min_words, max(1, math.ceil(coverage * len(words)))) for _, words in block]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton([words for _, words in block], limits)
        for batch in batches:
            counts, all_spans, all_items = [], [], []
            before = zip(batch.column("leak_spans").to_pylist(), batch.column("leaked_items").to_pylist())
            for text, (spans, items) in zip(batch.column(text_col).cast(pa.binary()), before):
                words = normalised(text.as_py() or b"").split()
                found, hit = automaton.leaks(words)
                counts.append(len(words))
                all_spans.append(merged(spans + found) if found else spans)
                all_items.append(sorted({*items, *(block[i][0] for i in hit)}, key=lambda x: (x is None, x)))
            new = {"n_words": counts, "leak_spans": all_spans, "leaked_items": all_items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
                schema=batch.schema)

    return docs.mapInArrow(scan, docs.schema)


def find_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", min_words: int = 10, coverage: float = 1.0,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with what each text shares with the test ``items``.

    Added columns (they replace columns of the same name): ``n_words``; ``leak_spans``, disjoint
    ``[first word, word after the last]`` pairs; ``leaked_items``, the distinct ids of matched
    items as sorted strings.  Null and empty texts have no words and match nothing, as do items
    without words.  Items that share an id count as one; those without an id as one null.

    The items are read in blocks of ``block_words`` words, so neither the client nor a task holds
    more of them; each block is one pass over the documents.
    """
    ids = items.select(F.col(item_col).cast("string"), F.col(item_text_col))
    out = (docs.withColumn("n_words", F.lit(None).cast("long"))
           .withColumn("leak_spans", F.array().cast(SPANS))
           .withColumn("leaked_items", F.array().cast("array<string>")))
    for i, block in enumerate(_blocks(ids, block_words)):
        out = _pass(saved(out) if i else out, text_col, block, min_words, coverage)
    return out


def remove_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the leaked spans cut out of the text; all other text stays as it is."""
    rest = F.struct(*([c for c in docs.columns if c != text_col] or [F.lit(0)]))
    found = find_leaks(docs.select(rest.alias("row"), F.col(text_col).alias("text")), items, "text", **options)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_words(text.as_py(), spans.as_py()) if len(spans) else text.as_py() for text, spans in
                     zip(batch.column("text").cast(pa.binary()), batch.column("leak_spans"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(f.type) if f.name == "text" else batch.column(f.name)
                 for f in batch.schema], schema=batch.schema)

    return unboxed(found.mapInArrow(cut, found.schema), docs.columns, **{text_col: F.col("text")})


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside leaked spans, leaked items and a digest of their ids."""
    found = find_leaks(docs.select("doc_id", "text"), items)
    n_hit = F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
