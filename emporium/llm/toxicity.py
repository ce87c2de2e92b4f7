"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A sentence is toxic with the probability of a logistic model over its words, and a document when
at least one of its sentences is (noisy-or).  The model is trained through that rule from labels of
whole documents, and then tells which sentences offend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.text import boxed, unboxed

#: About as many labelled documents are sampled for training, from those of up to SAMPLE_BYTES.
SAMPLE_DOCS = 6_000
SAMPLE_BYTES = 40_000
#: Words and stems in a smaller share of the sample, or in fewer than 5 texts, get no weight.
LEAST_SHARE = 0.002
STEM_BYTES = range(4, 9)
DECAY = 5e-4
EMPHASIS = 10.0

_ENDS = b".!?\n"
_PLAIN = bytes(10 if b in _ENDS else b if b >= 128 or chr(b).isalnum() or b == 39 else 32 for b in range(256)).lower()


class SentenceModel(NamedTuple):
    """Log-odds of a toxic sentence: ``bias`` plus the weights of its distinct words' features."""

    bias: float
    weights: dict[bytes, float]


class _WordWeights(dict):
    """Word to the sum of its features' weights, computed when first asked for."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        self[word] = value = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


def features(word: bytes) -> list[bytes]:
    """The word itself and its stems: the first bytes of longer words, so that endings don't matter."""
    return [word, *(word[:n] + b"-" for n in STEM_BYTES if len(word) > n)]


def sentences(text: bytes) -> list[bytes]:
    """The sentences of a UTF-8 text in lower case, without punctuation, empty ones included."""
    return text.translate(_PLAIN).split(b"\n")


def train(texts: list[bytes], toxic: list[int], rounds: int = 120, rate: float = 0.1,
          decay: float = DECAY, emphasis: float = EMPHASIS) -> SentenceModel:
    """Fit the sentence model to labels of whole texts by gradient descent with Adam.

    Toxic texts, the rarer kind, count ``emphasis`` times.
    """
    if not any(toxic):
        return SentenceModel(-30.0, {})
    frequency = Counter(f for t in texts for f in {f for w in set(t.translate(_PLAIN).split()) for f in features(w)})
    least = max(5, LEAST_SHARE * len(texts))
    index = {f: i for i, f in enumerate(sorted(f for f, n in frequency.items() if n >= least))}
    del frequency
    places: dict[bytes, int] = {}
    word, length, doc = [], [], []
    for d, text in enumerate(texts):
        for s in sentences(text):
            found = [places.setdefault(w, len(places)) for w in set(s.split())]
            word.append(np.array(found, np.int32))
            length.append(len(found))
            doc.append(d)
    doc, word, sentence = np.array(doc), np.concatenate(word), np.repeat(np.arange(len(length), dtype=np.int32), length)
    pairs = np.array([(i, index[f]) for w, i in places.items() for f in features(w) if f in index], np.int32)
    holder, feature = pairs.reshape(-1, 2).T.copy()
    label = np.array(toxic, bool)
    value = np.zeros(len(index) + 1)  # the bias comes last
    value[-1] = -6.0
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, rounds + 1):
        odds = value[-1] + np.bincount(sentence, np.bincount(holder, value[feature], len(places))[word], len(doc))
        # -log(1 - p) of the sentences adds up to that of the document.
        total = np.bincount(doc, np.logaddexp(0, odds), len(texts)) + 1e-12
        slope = np.where(label, -emphasis / np.expm1(np.minimum(total, 50)), 1.0)
        change = slope[doc] / (1 + np.exp(-odds)) / len(texts)
        by_word = np.bincount(word, change[sentence], len(places))
        gradient = np.append(np.bincount(feature, by_word[holder], len(index)) + decay * value[:-1], change.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(float(value[-1]), {f: float(value[i]) for f, i in index.items()})


def toxic_spans(text: bytes, scores: list[float], least: float) -> list[dict]:
    """Code-point positions and scores of the sentences that score ``least`` or more."""
    out, at = [], 0
    for part, score in zip(re.split(rb"[.!?\n]", text), scores):
        length = len(part.decode())
        if score >= least:
            out.append({"start": at, "end": at + length, "score": score})
        at += length + 1
    return out


def score_text(bias: float, weights: dict[bytes, float], text: bytes, least: float) -> tuple[float, list[dict]]:
    """The score of a text by the weights of its words, and its toxic sentences."""
    weight = weights.__getitem__
    odds = [bias + sum(map(weight, set(s.split()))) for s in sentences(text)]
    total = sum([max(x, 0.0) + math.log1p(math.exp(-abs(x))) for x in odds])
    if max(odds) < math.log(least / (1 - least)):
        return -math.expm1(-total), []
    return -math.expm1(-total), toxic_spans(text, [1 / (1 + math.exp(-x)) for x in odds], least)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    size: int = SAMPLE_DOCS) -> tuple[list[bytes], list[int]]:
    """Texts and labels of about ``size`` labelled documents, picked by a hash of their ids."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, size / max(1, known.count()))
    picked = F.broadcast(known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    found = (docs.join(picked, F.col(id_col) == F.col("labelled_id"))
             .where(F.octet_length(text_col) <= SAMPLE_BYTES)
             .select(F.xxhash64("labelled_id").alias("order"), F.encode(text_col, "UTF-8").alias("text"), "label")
             .toArrow().sort_by([("order", "ascending"), ("text", "ascending"), ("label", "ascending")]))
    return found["text"].to_pylist(), found["label"].to_pylist()


def with_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text", least: float = 0.5,
                  keep_text: bool = True) -> DataFrame:
    """``docs`` with ``toxicity``, the score of the text, and ``toxic_sentences``.

    The latter are rows of start, end (code points, end exclusive) and score for sentences that
    score ``least`` or more.  Null and empty texts have one empty sentence, which scores by the
    bias alone.  Columns of these names are replaced; the text is left out unless ``keep_text``.
    """
    docs = docs.drop("toxicity", "toxic_sentences")
    others = docs if keep_text else docs.drop(text_col)
    schema = others.withColumns({
        "toxicity": F.lit(0.0), "toxic_sentences": F.array().cast("array<struct<start:int,end:int,score:double>>")}).schema
    names = others.columns
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _WordWeights(model.weights)
            found = [score_text(model.bias, weights, t.as_py() or b"", least) for t in batch.column(text_col).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array([x for x, _ in found], pa.float64()),
                 pa.array([x for _, x in found], spans)], names=schema.names)

    return docs.mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: SentenceModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``least``, with the same columns."""
    scored = with_toxicity(boxed(docs, text=F.col(text_col)), model, "text", least, keep_text=False)
    return unboxed(scored.where(F.col("toxicity") < least).select("row"), docs.columns)


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold for each id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)), F.lit(0))


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """A model from the labelled documents outside fold 0 of 5, which stays for measuring."""
    return train(*labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "doc_id", "text", "toxic"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training, its score and the predicted label."""
    scored = with_toxicity(docs.select("doc_id", "text"), learned_toxicity(docs, labels), keep_text=False)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
