"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of fixed length.  Filters of several widths slide over the bytes of a
window, each keeps its largest response, and a softmax over these responses names the language.
A text gets the mean of its windows' probabilities, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.toxicity import fold

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: About as many labelled documents are sampled for training, SAMPLE_WINDOWS windows of each.
SAMPLE_DOCS = 4_000
SAMPLE_WINDOWS = 3
_BATCH = 512
_LOWER = bytes(range(256)).lower()


class ByteNet(NamedTuple):
    """``filters[w]``: (w, 256, FILTERS); ``output``: (responses + 1, languages), the bias last."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray


def windows(text: bytes) -> np.ndarray:
    """The text in lower case as rows of WINDOW bytes, the last filled up with spaces."""
    text = text.translate(_LOWER)
    text += b" " * (-len(text) % WINDOW or (0 if text else WINDOW))
    return np.frombuffer(text, np.uint8).reshape(-1, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: list[str], epochs: int = 12, batch: int = 128, rate: float = 0.01,
          seed: int = 0) -> ByteNet:
    """Fit the network to labelled windows by mini-batch gradient descent with Adam."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    net = ByteNet(languages, {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                  rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32))
    values = [*net.filters.values(), net.output]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            part = order[at:at + batch]
            x, each = rows[part], np.arange(len(part))[:, None]
            peaks, best = [], []
            for width, kernel in net.filters.items():
                response = sum(kernel[j][x[:, j:WINDOW - width + 1 + j]] for j in range(width))
                best.append(response.argmax(axis=1))
                peaks.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
            peaks = np.concatenate([*peaks, np.ones((len(part), 1), np.float32)], axis=1)
            error = _softmax(peaks @ net.output)
            error[each[:, 0], target[part]] -= 1
            error /= len(part)
            back = error @ net.output.T
            slopes = []
            for i, (width, kernel) in enumerate(net.filters.items()):
                slope = np.zeros_like(kernel)
                for j in range(width):
                    np.add.at(slope[j], (x[each, best[i] + j], np.arange(FILTERS)), back[:, i * FILTERS:(i + 1) * FILTERS])
                slopes.append(slope)
            slopes.append(peaks.T @ error)
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


class Predictor:
    """The trained network with the filters' weights summed up for each pair of bytes."""

    def __init__(self, net: ByteNet):
        self.net = net
        self.pairs = []
        for width, kernel in net.filters.items():
            kernel = np.concatenate([kernel, np.zeros((width % 2, 256, FILTERS), np.float32)])
            self.pairs.append([(j, (kernel[j][:, None] + kernel[j + 1][None]).reshape(-1, FILTERS))
                               for j in range(0, width, 2)])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """One row of probabilities for each window."""
        code = np.zeros(rows.shape, np.intp)
        code[:, :-1] = rows[:, :-1].astype(np.intp) << 8 | rows[:, 1:]
        code[:, -1] = rows[:, -1].astype(np.intp) << 8
        peaks = [np.ones((len(rows), 1), np.float32)]
        for width, tables in zip(self.net.filters, self.pairs):
            count = WINDOW - width + 1
            response = tables[0][1].take(code[:, :count], axis=0)
            for j, table in tables[1:]:
                response += table.take(code[:, j:j + count], axis=0)
            peaks.append(response.max(axis=1))
        return _softmax(np.concatenate([*peaks[1:], peaks[0]], axis=1) @ self.net.output)

    def texts(self, texts: list[bytes]) -> np.ndarray:
        """One row of probabilities for each text, every byte of it read."""
        out = np.zeros((len(texts), len(self.net.languages)))
        waiting, owner, weight, size = [], [], [], 0

        def flush() -> None:
            found = self.probabilities(np.concatenate(waiting)) * np.concatenate(weight)[:, None]
            np.add.at(out, np.concatenate(owner), found)

        for i, text in enumerate(texts):
            rows = windows(text)
            share = np.full(len(rows), WINDOW / max(1, len(text)))
            share[-1] = 1 - share[:-1].sum()
            for at in range(0, len(rows), _BATCH):
                waiting.append(rows[at:at + _BATCH])
                owner.append(np.full(len(waiting[-1]), i))
                weight.append(share[at:at + _BATCH])
                size += len(waiting[-1])
                if size >= _BATCH:
                    flush()
                    waiting, owner, weight, size = [], [], [], 0
        if size:
            flush()
        return out


def labelled_windows(docs: DataFrame, text_col: str, lang_col: str, id_col: str,
                     size: int = SAMPLE_DOCS) -> tuple[np.ndarray, list[str]]:
    """Windows spread over about ``size`` documents with a language, picked by a hash of their ids."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    share = min(1.0, size / max(1, docs.where(F.col(lang_col).isNotNull()).count()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for order, text, lang in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows = windows(text)
                found += [(order, rows[len(rows) * k // SAMPLE_WINDOWS].tobytes(), lang)
                          for k in range(min(SAMPLE_WINDOWS, len(rows)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.string()))],
                names=["order", "bytes", "lang"])

    rows = (known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
            .select(F.xxhash64(id_col), F.encode(text_col, "UTF-8"), F.col(lang_col))
            .mapInArrow(cut, "order long, bytes binary, lang string").toArrow()
            .sort_by([("order", "ascending"), ("bytes", "ascending")]))
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return data, rows["lang"].to_pylist()


def with_language(docs: DataFrame, net: ByteNet, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``language`` and ``language_score``, the probability of that language.

    Texts without a letter, or null, are ``und`` with score 0.  Columns of these names are
    replaced; the text is left out unless ``keep_text``.
    """
    docs = docs.drop("language", "language_score")
    others = docs.drop(*([] if keep_text else [text_col]))
    has_letter = max(docs.columns, key=len) + "_"  # A longer name than any column has.
    docs = docs.withColumn(has_letter, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    schema = others.withColumns({"language": F.lit(""), "language_score": F.lit(0.0)}).schema
    names = others.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(net)
        for batch in batches:
            there = batch.column(has_letter).to_pylist()
            texts = [t.as_py() if x else b"" for t, x in zip(batch.column(text_col).cast(pa.binary()), there)]
            found = predictor.texts(texts) if net.languages else np.zeros((len(texts), 1))
            best = found.argmax(axis=1)
            score = np.clip(found[np.arange(len(best)), best], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names),
                 pa.array([net.languages[i] if x and net.languages else "und" for i, x in zip(best, there)], pa.string()),
                 pa.array(np.where(there, score, 0.0))], names=schema.names)

    return docs.mapInArrow(predict, schema)


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training, the predicted language and its score."""
    net = train(*labelled_windows(docs.where(fold("doc_id", 4) != 2), "text", "lang", "doc_id"))
    found = with_language(docs.select("doc_id", "text"), net, keep_text=False)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"))
