"""Typical phrases against the plain version; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from emporium.llm import collocations
from tests.llm import brute


def rows() -> list[tuple]:
    rng = random.Random(7)
    words = ["new", "York", "City", "Élan", "a", "b", "of", "the", "x-1", "语"]
    made = [("".join(rng.choice(words) + rng.choice("  \t.\n ,") + " " * rng.randrange(2) for _ in range(rng.randrange(60))),
             rng.choice(("en", "de", None, "und"))) for _ in range(150)]
    return made + [(None, "en"), ("", None), (" .. ", "fr"), ("san francisco bay " * 40, "en"), ("go " * 30, "de")]


@pytest.mark.parametrize("chunk_bytes", [300, 10**7])
def test_phrases_equal_plain_counts(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(collocations.collocations, "__defaults__", (*collocations.collocations.__defaults__[:-1], chunk_bytes))
    frame = spark.createDataFrame([(t, lang, 1) for t, lang in rows()], "text string, lang string, count int").repartition(3)
    got = sorted(tuple(r) for r in collocations.phrase_report(frame).collect())
    assert got == sorted(brute.collocations(rows()))


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, r = 3 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 9
    frame = spark.createDataFrame([(a, left, r)], "a long, l long, r long")
    assert frame.select(collocations.score(frame.a, frame.l, frame.r)).first()[0] == 10**6 * a * a // (left * r)


def test_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(2)
    messages = []
    for _ in range(50):
        keys, counts = np.unique(rng.zipf(1.3, 400).astype(np.uint64), return_counts=True)
        messages.append((keys, counts.astype(np.int32)))
    total = {}
    for keys, counts in messages:
        for k, n in zip(keys.tolist(), counts.tolist()):
            total[k] = total.get(k, 0) + n
    keys, counts = collocations.frequent(messages, 25)
    assert dict(zip(keys.tolist(), counts.tolist())) == {k: n for k, n in total.items() if n >= 25}


def test_empty_table(spark):
    assert collocations.phrase_report(spark.createDataFrame([], "text string, lang string")).count() == 0
