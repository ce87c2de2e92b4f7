"""Vector codes against plain whole-number arithmetic."""

import random

import numpy as np
import pytest

from emporium.llm import vector_codes
from tests.llm import brute

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def test_codes_equal_plain_arithmetic(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(8)], i % 3 if i % 7 else None) for i in range(700)]
    rows += [(i, [0.25] * 8, 1) for i in range(700, 900)]
    rows += [(1000, None, 1), (-5, [None] * 8, 1), (1001, [float("nan")] * 8, 2), (1002, [float("inf")] * 8, None)]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    want, books = brute.vector_codes(rows)
    frame = spark.createDataFrame([(*r, "e") for r in rows], SCHEMA).repartition(3)
    got = vector_codes.code_report(frame).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want and len(got) == len(want)
    flat = [str(x) for book in books for entry in book for x in entry]
    assert {r.codebooks_sha256 for r in got} == {brute.sha(",".join(flat))}


def test_shortlists_keep_the_nearest(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-500, 500, (300, 5)), np.full((40, 5), 1 << 26)])
    entries = np.concatenate([points[:40], points[:3]])
    blocks = vector_codes.Blocks.unpack(vector_codes.Blocks.of(points).pack(), len(points), 5)
    for block, fits in enumerate(blocks.shortlists(entries)):
        found, distance = blocks.nearest(entries, block, np.flatnonzero(fits))
        exact = ((blocks.points[block * vector_codes.BLOCK:][:vector_codes.BLOCK, None] - entries) ** 2).sum(axis=2)
        assert (exact.argmin(axis=1) == found).all() and (exact.min(axis=1) == distance).all()


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(16)] * 2), axis=-1).reshape(-1, 2)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_odd_tables(spark):
    few = spark.createDataFrame([(2, [1.0] * 4, None, "a"), (2, [1.0] * 4, None, "a"), (1, [-0.5] * 4, 3, None)], SCHEMA)
    assert sorted((r.vec_id, r.code, r.error) for r in vector_codes.code_report(few).collect()) == [
        (1, "00000000", 0), (2, "01010101", 0), (2, "01010101", 0)]
    assert vector_codes.code_report(few.where("vec_id > 9")).count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(few.selectExpr("vec_id", "array(1.0F, 2.0F) AS embedding"))
