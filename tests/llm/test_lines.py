"""Common lines against the plain version; all texts are made up for the tests."""

import random

import pytest

from emporium.llm import lines
from tests.llm import brute


def texts(seed: int) -> dict:
    rng = random.Random(seed)
    pool = ["Home | About", "  home | about\t", "HOME | ABOUT", "Élan vital", "élan vital", "ÉLAN VITAL", "", " \t", "x",
            *(f"line {i}" for i in range(30))]
    found = {i: "\n".join(rng.choice(pool) for _ in range(rng.randrange(12))) for i in range(120)}
    return found | {200: None, 201: "", 202: "\n", 203: "Home | About\n" * 3000 + "end"}


@pytest.mark.parametrize("batches", [1, 5])
def test_common_lines_drop_out(spark, batches):
    docs = texts(1)
    frame = spark.createDataFrame([(i, t, "c") for i, t in docs.items()], "doc_id long, text string, found string")
    got = lines.drop_common_lines(frame.repartition(3), min_docs=12, batches=batches).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, brute.sha(r.kept_text)) for r in got} == brute.common_lines(docs, 12)


def test_repeated_rows_count_each_time(spark):
    rows = [(None, "menu\nrest")] * 6 + [(1, "MENU"), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = lines.drop_common_lines(frame, min_docs=7).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept_text) for r in got) == [(0, 1, "rest")] * 6 + [(1, 1, ""), (2, 0, "")]
    assert lines.line_report(frame.where("doc_id = 9")).count() == 0


def test_runs_are_merged_by_level(spark):
    runs = lines.LineRuns(3)
    for i in range(7):
        runs.add(spark.createDataFrame([(1, 1), (i, 2), (i, 2)], "line_a long, line_b int"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert [(r.line_a, r.line_b) for r in runs.common().collect()] == [(1, 1)]
