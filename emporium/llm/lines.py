"""Removal of lines that very many documents share, such as menus, notices and licence headers.

How many documents have a line is kept in levels of sorted runs.  A batch of documents adds one run
of line hashes with counts.  Before that it is merged with the runs there are: lines that they
already know to be common need no more counting and drop out.  When a level is full, its runs are
merged into one run of the next level, so there are never more runs than levels times ``FAN``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.text import SPACES
from emporium.session import saved

#: Runs that a level holds before they are merged into one of the next level.
FAN = 2
#: A line is handled apart if it makes up more than one of so many lines; there are at most as many such lines.
HOT_SHARE = 1000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["line_a", "line_b"]


def line_key(line: Column) -> Column:
    """The line without surrounding white space, A to Z in lower case."""
    plain = F.btrim(line, F.lit(SPACES))
    # Only in texts without other letters is the fast ``lower`` the same.
    return F.when(F.length(plain) == F.octet_length(plain), F.lower(plain)).otherwise(
        F.translate(plain, _CAPITALS, _CAPITALS.lower()))


def _hashes(line: Column) -> Column:
    """96 bits that stand for a line, so that lines of a very large corpus are not taken for each other."""
    return F.struct(F.xxhash64(line).alias("line_a"), F.hash(line).alias("line_b"))


class LineRuns:
    """The number of documents that have each line, over all batches added so far."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row ``(line_a, line_b)`` for each document and line."""
        counts = lines.groupBy(*_KEY).agg(F.count("*").alias("docs"))
        for run in self.runs:
            counts = counts.join(run.where(F.col("docs") >= self.min_docs), _KEY, "left_anti")
        self._put(counts, 0)

    def _put(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        held = self.levels[level]
        held.append(saved(counts.sortWithinPartitions(*_KEY)))
        if len(held) == FAN:
            self.levels[level] = []
            self._put(_merged(held), level + 1)

    def common(self) -> DataFrame:
        """Rows ``(line_a, line_b, docs)`` for the lines of ``min_docs`` documents or more.

        ``docs`` is at least ``min_docs``, and exact for lines that became common in the last batch only.
        """
        return _merged(self.runs).where(F.col("docs") >= self.min_docs)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, runs).groupBy(*_KEY).agg(F.sum("docs").alias("docs"))


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [F.xxhash64(id_col, text_col).alias("row_a"), F.xxhash64(F.lit(1), id_col, text_col).alias("row_b")]


def _found(lines: DataFrame, common: DataFrame) -> DataFrame:
    """Rows ``(row_a, row_b, found)``: the common lines of each document that has any.

    The few lines that a large share of all documents has are looked up in every task; the join
    deals their rows by document, so none of them fills a task.
    """
    hot = saved(common.where(F.col("docs") * HOT_SHARE > lines.count()).select(*_KEY, F.lit(True).alias("hot")))
    marked = lines.join(F.broadcast(hot), _KEY, "left")
    dealt = marked.withColumn("deal", F.when(F.col("hot"), F.col("row_a")).otherwise(F.col("line_a")))
    rest = common.select(F.col("line_a").alias("deal"), F.col("line_b").alias("common_b"))
    hits = dealt.join(rest, (dealt["deal"] == rest["deal"]) & (dealt["line_b"] == rest["common_b"]), "left")
    return (hits.where("hot OR common_b IS NOT NULL").groupBy("row_a", "row_b")
            .agg(F.collect_set("line_a").alias("found")))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                      batches: int = 4) -> DataFrame:
    """One row per input row: id, ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines are compared without surrounding white space and the case of A to Z.  Those that at least
    ``min_docs`` documents have drop out of every document; the others stay as they are, empty ones
    too.  Each row counts as a document, also a repeated one.  A null or empty text is one empty
    line.  ``batches`` is the number of parts in which the documents are added to the runs; it does
    not change the result.  Other columns are ignored.
    """
    docs = docs.select(id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = F.filter(F.transform(F.split(text, "\n", -1), line_key), lambda k: k != "")
    lines = saved(docs.select(*_row_key(id_col, text_col), F.explode(F.array_distinct(F.transform(keys, _hashes))).alias("line"))
                  .select("row_a", "row_b", "line.*"))
    runs = LineRuns(min_docs)
    for i in range(batches):
        runs.add(lines.where(F.pmod("row_a", F.lit(batches)) == i))
    found = _found(lines, saved(runs.common()))

    rows = docs.withColumnsRenamed({id_col: "id", text_col: "text"}).select("id", "text", *_row_key("id", "text"))
    split = rows.join(found, ["row_a", "row_b"], "left").select(
        "id", "found", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    kept = F.when(F.col("found").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~F.array_contains(
        F.col("found"), F.xxhash64(line_key(line)))))
    return (split.withColumn("kept", kept)
            .select(F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join("kept", "\n").alias("kept_text")))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: lines, dropped lines and a digest of the kept text."""
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
