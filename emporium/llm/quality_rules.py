"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a Spark expression over the text, so the filter is a single pass without a
shuffle.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.text import SPACES, bind, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8  # a power of two

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with", "on", "are", "be", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "en", "est", "pour", "dans", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "auf", "ist", "ein", "eine", "dem", "nicht",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "una", "no", "lo",
)


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; ``None`` leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# The first two rows are hard limits; the others tell prose from lists, markup and noise.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("repeat_share", high=0.30),
)
RULES = (
    Rule("mean_word_length", low=2, high=20),
    Rule("symbol_ratio", high=0.10),
    Rule("stop_word_share", low=0.02),
    Rule("dup_line_share", high=0.50),
    Rule("doubled_word_share", high=0.20),
)


def _repeated(w: Column) -> Column:
    """Words inside a window of REPEAT_WINDOW words that occurs at least twice in the text.

    Windows are compared by a 64-bit hash of their words.
    """
    k = REPEAT_WINDOW

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(ranked, lambda r: F.filter(
            r, lambda x, j: F.coalesce(F.get(r, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(r, j + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda acc, i: F.struct(
            (acc["total"] + i + k - F.greatest(i, acc["end"])).alias("total"), (i + k).alias("end")),
            lambda acc: acc["total"])

    def paired(hashes: Column, width: int) -> Column:
        """Hashes of ``width`` words joined into hashes of twice as many."""
        return bind(hashes, lambda h: F.transform(
            F.slice(h, 1, F.size(h) - width), lambda x, i: F.xxhash64(x, F.get(h, i + width))))

    hashes, width = F.transform(w, lambda x: F.xxhash64(x)), 1
    while width < k:
        hashes = paired(hashes, width)
        width *= 2
    count = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(w) > k, count).otherwise(0)


def _counts(text: Column) -> Column:
    """The raw counts of one text as a struct."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bind(lines, F.size).cast("long").alias("n_lines"),
        _repeated(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words(F.lower(text)), lambda x: x.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_doubled_words")))


def _measures() -> dict[str, Column]:
    """What the threshold table can refer to, over the columns of ``_counts``."""
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "n_words": F.col("n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
    }


def _broken(rules: Sequence[Rule]) -> Column:
    """The names of the measures outside their limits, in table order."""
    measures = _measures()
    checks = []
    for rule in rules:
        value = measures[rule.measure]
        low = F.lit(False) if rule.low is None else value < rule.low
        high = F.lit(False) if rule.high is None else value > rule.high
        checks.append(F.when(low | high, F.lit(rule.measure)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  base_rules: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per input row: the id, the counts, the broken rules and the verdict.

    ``base_failed`` tells whether a base rule is broken, ``kept`` whether no rule is.  Null and
    empty texts have no words, so they fail the default base rules.  Repeated rows are judged
    alike; other columns are ignored.
    """
    counted = docs.select(F.col(id_col), _counts(F.coalesce(F.col(text_col), F.lit(""))).alias("c"))
    return (counted.select(id_col, "c.*")
            .withColumn("broken_rules", F.concat(_broken(base_rules), _broken(rules)))
            .withColumn("base_failed", F.size(_broken(base_rules)) > 0)
            .withColumn("kept", F.size("broken_rules") == 0)
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_stop_words", "n_doubled_words", "n_lines", "broken_rules"))
