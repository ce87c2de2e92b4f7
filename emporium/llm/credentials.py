"""Secret scan that links the parts of multipart credentials.

Assignments, access key ids and long hexadecimal strings are reported wherever they stand.  An
account name, a bare 40-character key or an endpoint alone means little, so these are reported only
when the parts that complement them stand within ``scope`` characters in the same text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.text import bind
from emporium.session import saved

SPANS = "array<struct<start:int,end:int>>"


class Kind(NamedTuple):
    """A pattern, the group whose length must reach ``least``, and the part of a credential it is."""

    name: str
    pattern: str
    group: int
    least: int
    part: str


STRONG = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "secret"),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16, "identifier"),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32, "secret"),
)
WEAK = (
    Kind("account", r"""(?i)\b(?:user|username|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3, "identifier"),
    Kind("key", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, "secret"),
    Kind("endpoint", r"""(?i)\b[a-z][a-z0-9+]*://[^\x00-\x20"'<>]+""", 0, 10, "endpoint"),
)
KINDS = (*STRONG, *WEAK)
#: Parts that must stand in the scope of a weak candidate.
COMPLEMENT = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
SCOPE = 200


def spans(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches as start and end in code points, end exclusive."""
    pattern = F.lit(kind.pattern)

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        new = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= kind.least, F.concat(acc["spans"], new))
                        .otherwise(acc["spans"]).alias("spans"))

    # The text between the matches gives their positions; the last gap has no match.
    matches = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("part"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = bind(matches, lambda m: F.aggregate(F.slice(m, 1, F.size(m) - 1), zero, add, lambda acc: acc["spans"]))
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(SPANS))


def _tagged(kind_of: Kind, **tags: object) -> Column:
    """The spans of one kind as rows of start, the tags and end."""
    values = [F.lit(v).alias(k) for k, v in tags.items()]
    return F.transform(F.col(kind_of.name), lambda s: F.struct(s["start"].alias("start"), *values, s["end"].alias("end")))


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """The weak candidates whose complementary parts are near, as ``(row, linked)`` rows."""
    parts = [_tagged(k, kind=i, part=k.part, weak=k in WEAK) for i, k in enumerate(KINDS)]
    # A text with one part only has nothing to link.
    held = [F.size(k.name) > 0 for k in WEAK]
    several = sum((F.when(F.size(k.name) > 0, 1).otherwise(0) for k in KINDS), F.lit(0)) > 1
    rows = found.where((held[0] | held[1] | held[2]) & several).select("row", F.explode(F.concat(*parts)).alias("p"))
    cell = F.floor(F.col("p.start") / scope)
    weak = rows.where("p.weak").select("row", F.col("p").alias("w"), cell.alias("cell"))
    near = rows.select("row", F.col("p").alias("o"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    pairs = weak.join(near, ["row", "cell"]).where(F.abs(F.col("w.start") - F.col("o.start")) <= scope)
    needed = F.lit(False)
    for part, others in COMPLEMENT.items():
        needed = needed | (F.col("w.part") == part) & (F.size(F.array_except(F.array(*map(F.lit, others)), "parts")) == 0)
    return (pairs.groupBy("row", "w").agg(F.collect_set("o.part").alias("parts")).where(needed)
            .groupBy("row").agg(F.collect_list(F.struct("w.start", "w.kind", "w.end")).alias("linked")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: id, a column of spans for each strong kind, and ``secrets``.

    ``secrets`` has all reported spans, weak ones included, as rows of start, kind (its place in
    KINDS) and end in that order.  Null and empty texts have none; repeated rows are reported
    alike; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The row numbers stay as they are once the rows are saved.
    found = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              *(spans(text, k).alias(k.name) for k in KINDS)))
    strong = F.concat(*(_tagged(k, kind=i) for i, k in enumerate(STRONG)))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return (found.join(_linked(found, scope), "row", "left")
            .withColumn("secrets", F.sort_array(F.concat(strong, F.coalesce("linked", none))))
            .select(F.col("id").alias(id_col), *(k.name for k in STRONG), "secrets"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the strong kinds, a digest of their spans, and all spans."""
    base = F.filter("secrets", lambda s: s["kind"] < len(STRONG))
    return find_secrets(docs).select(
        "doc_id", *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in STRONG),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
