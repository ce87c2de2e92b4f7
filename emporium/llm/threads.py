"""Conversations from messages that quote what they answer.

Quoted lines start with one ``>`` for each level.  The passage of a level is looked up among what
other messages wrote themselves, as a whole and line by line, alone and together with the passages
quoted below it.  So a short passage counts too: what it answers tells it from others like it.  The
message found for the outermost quote is the one answered.  Following the answers up gives the
conversation and the place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.text import bind, boxed, unboxed
from emporium.session import saved

#: A shorter line, such as a greeting, is weak proof unless the passages below it match as well.
TELLING_CHARS = 20
_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t", ""))


def _hashes(*parts: Column) -> Column:
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def passages(text: Column) -> Column:
    """The passages of a text by quote level, each with the hashes of its lines.

    Lines are compared without marks, case and repeated spaces; empty ones are left out.
    """
    def parsed(line: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))
        return F.struct(quote_level(line).alias("level"), F.length(plain).alias("chars"), _hashes(plain).alias("hashes"))

    def by_level(lines: Column) -> Column:
        return F.transform(F.array_sort(F.array_distinct(lines["level"])), lambda level: F.struct(
            level.alias("level"), F.filter(lines, lambda x: x["level"] == level).alias("lines")))

    return bind(F.filter(F.transform(F.split(text, "\n", -1), parsed), lambda x: x["chars"] > 0), by_level)


def passage_keys(messages: DataFrame) -> DataFrame:
    """Rows ``(id, stretch, level, key, whole, chained, telling, n_lines)`` for messages ``(id, stretch, passages)``.

    A key stands for a passage (``whole``) or a line of it, alone or with the passages below it
    (``chained``).  An answer may quote fewer levels than the message it answers, so level 0, what
    the message wrote itself, has a key for each number of passages below.
    """
    below = F.transform(F.slice("passages", F.col("at") + 2, F.size("passages")), lambda p: F.xxhash64(p["lines"]["hashes"]))
    lines = F.array_distinct("passage.lines")
    parts = F.when(F.size("passage.lines") > 1, F.concat(F.array("passage.lines"), F.transform(lines, lambda x: F.array(x)))).otherwise(
        F.array("passage.lines"))
    depths = F.when(F.col("passage.level") == 0, F.sequence(F.lit(0), F.size("below"))).otherwise(
        F.array_distinct(F.array(F.lit(0), F.size("below"))))
    return (messages.select("id", "stretch", "passages", F.posexplode("passages").alias("at", "passage"))
            .select("id", "stretch", "passage", below.alias("below"), F.explode(parts).alias("part"))
            .select("id", "stretch", "passage", "below", "part", F.explode(depths).alias("depth"))
            .select("id", "stretch", "passage.level",
                    _hashes(F.size("part"), F.col("part")["hashes"], F.slice("below", 1, F.col("depth"))).alias("key"),
                    (F.size("part") == F.size("passage.lines")).alias("whole"), (F.col("depth") > 0).alias("chained"),
                    F.exists("part", lambda x: x["chars"] >= TELLING_CHARS).alias("telling"), F.size(lines).alias("n_lines")))


def own_text(text: Column) -> Column:
    """A text without its quoted lines."""
    return F.trim(F.array_join(F.filter(F.split(text, "\n", -1), lambda x: quote_level(x) == 0), "\n"))


def with_latest_author(keys: DataFrame) -> DataFrame:
    """The quoted rows of ``keys`` with ``parent``, the last message before them that wrote the key.

    ``stretch`` rises with the id.  A key is followed within each stretch, and what earlier
    stretches know of it comes as one row, so a key that very many messages share fills no task.
    """
    inside = Window.partitionBy("key", "stretch").orderBy("id", F.col("level") == 0).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    author = F.when(F.col("level") == 0, F.col("id"))
    earlier = (keys.groupBy("key", "stretch").agg(F.max(author).alias("last"))
               .select("key", "stretch", F.max("last").over(before).alias("earlier")))
    return (keys.withColumn("parent", F.max(author).over(inside)).where("level > 0").join(earlier, ["key", "stretch"])
            .withColumn("parent", F.coalesce("parent", "earlier")).where("parent IS NOT NULL"))


def answered(messages: DataFrame) -> DataFrame:
    """Rows ``(id, parent, distance)`` for messages ``(id, text)`` that quote an earlier one.

    ``distance`` is the quote level of the match: above 1 the messages between are missing.  The
    lowest level with a telling or chained match counts, else the lowest whose passage is found
    with all its lines; on it the closest match, then the message with most quoted lines, then the latest.
    Of messages that wrote the same, the last one before the answer is meant.
    """
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (messages.where("id IS NOT NULL").select("id", passages(F.col("text")).alias("passages"))
             .repartitionByRange(tasks, "id").withColumn("stretch", F.spark_partition_id()))
    found = with_latest_author(saved(passage_keys(dealt)))
    votes = found.groupBy("id", "level", "parent").agg(
        F.max(F.col("chained") | F.col("telling")).alias("sure"),
        F.max(F.col("chained").cast("int") * 2 + F.col("whole").cast("int")).alias("closeness"),
        F.max("whole").alias("whole"), F.count_if(~F.col("whole") & ~F.col("chained")).alias("count"),
        F.max("n_lines").alias("n_lines"))
    best = F.max(F.struct("sure", (-F.col("level")).alias("up"), "closeness", "count", "parent"))
    return votes.where("sure OR whole OR count = n_lines").groupBy("id").agg(best.alias("best")).select(
        "id", F.col("best.parent").alias("parent"), (-F.col("best.up")).alias("distance"))


def roots(parents: DataFrame) -> DataFrame:
    """Rows ``(id, root, depth)`` for all answers in ``parents``; each round doubles the steps taken."""
    found = saved(parents.select("id", F.col("parent").alias("root"), F.col("distance").alias("depth")))
    while True:
        above = found.toDF("root", "above", "more")
        further = saved(found.join(above, "root", "left").select(
            "id", F.coalesce("above", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("above").isNotNull().alias("moved")))
        found = further.drop("moved")
        if further.where("moved").isEmpty():
            return found


def build_threads(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``messages`` without quotes in the text, with ``parent_id``, ``thread_id`` and ``depth``.

    Ids rise with time and name a message; rows that repeat an id belong to the same place.
    ``thread_id`` is the id of the first message, which has depth 0 and no parent, as do messages
    that quote nothing known and those without id.  Reading a thread by depth, then id, gives
    each answer after what it answers.  A null text stays null.  Columns of these names are replaced.
    """
    parents = saved(answered(messages.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    places = roots(parents).join(parents.select("id", "parent"), "id").toDF("place_id", "thread_id", "depth", "parent_id")
    rest = [c for c in messages.columns if c not in ("parent_id", "thread_id", "depth")]
    rows = boxed(messages, id=F.col(id_col), text=F.col(text_col)).join(places, F.col("id") == F.col("place_id"), "left")
    return unboxed(rows, rest, **{text_col: own_text(F.col("text"))}, parent_id=F.col("parent_id"),
                   thread_id=F.coalesce("thread_id", "id"), depth=F.coalesce("depth", F.lit(0)))
