"""Conversations from messages that quote each other, in DataFrame functions only.

Lines that start with ``>`` are quotes, one level for each ``>``. Every quoted
passage is looked up as a whole, by a hash of its normalised lines, in what
messages of the same thread wrote themselves; the latest earlier message that
holds it is the one quoted. For quotes that were shortened or changed, the
latest writers of their single lines are compared by how many of them they
wrote. A message replies to the one it quotes at the
outermost level. Following the replies back gives each conversation's first
message, and its messages in order of reply without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.llm.common import SPACES, frozen, running_totals, whole_text, written

QUOTE = r"^[ \t]*(?:>[ \t]*)+"
# The line that mail programs put before a quote.
ATTRIBUTION = r"^(?i:on|am|le|el) .*(?i:wrote|schrieb|écrit|escribió) ?:\s*$"

# Checksums of passages are kept below this prime, so that their products fit a long.
PRIME = (1 << 31) - 1


def own_words(text: Column) -> Column:
    """The text without quoted lines and, if it has any, without attribution lines."""
    lines = F.split(text, "\r?\n")
    plain = F.filter(lines, lambda line: ~line.rlike(QUOTE))
    quotes = F.size(plain) < F.size(lines)
    return F.trim(F.array_join(F.filter(plain, lambda line: ~(quotes & line.rlike(ATTRIBUTION))), "\n"))


def _lines(messages: DataFrame) -> DataFrame:
    """The lines that are not blank, each with its passage and the passage's checksums up to it.

    A passage is a run of lines of one quote level; a message's own lines are
    one passage, whatever it quotes between them. ``at`` counts a passage's
    lines from 1, ``first`` is the hash of the first one, ``sum`` adds up the
    lines' parts and ``turns`` the parts times ``at``, so that order counts.
    """
    every = messages.select("thread", "message", F.posexplode(F.split("text", "\r?\n")).alias("_pos", "_line"))
    marks = F.regexp_extract("_line", QUOTE, 0)
    words = F.lower(F.trim(F.regexp_replace(F.regexp_replace("_line", QUOTE, ""), SPACES, " ")))
    levels = every.select("thread", "message", "_pos", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                          F.when(words != "", F.xxhash64(words)).alias("line"))
    whole = Window.partitionBy("thread", "message").orderBy("_pos")
    new = F.coalesce((F.col("level") != F.lag("level").over(whole)).cast("int"), F.lit(0))
    runs = (levels.withColumn("_new", new)
            .withColumn("passage", F.when(F.col("level") == 0, F.lit(-1)).otherwise(F.sum("_new").over(whole)))
            .where(F.col("line").isNotNull()).withColumn("part", F.pmod("line", F.lit(PRIME))))
    inside = Window.partitionBy("thread", "message", "passage").orderBy("_pos")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (runs.withColumn("at", F.row_number().over(inside).cast("long"))
            .withColumn("first", F.first("line").over(so_far))
            .withColumn("sum", F.sum("part").over(so_far))
            .withColumn("turns", F.sum(F.pmod(F.col("at") * F.col("part"), F.lit(PRIME))).over(so_far))
            .withColumn("last", F.lead("at").over(inside).isNull())
            .drop("_pos", "_new"))


def _written(own: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where messages wrote as many lines, from the same first line on, as a ``wanted`` passage has."""
    starts = own.join(wanted, ["thread", "first"]).select(
        "thread", "message", "first", "size", F.col("at").alias("_start"), (F.col("at") + F.col("size") - 1).alias("at"),
        (F.col("sum") - F.col("part")).alias("_sum"),
        (F.col("turns") - F.pmod(F.col("at") * F.col("part"), F.lit(PRIME))).alias("_turns"))
    both = starts.join(own.select("thread", "message", "at", "sum", "turns"), ["thread", "message", "at"])
    total = F.pmod(F.col("sum") - F.col("_sum"), F.lit(PRIME))
    return both.select("thread", "message", "first", "size", total.alias("sum"), F.pmod(
        F.col("turns") - F.col("_turns") - F.pmod((F.col("_start") - 1) * total, F.lit(PRIME)), F.lit(PRIME)).alias("turns"))


def replies(messages: DataFrame) -> DataFrame:
    """``thread, message, parent``: the earlier message that each message quotes, if one is found."""
    lines = frozen(_lines(messages))
    own, quoted = lines.where("level = 0").withColumn("first", F.col("line")), lines.where("level > 0")
    passage = ["thread", "first", "size", "sum", "turns"]

    def single(rows: DataFrame) -> DataFrame:
        return rows.select("thread", "message", "level", F.col("line").alias("first"), F.lit(1).cast("long").alias("size"),
                           F.col("part").alias("sum"), F.col("part").alias("turns"))

    long = quoted.where("last and at > 1").select(
        "thread", "message", "level", "first", F.col("at").alias("size"),
        F.pmod("sum", F.lit(PRIME)).alias("sum"), F.pmod("turns", F.lit(PRIME)).alias("turns"))
    written = _written(own, long.select("thread", "first", "size").distinct()).withColumn("level", F.lit(0))
    # Level 0 marks writers. Of one message's rows they come last, so that no message quotes itself.
    met = single(lines).unionByName(long).unionByName(written)
    earlier = Window.partitionBy(*passage).orderBy("message", F.col("level").desc()).rowsBetween(Window.unboundedPreceding, 0)
    writer = F.last(F.when(F.col("level") == 0, F.col("message")), ignorenulls=True).over(earlier)
    found = met.withColumn("parent", writer).where("level > 0 and parent is not null")
    each = ["thread", "message", "level"]
    candidates = found.groupBy(*each, "parent").agg(
        F.sum(F.when(F.col("size") > 1, F.col("size")).otherwise(0)).alias("_together"))
    # All quoted lines count for a candidate that wrote them, also those with a later writer.
    wrote = own.select("thread", F.col("message").alias("parent"), "line").distinct()
    held = (candidates.join(quoted.select(*each, "line"), each).join(wrote, ["thread", "parent", "line"])
            .groupBy(*each, "parent", "_together").agg(F.count(F.lit(1)).alias("_lines")))
    return held.groupBy("thread", "message").agg(
        F.max_by("parent", F.struct(-F.col("level"), F.col("_together"), F.col("_lines"), F.col("parent"))).alias("parent"))


def build_conversations(messages: DataFrame, thread_column: str = "conv_id", turn_column: str = "turn",
                        text_column: str = "text") -> DataFrame:
    """Every message in its conversation's reply order, without quotes.

    Columns: the input's, with ``text`` reduced to the message's own words,
    and ``first_turn`` (the turn that opened the conversation), ``reply_to``
    (the turn it answers, or null), ``depth`` (replies before it) and
    ``position`` (0, 1, ... by depth, then turn). Rows repeated exactly count
    once. A missing turn sorts first, null text is empty, and a message whose
    quotes are found nowhere opens a conversation of its own, as does every
    message without a thread. No messages give
    no rows. Input columns with the names of new ones are replaced.
    """
    new = ["first_turn", "reply_to", "depth", "position"]
    kept = [c for c in messages.columns if c not in new]
    # Read three times below: once written, the messages are not put together again for each.
    rows = written(messages.select(*kept).dropDuplicates().withColumns({
        "_thread": F.coalesce(F.concat(F.lit("="), F.col(thread_column).cast("string")), F.xxhash64(*kept).cast("string")),
        "_message": F.struct(F.coalesce(F.col(turn_column).cast("long"), F.lit(-1)).alias("turn"),
                             F.xxhash64(*kept).alias("hash"))}), "messages")
    texts = rows.select(F.col("_thread").alias("thread"), F.col("_message").alias("message"),
                        whole_text(text_column).alias("text"))
    linked = texts.select("thread", "message").join(replies(texts), ["thread", "message"], "left")
    tree = frozen(linked.select("thread", "message", "parent", F.coalesce("parent", "message").alias("root"),
                                F.col("parent").isNotNull().cast("int").alias("depth")))
    while True:
        # Each round doubles the number of replies that are followed back.
        above = tree.select("thread", F.col("message").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        step = frozen(tree.join(above, ["thread", "root"]).select(
            "thread", "message", "parent", F.col("_root").alias("root"), (F.col("depth") + F.col("_depth")).alias("depth"),
            (F.col("_depth") > 0).alias("_moved")))
        tree = step.drop("_moved")
        if step.where("_moved").isEmpty():
            break
    order = ["thread", "root", "depth", "message"]
    placed = frozen(running_totals(tree.withColumn("_one", F.lit(1)), order, "_one"))
    first = placed.groupBy("thread", "root").agg(F.min("place").alias("_first"))
    found = placed.join(first, ["thread", "root"]).select(
        F.col("thread").alias("_thread"), F.col("message").alias("_message"), F.col("root.turn").alias("first_turn"),
        F.col("parent.turn").alias("reply_to"), "depth", (F.col("place") - F.col("_first")).alias("position"))
    own = own_words(whole_text(text_column))
    return rows.join(found, ["_thread", "_message"]).withColumn(text_column, own).select(*kept, *new)
