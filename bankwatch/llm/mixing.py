"""Mixing sources to target weights by weighted fair queueing.

Documents queue up per source in a shuffled order, once for every pass over
the corpus. A document's virtual finish time is the number of words its source
has sent by its end, divided by the source's weight. All sources are then
served in order of finish time until the total budget is used up: a source
that runs dry leaves its share to the others, in proportion to their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.llm.common import WORD, frozen, running_totals, small_side, whole_text


def source_targets(sizes: DataFrame, weights: list[float], share: float, passes: int) -> DataFrame:
    """``source, source_size, weight, target`` from ``source, size`` rows.

    The weights repeat over the sources in code point order, null last. A
    target is the source's weight times a common level, at most ``passes``
    times its size; the level is the one that uses up the budget.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sources
                .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
                .withColumn("most", F.col("source_size") * passes))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    used_up = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    # The level rises while sources run dry and falls after the last of them.
    levels = (weighted.withColumn("budget", F.sum("source_size").over(everything) * share)
              .withColumn("level", (F.col("budget") - used_up) / open_weight))
    return levels.select("source", "source_size", "weight", F.least(
        F.col("weight") * F.max("level").over(everything), F.col("most").cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, passes: int = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    ``size`` is the number of words, ``copies`` (0 to ``passes``) how often the
    mix takes the document. The mix holds ``share`` times all words. The order
    within a source comes from the seed, the id and the text, so a rerun takes
    the same documents; rows repeated under one id are taken together. Documents
    without words never use budget. Existing columns of these names are replaced.
    """
    own = ["size", "source_size", "target", "copies"]
    size = F.regexp_count(whole_text(text_column), F.lit(WORD)).cast("long")
    turn = F.xxhash64(F.lit(seed), F.col(id_column), whole_text(text_column))
    source = F.col(source_column).cast("string")
    queued = frozen(docs.select(source.alias("source"), turn.alias("turn"), size.alias("size")))
    targets = frozen(source_targets(queued, weights, share, passes))
    few = small_side(targets)

    lined_up = running_totals(queued, ["source", "turn"], "size").drop("total", "place")
    first = small_side(lined_up.groupBy(F.col("source").alias("_s")).agg(F.min("before").alias("_start")))
    sent = (lined_up.join(first, F.col("source").eqNullSafe(F.col("_s")))
            .select("source", "turn", "size", (F.col("before") - F.col("_start") + F.col("size")).alias("sent")))
    finish = (F.col("sent") + F.col("pass") * F.col("source_size")) / F.col("weight")
    served = (sent.join(few.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
              .withColumn("pass", F.explode(F.lit(list(range(passes)))))
              .select(finish.alias("finish"), "source", "turn", "pass", "size"))
    in_order = running_totals(served, ["finish", "source", "turn", "pass"], "size")
    taken = in_order.where(F.col("before") + F.col("size") / 2 <= F.col("total") / passes * share)
    # A source is served in its own order, so its last turn in each pass says what was taken.
    last = (taken.groupBy("source").agg(*[
        F.max(F.when(F.col("pass") == p, F.col("turn"))).alias(f"_last{p}") for p in range(passes)]))
    plan = small_side(frozen(
        targets.join(last.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
        .select(F.col("source").alias("_source"), "source_size", "target", *[f"_last{p}" for p in range(passes)])))
    copies = sum((F.coalesce((F.col("_turn") <= F.col(f"_last{p}")).cast("int"), F.lit(0)) for p in range(passes)), F.lit(0))
    kept = docs.select(*[c for c in docs.columns if c not in own])
    return (kept.withColumn("size", size).withColumn("_turn", turn)
            .join(plan, source.eqNullSafe(F.col("_source")))
            .withColumn("copies", copies)
            .select(*kept.columns, *own))


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with its own columns."""
    plan = mix_sources(docs.select("*", F.struct("*").alias("_doc")), weights, **options)
    repeated = plan.where("copies > 0").select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("_doc.*")
