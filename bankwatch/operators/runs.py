"""Gaps-and-islands over card sequences: activity sessions and runs of declines.

Both build on ``sequence_neighbours`` (chunked by day, so no card's whole
history lands in one task). A row opens a session or run from its own and its
previous row's values; every row then needs the latest opener at or before
it. Inside a day that is a running ``last(..., ignorenulls)``; rows before a
day's first opener inherit the last opener of earlier days through a
per-(card, day) table, which is one row per card and day. Sessions and runs
are then plain ``groupBy`` aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions.scalars import minutes_between
from bankwatch.operators.features import SEQUENCE_ORDER, card_day
from bankwatch.operators.sequence import sequence_neighbours


def _carry_opener(rows: DataFrame, opener: Column, out: str) -> DataFrame:
    """Add ``out``: the latest non-null ``opener`` at or before each row of its card."""
    rows = rows.withColumn("_day", card_day()).withColumn("_open", opener)
    in_day = (Window.partitionBy("card_num", "_day").orderBy(*SEQUENCE_ORDER)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_carry", F.last("_open", ignorenulls=True).over(in_day))
    per_day = rows.groupBy("card_num", "_day").agg(F.max("_open").alias("_day_last"))
    earlier = Window.partitionBy("card_num").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_day.select("card_num", "_day",
                             F.last("_day_last", ignorenulls=True).over(earlier).alias("_inherit"))
    rows = rows.join(per_day, ["card_num", "_day"], "left")
    return rows.withColumn(out, F.coalesce("_carry", "_inherit")).drop(
        "_day", "_open", "_carry", "_inherit")


def card_activity_sessions(enriched: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of each card: a new one starts after more than ``gap_minutes`` of silence."""
    rows = enriched.where(F.col("card_num").isNotNull()).select(
        "card_num", "trans_id", "trans_date", "oper_result", "terminal_city")
    rows = sequence_neighbours(rows, key="card_num", order=SEQUENCE_ORDER, chunk=card_day(),
                               prev_cols=["trans_date"], n_prev=1, next_cols=[])
    starts = (F.col("prev_trans_date_1").isNull()
              | (minutes_between("prev_trans_date_1", "trans_date") > F.lit(gap_minutes)))
    rows = _carry_opener(rows, F.when(starts, F.col("trans_date")), "session_start")
    return rows.groupBy("card_num", "session_start").agg(
        F.max("trans_date").alias("session_end"),
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("rejects"),
        F.countDistinct("terminal_city").alias("cities"),
    ).select("card_num", "session_start", "session_end", "txns", "rejects", "cities")


def probing_decline_runs(fact: DataFrame, min_rejects: int = 3) -> DataFrame:
    """Maximal runs of consecutive declines per card with at least ``min_rejects`` rows."""
    rows = fact.where(F.col("card_num").isNotNull()).select(
        "card_num", "trans_id", "trans_date", "amt", "oper_result")
    rows = sequence_neighbours(rows, key="card_num", order=SEQUENCE_ORDER, chunk=card_day(),
                               prev_cols=["oper_result", "amt"], n_prev=1,
                               next_cols=["oper_result", "trans_id"])
    reject = F.col("oper_result") == "REJECT"
    prev_reject = F.coalesce(F.col("prev_oper_result_1") == "REJECT", F.lit(False))
    opens = F.coalesce(reject, F.lit(False)) & ~prev_reject
    rows = _carry_opener(rows, F.when(opens, F.struct("trans_date", "trans_id")), "run")
    in_run = rows.where(reject)
    next_reject = F.coalesce(F.col("next_oper_result") == "REJECT", F.lit(False))
    is_end = ~next_reject
    succeeded = F.col("next_trans_id").isNotNull() & F.coalesce(
        F.col("next_oper_result") == "SUCCESS", F.lit(False))
    falling = F.when(prev_reject, F.col("amt") < F.col("prev_amt_1"))
    runs = in_run.groupBy("card_num", "run").agg(
        F.max("trans_date").alias("run_end"),
        F.count(F.lit(1)).alias("rejects"),
        F.coalesce(F.bool_and(falling), F.lit(True)).alias("falling"),
        F.coalesce(F.max(F.when(is_end, succeeded)), F.lit(False)).alias("ended_in_success"),
    )
    runs = runs.where(F.col("rejects") >= min_rejects)
    return runs.select(
        "card_num", F.col("run.trans_date").alias("run_start"), "run_end", "rejects",
        "falling", "ended_in_success",
        minutes_between("run.trans_date", "run_end").alias("minutes"))
