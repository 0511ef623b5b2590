"""Activity of a transaction's card in the hour, day and week up to it.

A sliding window over a card's rows costs its length for every row, and puts a
hot card into one task. Here each transaction is counted in when it happens and
out again when it leaves a window, so that a running sum gives what the window
holds. Most cards are summed up where their rows meet after one shuffle. The sums
of a busy card run within one day; what the days before left behind comes from a
table with one row per card and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.operators.sequence import busy_keys, sequence_neighbours

HOUR, DAY, WEEK = 3_600, 86_400, 604_800
AMOUNT = "decimal(24,2)"


def card_velocity_features(fact: DataFrame) -> DataFrame:
    """One row per transaction with its card's counts and spend in windows that end with it.

    A window of length L at time t holds the card's rows later than t - L and
    not later than t, rows of the same second included. A row without a card
    has only itself in its windows.
    """
    one, reject = F.lit(1).cast("bigint"), (F.col("oper_result").eqNullSafe("REJECT")).cast("bigint")
    spent = F.coalesce(F.when(F.col("oper_result") == "SUCCESS", F.col("amt")), F.lit(0))
    used = F.col("terminal").isNotNull().cast("bigint")
    # What each measure adds up, and the kind of event that takes it out again (see ``events_of``).
    measures = {"txns_1h": (one, 1), "txns_24h": (one, 2), "txns_7d": (one, 3), "rejects_1h": (reject, 1),
                "success_amt_24h": (spent, 2), "success_amt_7d": (spent, 3), "terminals_24h": (used, 4)}
    names = [*measures]
    own = ["trans_id", "card_num", "trans_date"]

    alone = fact.where(F.col("card_num").isNull()).select(
        *own, *[value.cast(AMOUNT if "amt" in name else "bigint").alias(name) for name, (value, _) in measures.items()])

    # Not as a Unix timestamp, which would depend on the session's time zone.
    second = (F.unix_date(F.to_date("trans_date")).cast("bigint") * DAY + F.hour("trans_date") * HOUR
              + F.minute("trans_date") * 60 + F.second("trans_date"))
    carded = fact.where(F.col("card_num").isNotNull()).select("*", second.alias("_at"), F.struct(
        "card_num", "terminal").alias("_pair"))
    carded = (carded.select(*own, "amt", "oper_result", "terminal", "_at", "_pair")
              .join(busy_keys(fact, "card_num"), F.col("card_num") == F.col("_busy"), "left"))
    # A terminal counts until a day has passed or the card uses it again.
    in_turn = ["trans_date", "trans_id"]
    again = F.lead("_at").over(Window.partitionBy("card_num", "terminal").orderBy(*in_turn))
    usual = carded.where("_busy is null").drop("_pair").repartition("card_num").withColumn("next__at", again)
    hot = sequence_neighbours(carded.where("_busy is not null"), "_pair", in_turn, F.to_date("trans_date"), [], 0, ["_at"])

    def events_of(rows: DataFrame) -> DataFrame:
        """Narrow rows, since there are five for each transaction: when it counts in, when it goes, and its values."""
        times = [F.col("_at"), *[F.col("_at") + length for length in (HOUR, DAY, WEEK)], F.least(F.col("_at") + DAY, F.col("next__at"))]
        at = F.explode(F.array(*[F.struct(time.alias("at"), F.lit(kind).alias("kind")) for kind, time in enumerate(times)]))
        return rows.select("*", at.alias("e")).select(
            *[F.when(F.col("e.kind") == 0, F.col(c)).alias(c) if c != "card_num" else F.col(c) for c in own],
            "e.*", "oper_result", "amt", "terminal")

    def sums(window=None) -> list:
        found = []
        for name, (value, gone) in measures.items():
            total = F.sum(F.when(F.col("kind") == 0, value).when(F.col("kind") == gone, -value).otherwise(F.lit(0)))
            found.append((total if window is None else total.over(window)).cast(AMOUNT if "amt" in name else "bigint").alias(name))
        return found

    so_far = Window.partitionBy("card_num").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    summed = events_of(usual).select(*own, *sums(so_far)).where("trans_id is not null")

    events = events_of(hot).withColumn("_day", F.floor(F.col("at") / DAY))
    within = Window.partitionBy("card_num", "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("card_num").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    running = events.select(*own, "_day", *sums(within)).where("trans_id is not null")
    left_over = (events.groupBy("card_num", "_day").agg(*sums())
                 .select("card_num", "_day", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}") for n in names]))
    total = [(F.col(n) + F.col(f"_{n}")).cast(AMOUNT if "amt" in n else "bigint").alias(n) for n in names]
    return running.join(left_over, ["card_num", "_day"]).select(*own, *total).unionByName(summed).unionByName(alone)
