"""Operational summaries over the facts, histories and enriched transactions.

All are single ``groupBy`` aggregations (Spark combines them map-side before
the shuffle, so a hot card or terminal still ships one partial row per task)
or joins of small per-key aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions.scalars import OPEN_END, full_name
from bankwatch.operators.scd2 import live_rows

def _zero_amount():
    return F.lit(0).cast("decimal(24,2)")


def _is_reject():
    return F.col("oper_result") == "REJECT"


def _success_amount():
    return F.when(F.col("oper_result") == "SUCCESS", F.col("amt"))


def card_daily_activity(fact: DataFrame) -> DataFrame:
    """Per card and day: transactions, declines, successful spend, largest amount."""
    return (fact.where(F.col("card_num").isNotNull())
            .groupBy("card_num", F.to_date("trans_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count(F.when(_is_reject(), 1)).alias("rejects"),
                 F.coalesce(F.sum(_success_amount()), _zero_amount()).cast("decimal(24,2)")
                 .alias("success_amt"),
                 F.max("amt").alias("max_amt")))


def terminal_daily_load(fact: DataFrame) -> DataFrame:
    """Per terminal and day: transactions, distinct cards, total amount."""
    return (fact.where(F.col("terminal").isNotNull())
            .groupBy("terminal", F.to_date("trans_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.countDistinct("card_num").alias("cards"),
                 F.sum("amt").cast("decimal(24,2)").alias("amount")))


def reject_rate_by_terminal_type(enriched: DataFrame) -> DataFrame:
    """Decline share per terminal type (of the version valid that day) and operation type."""
    return (enriched.groupBy("terminal_type", "oper_type")
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count(F.when(_is_reject(), 1)).alias("rejects"))
            .withColumn("reject_share", F.col("rejects") / F.col("txns")))


def client_daily_spend(enriched: DataFrame) -> DataFrame:
    """Per client and day: transactions, declines, successful spend, distinct cards."""
    return (enriched.where(F.col("client_id").isNotNull())
            .groupBy("client_id", F.to_date("trans_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count(F.when(_is_reject(), 1)).alias("rejects"),
                 F.coalesce(F.sum(_success_amount()), _zero_amount()).cast("decimal(24,2)")
                 .alias("spend"),
                 F.countDistinct("card_num").alias("cards")))


def card_multi_city_days(enriched: DataFrame, min_cities: int = 3) -> DataFrame:
    """Cards used in at least ``min_cities`` cities on one day."""
    return (enriched.where(F.col("card_num").isNotNull() & F.col("terminal_city").isNotNull())
            .groupBy("card_num", F.to_date("trans_date").alias("day"))
            .agg(F.countDistinct("terminal_city").alias("cities"),
                 F.count(F.lit(1)).alias("txns"))
            .where(F.col("cities") >= min_cities))


def late_transaction_lines(accepted: DataFrame) -> DataFrame:
    """Per file, accepted lines dated before the file's day and the largest delay in days."""
    late = accepted.where(F.to_date("trans_date") < F.col("update_dt"))
    return (late.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.max(F.datediff("update_dt", F.to_date("trans_date"))).alias("max_days_late")))


def resent_transaction_ids(accepted: DataFrame, fact: DataFrame) -> DataFrame:
    """Ids sent with at least two different contents, and which version the fact kept."""
    content = F.struct("trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal")
    variants = (accepted.groupBy("trans_id")
                .agg(F.countDistinct(content).alias("variants"),
                     F.countDistinct("file_name").alias("files"))
                .where(F.col("variants") >= 2))
    kept = fact.select("trans_id", F.col("amt").alias("kept_amt"),
                       F.col("file_name").alias("kept_file"))
    return variants.join(kept, "trans_id", "left").select(
        "trans_id", "variants", "files", "kept_amt", "kept_file")


def duplicate_transaction_lines(raw: DataFrame) -> DataFrame:
    """Per file, exact repeated lines: extra copies and distinct repeated lines."""
    cols = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type",
            "oper_result", "terminal", "file_name"]
    per_line = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (per_line.groupBy("file_name")
            .agg((F.sum("n") - F.count(F.lit(1))).alias("extra_lines"),
                 F.count(F.when(F.col("n") > 1, 1)).alias("groups"))
            .where(F.col("extra_lines") > 0))


def load_reconciliation(checked: DataFrame, fact: DataFrame) -> DataFrame:
    """Per transaction file: lines read, accepted, quarantined, inserted and skipped."""
    per_file = (checked.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined")))
    inserted = fact.groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted"))
    out = per_file.join(inserted, "file_name", "left").withColumn(
        "inserted", F.coalesce("inserted", F.lit(0)).cast("bigint"))
    return out.select("file_name", "lines", "accepted", "quarantined", "inserted",
                      (F.col("accepted") - F.col("inserted")).alias("skipped"))


def _known(history: DataFrame, key: str) -> DataFrame:
    return history.select(F.col(key).alias("_k")).distinct()


def _orphans(name: str, refs: DataFrame, col: str, known: DataFrame) -> DataFrame:
    missing = (refs.where(F.col(col).isNotNull())
               .join(known, F.col(col) == F.col("_k"), "left_anti"))
    return missing.agg(F.count(F.lit(1)).alias("rows"),
                       F.countDistinct(col).alias("keys")).select(
        F.lit(name).alias("check"), "rows", "keys")


def orphan_references(fact: DataFrame, terminals: DataFrame, cards: DataFrame,
                      accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """References to keys that appear in no version of the target history."""
    return (_orphans("txn_card", fact, "card_num", _known(cards, "card_num"))
            .unionByName(_orphans("txn_terminal", fact, "terminal",
                                  _known(terminals, "terminal_id")))
            .unionByName(_orphans("card_account", cards, "account_num",
                                  _known(accounts, "account_num")))
            .unionByName(_orphans("account_client", accounts, "client",
                                  _known(clients, "client_id"))))


def blacklist_unmatched_passports(blacklist: DataFrame, clients: DataFrame) -> DataFrame:
    """Blacklisted passports matching no client version, flagged when they match
    once all spaces are removed from both sides."""
    exact = clients.select(F.col("passport_num").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    unmatched = blacklist.join(exact, F.col("passport_num") == F.col("_p"), "left_anti")
    squeezed = (clients.select(F.replace("passport_num", F.lit(" "), F.lit("")).alias("_s"))
                .where(F.col("_s").isNotNull()).distinct())
    joined = unmatched.join(
        squeezed, F.replace("passport_num", F.lit(" "), F.lit("")) == F.col("_s"), "left")
    return joined.select("passport_num", "entry_dt", F.col("_s").isNotNull().alias("space_match"))


def _with_letters_left_out(text: Column, most: int) -> Column:
    """All texts that result from leaving out up to ``most`` characters, each once."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def blacklist_misspelt_passports(blacklist: DataFrame, clients: DataFrame, most: int = 2) -> DataFrame:
    """Clients behind blacklisted passports that match nobody, allowing for up to ``most`` typing errors.

    Two numbers within that edit distance become equal once each lacks up to
    ``most`` of its characters, so they meet in a join of such shortened
    numbers instead of being compared all with all. The distance of those that
    meet is then measured. Spaces do not count; former passports do.
    """
    def squeezed(column: str) -> Column:
        return F.replace(column, F.lit(" "), F.lit(""))

    unmatched = blacklist_unmatched_passports(blacklist, clients).where("not space_match").select(
        "passport_num", "entry_dt", squeezed("passport_num").alias("_listed"))
    known = (clients.where(F.col("passport_num").isNotNull())
             .select("client_id", F.col("passport_num").alias("client_passport"), squeezed("passport_num").alias("_own")).distinct())
    left = unmatched.withColumn("_short", F.explode(_with_letters_left_out(F.col("_listed"), most)))
    # Numbers that several clients had are shortened once.
    right = known.select("_own").distinct().withColumn("_short", F.explode(_with_letters_left_out(F.col("_own"), most)))
    distance = F.levenshtein("_listed", "_own")
    near = (left.join(right, "_short").select("passport_num", "entry_dt", "_own", distance.alias("distance"))
            .where(F.col("distance").between(1, most)).distinct())
    return near.join(known, "_own").select("passport_num", "entry_dt", "client_id", "client_passport", "distance")


def current_card_owner(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Who owns each live card now, from the live versions of card, account and client."""
    c = live_rows(cards).select("card_num", "account_num")
    a = live_rows(accounts).select(F.col("account_num").alias("a_num"),
                                   F.col("valid_to").alias("account_valid_to"),
                                   F.col("client").alias("client_id"))
    cl = live_rows(clients).select(
        F.col("client_id").alias("l_id"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "passport_num", "phone")
    out = (c.join(a, F.col("account_num") == F.col("a_num"), "left")
           .join(cl, F.col("client_id") == F.col("l_id"), "left"))
    return out.select("card_num", "account_num", "account_valid_to", "client_id",
                      "fio", "passport_num", "phone")


def passport_expiry_watchlist(clients: DataFrame, as_of: _dt.date, days: int = 30) -> DataFrame:
    """Live clients whose passport expires within ``days`` days of ``as_of`` (inclusive)."""
    a = F.lit(as_of)
    live = live_rows(clients).where(F.col("passport_valid_to").between(a, F.date_add(a, days)))
    return live.select("client_id", "passport_num", "passport_valid_to",
                       F.datediff("passport_valid_to", a).alias("days_left"))


def contract_expiry_watchlist(accounts: DataFrame, cards: DataFrame, as_of: _dt.date,
                              days: int = 60) -> DataFrame:
    """Live accounts whose contract ends within ``days`` days of ``as_of``, with live cards."""
    a = F.lit(as_of)
    ending = live_rows(accounts).where(F.col("valid_to").between(a, F.date_add(a, days)))
    card_counts = (live_rows(cards).groupBy(F.col("account_num").alias("c_acc"))
                   .agg(F.count(F.lit(1)).alias("live_cards")))
    out = ending.join(card_counts, F.col("account_num") == F.col("c_acc"), "left")
    return out.select("account_num", "client", "valid_to",
                      F.datediff("valid_to", a).alias("days_left"),
                      F.coalesce("live_cards", F.lit(0)).cast("bigint").alias("live_cards"))


def terminal_relocations(terminals: DataFrame) -> DataFrame:
    """Consecutive live versions of a terminal whose city differs (exact text, nulls count)."""
    live = terminals.where(F.col("deleted_flg") == "0")
    w = Window.partitionBy("terminal_id").orderBy("start_dt")
    paired = live.select("terminal_id", "start_dt", "terminal_city",
                         F.lag("terminal_city").over(w).alias("from_city"),
                         F.lag("start_dt").over(w).alias("prev_start"))
    moved = paired.where(F.col("prev_start").isNotNull()
                         & ~F.col("from_city").eqNullSafe(F.col("terminal_city")))
    return moved.select("terminal_id", F.col("start_dt").alias("moved_on"), "from_city",
                        F.col("terminal_city").alias("to_city"))


def terminals_as_of(terminals: DataFrame, as_of: _dt.date) -> DataFrame:
    """The terminal directory on ``as_of``: live versions valid that day."""
    a = F.lit(as_of)
    valid = terminals.where((F.col("start_dt") <= a) & (F.col("end_dt") >= a)
                            & (F.col("deleted_flg") == "0"))
    return valid.select("terminal_id", "terminal_type", "terminal_city", "terminal_address")


def history_integrity(history: DataFrame, entity: str, key: str) -> DataFrame:
    """Counts of keys, versions, open and live rows, and keys breaking the type-2 laws.

    A key is bad when it does not have exactly one open row, or when its
    versions sorted by start overlap, leave a gap, or end before they start.
    """
    w = Window.partitionBy(key).orderBy("start_dt", "end_dt")
    rows = history.select(
        key, "start_dt", "end_dt", "deleted_flg",
        F.lag("end_dt").over(w).alias("prev_end"))
    broken = ((F.col("end_dt") < F.col("start_dt"))
              | (F.col("prev_end").isNotNull()
                 & (F.date_add("prev_end", 1) != F.col("start_dt"))))
    is_open = F.col("end_dt") == F.lit(OPEN_END)
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(is_open, 1)).alias("open_rows"),
        F.count(F.when(is_open & (F.col("deleted_flg") == "0"), 1)).alias("live_rows"),
        F.max(broken.cast("int")).alias("broken"))
    bad = (F.col("open_rows") != 1) | (F.col("broken") == 1)
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce(F.sum("open_rows"), F.lit(0)).cast("bigint").alias("open_rows"),
        F.coalesce(F.sum("live_rows"), F.lit(0)).cast("bigint").alias("live_rows"),
        F.count(F.when(bad, 1)).alias("bad_keys"),
    ).select(F.lit(entity).alias("entity"), "keys", "versions", "open_rows", "live_rows",
             "bad_keys")


def approx_distinct_cards_per_terminal(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per terminal."""
    return (fact.where(F.col("terminal").isNotNull())
            .groupBy("terminal")
            .agg(F.approx_count_distinct("card_num", rsd).cast("double").alias("approx_cards")))


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per operation type."""
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("oper_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("oper_type", "rows",
                      *[F.col("q")[i].cast("double").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_terminals(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Terminals above ``share`` of all transactions, with their counts.

    Counts are exact (a map-side-combined ``groupBy``); the total adds them up in
    a scalar subquery that reuses their shuffle, so the fact is read once.
    """
    counts = fact.groupBy("terminal").agg(F.count(F.lit(1)).alias("txns"))
    total = counts.agg(F.sum("txns").alias("n"))
    # One condition over both columns: a filter on the terminal alone would move below the
    # counts and make them differ from those of the total.
    known = F.when(F.col("terminal").isNotNull(), F.col("txns"))
    return (counts.where(known > F.lit(share) * total.scalar())
            .select("terminal", F.col("txns").cast("double").alias("approx_txns")))


def quarantine_reasons_by_file(quarantined: DataFrame) -> DataFrame:
    """Rejected transaction lines per file and reason."""
    return quarantined.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def card_account_moves(cards: DataFrame) -> DataFrame:
    """Moves of a card to another account, from consecutive live versions of its history."""
    live = cards.where(F.col("deleted_flg") == "0")
    w = Window.partitionBy("card_num").orderBy("start_dt")
    paired = live.select("card_num", "start_dt", "account_num",
                         F.lag("account_num").over(w).alias("from_account"),
                         F.lag("start_dt").over(w).alias("prev_start"))
    moved = paired.where(F.col("prev_start").isNotNull()
                         & ~F.col("from_account").eqNullSafe(F.col("account_num")))
    return moved.select("card_num", F.col("start_dt").alias("moved_on"), "from_account",
                        F.col("account_num").alias("to_account"))
