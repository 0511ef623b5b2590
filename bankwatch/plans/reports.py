"""Fraud reports composed from a warehouse state.

``report_for_day`` builds one day's report without windowing the whole
transaction history: a day's rows only need, per card, the last three rows
before the day and the first row after it. Those are found with top-k windows
per card, which Spark limits per partition before the shuffle, so the window
and the enrichment only see the day's rows plus at most four rows per card. The result equals the
feature view over all loaded rows filtered to the day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions.scalars import minutes_between
from bankwatch.operators.enrich import enrich_all_versions, enrich_point_in_time, with_terminal
from bankwatch.operators.features import SEQUENCE_ORDER, fraud_feature_view
from bankwatch.operators.rules import (
    amount_probing,
    expired_passport,
    invalid_contract,
    label_rules,
    report_rows,
)
from bankwatch.operators.sequence import busy_keys, sequence_neighbours, stored_busy_keys
from bankwatch.plans.state import WarehouseState


def enriched(state: WarehouseState, fact: DataFrame | None = None) -> DataFrame:
    """Point-in-time enrichment of the state's fact (or of the given fact rows)."""
    return enrich_point_in_time(state.transactions if fact is None else fact, *state.dims())


def at_terminals(state: WarehouseState) -> DataFrame:
    """The state's fact with the terminals' type and city, for jobs that need no client."""
    return with_terminal(state.transactions, state.terminals)


def enriched_by_card(state: WarehouseState, fact: DataFrame | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Like ``enriched``, laid out for the feature view: each card in one task, busy ones by day.

    ``counted`` holds the rows that decide which cards are busy, by default all.
    """
    fact = state.transactions if fact is None else fact
    counted = fact if counted is None else counted
    # A stored fact has its partition column; any other one would be loaded once more to be counted.
    find = stored_busy_keys if "trans_day" in counted.columns else busy_keys
    return enrich_point_in_time(fact, *state.dims(), busy=find(counted, "card_num"))


def features(state: WarehouseState, fact: DataFrame | None = None, counted: DataFrame | None = None) -> DataFrame:
    """The fraud feature view over all loaded rows (or the given fact rows)."""
    return fraud_feature_view(enriched_by_card(state, fact, counted))


def labelled_all(state: WarehouseState, hop_mark: str = "earlier",
                 probing_span: str = "rejects") -> DataFrame:
    """Every loaded row with its rule flags, each judged against its own day."""
    return label_rules(features(state), state.blacklist, hop_mark=hop_mark,
                       probing_span=probing_span)


def _edge_rows(fact: DataFrame, n: int, latest: bool) -> DataFrame:
    """Per card, the ``n`` latest (or earliest) rows.

    Every task keeps at most ``n`` rows of a card before the shuffle, so a busy card stays small.
    """
    order = [F.col(c).desc() for c in SEQUENCE_ORDER] if latest else [F.col(c) for c in SEQUENCE_ORDER]
    per_card = Window.partitionBy("card_num").orderBy(*order)
    return fact.withColumn("_r", F.row_number().over(per_card)).where(F.col("_r") <= n).drop("_r")


def last_rows_before(fact: DataFrame, day: _dt.date, n: int = 3) -> DataFrame:
    """Per card, the ``n`` latest fact rows dated before ``day`` (a card tail)."""
    d = F.col("trans_day") if "trans_day" in fact.columns else F.to_date("trans_date")
    return _edge_rows(fact.where(F.col("card_num").isNotNull() & (d < F.lit(day))), n, latest=True)


def with_open_declines(tail: DataFrame) -> DataFrame:
    """Add ``declined``: neither this row nor any later one of its card in the ``tail`` is anything but a decline."""
    newest_first = (Window.partitionBy("card_num").orderBy(*[F.col(c).desc() for c in SEQUENCE_ORDER])
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reject = F.coalesce(F.col("oper_result") == "REJECT", F.lit(False))
    return tail.withColumn("declined", F.min(reject).over(newest_first))


def day_window_input(fact: DataFrame, day: _dt.date, tail: DataFrame | None = None) -> DataFrame:
    """The day's fact rows plus the neighbours that its report needs, at most four rows a card.

    Of earlier rows, the rules only look at declines that lead up to a success
    without another row between them, so a card has none here unless its last
    row before ``day`` was declined. ``tail`` holds these rows; a stored
    warehouse keeps it up to date so the report does not scan the history.
    Without it they are found in ``fact``.
    """
    # A stored fact is partitioned by transaction day; filtering on that column
    # prunes the scan to the day's folders.
    d = F.col("trans_day") if "trans_day" in fact.columns else F.to_date("trans_date")
    on_day = fact.where(d == F.lit(day))
    before = with_open_declines(last_rows_before(fact, day)).where("declined").drop("declined") if tail is None else tail
    after = _edge_rows(fact.where(F.col("card_num").isNotNull() & (d > F.lit(day))), 1,
                       latest=False)
    return on_day.unionByName(after).unionByName(before, allowMissingColumns=True)


def labelled_day(state: WarehouseState, day: _dt.date, tail: DataFrame | None = None) -> DataFrame:
    """Feature rows of ``day`` labelled as that day's report labels them.

    Rows of earlier days stand in as neighbours only where that decides a label.
    """
    # Other days add at most four rows to a card.
    fact = state.transactions
    on_day = (F.col("trans_day") if "trans_day" in fact.columns else F.to_date("trans_date")) == F.lit(day)
    fv = features(state, day_window_input(fact, day, tail), counted=fact.where(on_day))
    fv = fv.where(F.to_date("trans_date") == F.lit(day))
    return label_rules(fv, state.blacklist, cutoff=day, report_day=F.lit(day))


def report_for_day(state: WarehouseState, day: _dt.date, tail: DataFrame | None = None) -> DataFrame:
    """One day's fraud report: that day's suspicious rows, one label each."""
    return report_rows(labelled_day(state, day, tail), F.lit(day))


def report_all_days(state: WarehouseState) -> DataFrame:
    """One report row per labelled transaction, with ``report_dt`` its own date.

    Rule 3 only counts a next row on the same date and the blacklist only
    entries dated on or before the report date, as a daily run would see them.
    """
    labelled = label_rules(features(state), state.blacklist, hop_same_day=True)
    return report_rows(labelled, F.to_date("trans_date"))


def report_reference_compatible(state: WarehouseState) -> DataFrame:
    """The original report's semantics over the final warehouse, one row per labelled row.

    Every version of each dimension joins on the business key alone, so a key
    with several versions repeats a transaction once per version combination;
    card sequences are keyed by the *dimension's* card number, so all
    transactions of unknown cards form one sequence; the blacklist counts
    whatever it holds. Rows carry their own date as ``report_dt``. The
    unknown-card sequence is windowed by minute, a known card's by day, so
    neither lands in a single task.
    """
    rows = enrich_all_versions(state.transactions, *state.dims())
    chunk = F.when(F.col("dim_card_num").isNull(), F.date_trunc("minute", "trans_date")).otherwise(
        F.date_trunc("day", "trans_date"))
    seq = sequence_neighbours(
        rows.withColumn("_seq", F.struct(F.col("dim_card_num").alias("card"))),
        key="_seq", order=["trans_date", "trans_id"], chunk=chunk,
        prev_cols=["amt", "trans_date", "oper_result"], n_prev=3,
        next_cols=["trans_date", "terminal_city"])

    def nb(name: str, own: str):
        return F.coalesce(F.col(name), F.col(own))

    features_ = seq.select(
        "*",
        nb("next_trans_date", "trans_date").alias("next_trans_date_"),
        nb("next_terminal_city", "terminal_city").alias("next_city"),
        *[nb(f"prev_amt_{k}", "amt").alias(f"lag_amt_{k}") for k in (1, 2, 3)],
        *[nb(f"prev_trans_date_{k}", "trans_date").alias(f"lag_time_{k}") for k in (1, 2, 3)],
        *[nb(f"prev_oper_result_{k}", "oper_result").alias(f"lag_oper_res_{k}")
          for k in (1, 2, 3)],
    ).drop("next_trans_date").withColumnRenamed("next_trans_date_", "next_trans_date")
    listed = state.blacklist.select(F.col("passport_num").alias("bl_passport")).distinct()
    probe = F.coalesce(F.col("passport_num"), F.concat(F.lit("\u0000"), F.col("trans_id")))
    flagged = features_.join(listed, probe == F.col("bl_passport"), "left")
    hop = ((F.col("terminal_city") != F.col("next_city"))
           & (minutes_between("trans_date", "next_trans_date") < 60))
    event = (F.when(expired_passport() | F.col("bl_passport").isNotNull(), F.lit("1"))
             .when(invalid_contract(), F.lit("2"))
             .when(F.coalesce(hop, F.lit(False)), F.lit("3"))
             .when(amount_probing(), F.lit("4")))
    return report_rows(flagged.withColumn("event_type", event), F.to_date("trans_date"))
