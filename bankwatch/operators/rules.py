"""The four fraud rules, the single report label, and the report rows.

Rules (over the feature view):

1. The passport is expired (the transaction is later than 00:00:00 of the
   passport's last valid day) or the passport is on the blacklist.
2. The account's contract ended before the transaction's date.
3. The card's next transaction is in another city strictly under 60 minutes
   later (the earlier row is marked; ``hop_mark='later'`` marks the later one).
4. A success right after three declines at strictly falling amounts, the
   first to third decline at most 20 minutes apart
   (``probing_span='chain'`` times the whole run up to the success).

The report keeps one label per row, the first rule that holds in order 1-4.
Rules 1-3 ignore whether the transaction succeeded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.functions.scalars import minutes_between

REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]
HIT_COLUMNS = ["trans_id", "event_dt", "passport", "fio", "phone"]
RULE_FLAGS = ["expired", "blacklisted", "contract", "hop", "probing"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def expired_passport(trans_date: str = "trans_date") -> Column:
    """Rule 1, first half: expired from one second after midnight of the last valid day."""
    return _true(F.col("passport_valid_to").isNotNull()
                 & (F.col(trans_date) > F.col("passport_valid_to").cast("timestamp_ntz")))


def invalid_contract(report_day: Column | None = None) -> Column:
    """Rule 2: the contract ended before the transaction's day; null never fires."""
    day = report_day if report_day is not None else F.to_date("trans_date")
    return _true(F.col("valid_to") < day)


def city_hop(minutes: float = 60.0, mark: str = "earlier", same_day: bool = False) -> Column:
    """Rule 3 on adjacent rows of a card: other city, strictly under ``minutes`` apart."""
    if mark == "earlier":
        other_city, gap = F.col("next_city"), minutes_between("trans_date", "next_trans_date")
        other_time = F.col("next_trans_date")
    elif mark == "later":
        other_city, gap = F.col("prev_city"), minutes_between("prev_trans_date", "trans_date")
        other_time = F.col("prev_trans_date")
    else:
        raise ValueError(f"mark must be 'earlier' or 'later', not {mark!r}")
    cond = (F.col("terminal_city").isNotNull() & other_city.isNotNull()
            & (F.col("terminal_city") != other_city) & (gap < F.lit(minutes)))
    if same_day:
        cond = cond & (F.to_date(other_time) == F.to_date("trans_date"))
    return _true(cond)


def amount_probing(minutes: float = 20.0, span: str = "rejects") -> Column:
    """Rule 4: success after three declines at strictly falling amounts."""
    if span == "rejects":
        window_ok = minutes_between("lag_time_3", "lag_time_1") <= F.lit(minutes)
    elif span == "chain":
        window_ok = minutes_between("lag_time_3", "trans_date") <= F.lit(minutes)
    else:
        raise ValueError(f"span must be 'rejects' or 'chain', not {span!r}")
    cond = ((F.col("oper_result") == "SUCCESS")
            & (F.col("lag_oper_res_1") == "REJECT")
            & (F.col("lag_oper_res_2") == "REJECT")
            & (F.col("lag_oper_res_3") == "REJECT")
            & (F.col("lag_amt_3") > F.col("lag_amt_2"))
            & (F.col("lag_amt_2") > F.col("lag_amt_1"))
            & (F.col("lag_amt_1") > F.col("amt"))
            & window_ok)
    return _true(cond)


def with_blacklist_flag(features: DataFrame, blacklist: DataFrame,
                        cutoff: _dt.date | None = None) -> DataFrame:
    """Add ``blacklisted``: the passport is in the blacklist fact with an entry date
    that is null or on or before ``cutoff`` (the transaction's day when omitted).

    The blacklist holds one row per passport, so the left join never adds rows.
    A row without a passport joins on a key of its own that matches nothing,
    so unknown-card rows spread over all tasks instead of one null-key task.
    """
    bl = blacklist.select(F.col("passport_num").alias("bl_passport"),
                          F.col("entry_dt").alias("bl_entry"))
    limit = F.lit(cutoff) if cutoff is not None else F.to_date("trans_date")
    probe = F.coalesce(F.col("passport_num"), F.concat(F.lit("\u0000"), F.col("trans_id")))
    joined = features.join(
        bl, (probe == F.col("bl_passport"))
        & (F.col("bl_entry").isNull() | (F.col("bl_entry") <= limit)), "left")
    return joined.withColumn("blacklisted", F.col("bl_passport").isNotNull()).drop(
        "bl_passport", "bl_entry")


def label_rules(features: DataFrame, blacklist: DataFrame, *, cutoff: _dt.date | None = None,
                report_day: Column | None = None, hop_same_day: bool = False,
                hop_mark: str = "earlier", probing_span: str = "rejects") -> DataFrame:
    """Feature rows with one boolean per rule and ``event_type``, the first that holds."""
    df = with_blacklist_flag(features, blacklist, cutoff)
    df = df.select(
        "*",
        expired_passport().alias("expired"),
        invalid_contract(report_day).alias("contract"),
        city_hop(mark=hop_mark, same_day=hop_same_day).alias("hop"),
        amount_probing(span=probing_span).alias("probing"),
    )
    event = (F.when(F.col("expired") | F.col("blacklisted"), F.lit("1"))
             .when(F.col("contract"), F.lit("2"))
             .when(F.col("hop"), F.lit("3"))
             .when(F.col("probing"), F.lit("4")))
    return df.withColumn("event_type", event)


def hits(labelled: DataFrame, flag: Column) -> DataFrame:
    """Rows where ``flag`` holds, as ``trans_id, event_dt, passport, fio, phone``."""
    return labelled.where(flag).select(
        "trans_id", F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"), "fio", "phone")


def report_rows(labelled: DataFrame, report_dt: Column) -> DataFrame:
    """Labelled rows in the mart's shape; unlabelled rows are dropped."""
    return labelled.where(F.col("event_type").isNotNull()).select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio", "phone", "event_type",
        report_dt.alias("report_dt"),
    )
