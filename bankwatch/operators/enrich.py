"""Attach terminal, card, account and client data to transactions.

Point-in-time enrichment picks, for each dimension, the version valid on the
transaction's date; each key's earliest version counts from the beginning of
time and tombstones match. Rather than joining the (large) fact to cards, then
accounts, then clients — three shuffles of the fact — the card -> account ->
client chain is resolved once on the dimension side into *ownership pieces*:
date intervals over which a card's account and client versions are all
constant. The fact then needs a single range join on ``card_num`` plus the
terminal join, which adaptive execution broadcasts while the terminal history
is small and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.functions.scalars import full_name
from bankwatch.operators.scd2 import ACCOUNTS, CARDS, CLIENTS, TERMINALS, point_in_time_bounds
from bankwatch.operators.sequence import in_all_parts, with_parts

# Terminal versions that are broadcast, at most (about 100 bytes each).
BROADCAST_TERMINALS = 1_000_000

ENRICHED_COLUMNS = [
    "trans_id", "trans_date", "amt", "card_num", "oper_result", "terminal", "terminal_city",
    "account_num", "valid_to", "client_id", "passport_num", "passport_valid_to", "phone", "fio",
]


def _probe(key: str):
    """Join key that sends a null key to a value of its own that matches nothing.

    Rows with a null key would otherwise all hash to one task of the join.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col("trans_id")))


def _overlaps(a_from, a_to, b_from, b_to):
    return (a_from <= b_to) & (a_to >= b_from)


def ownership_pieces(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Intervals over which a card's valid account and client versions stay the same.

    Returns ``card_num, piece_from, piece_to, account_num, valid_to, client_id,
    passport_num, passport_valid_to, phone, fio``. Where a card version's
    account (or the account's client) has no version, the piece keeps the
    card interval with nulls for that dimension and those after it.
    """
    c = point_in_time_bounds(cards, CARDS).select(
        "card_num", F.col("account_num").alias("c_account"),
        F.col("valid_from").alias("c_from"), F.col("end_dt").alias("c_to"))
    a = point_in_time_bounds(accounts, ACCOUNTS).select(
        F.col("account_num").alias("a_account"), "valid_to", F.col("client").alias("a_client"),
        F.col("valid_from").alias("a_from"), F.col("end_dt").alias("a_to"))
    ca = c.join(a, (F.col("c_account") == F.col("a_account"))
                & _overlaps(F.col("a_from"), F.col("a_to"), F.col("c_from"), F.col("c_to")),
                "left")
    ca = ca.select(
        "card_num", "a_account", "valid_to", "a_client",
        F.greatest("c_from", F.coalesce("a_from", "c_from")).alias("p_from"),
        F.least("c_to", F.coalesce("a_to", "c_to")).alias("p_to"),
    )
    cl = point_in_time_bounds(clients, CLIENTS).select(
        F.col("client_id").alias("l_client"), "passport_num", "passport_valid_to", "phone",
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        F.col("valid_from").alias("l_from"), F.col("end_dt").alias("l_to"))
    cal = ca.join(cl, (F.col("a_client") == F.col("l_client"))
                  & _overlaps(F.col("l_from"), F.col("l_to"), F.col("p_from"), F.col("p_to")),
                  "left")
    return cal.select(
        "card_num",
        F.greatest("p_from", F.coalesce("l_from", "p_from")).alias("piece_from"),
        F.least("p_to", F.coalesce("l_to", "p_to")).alias("piece_to"),
        F.col("a_account").alias("account_num"),
        "valid_to",
        F.col("l_client").alias("client_id"),
        "passport_num", "passport_valid_to", "phone", "fio",
    )


def terminal_versions(terminals: DataFrame) -> DataFrame:
    """Terminal versions with point-in-time bounds, renamed for the join."""
    return point_in_time_bounds(terminals, TERMINALS).select(
        F.col("terminal_id").alias("t_id"), "terminal_type", "terminal_city",
        F.col("valid_from").alias("t_from"), F.col("end_dt").alias("t_to"))


def with_terminal(fact: DataFrame, terminals: DataFrame) -> DataFrame:
    """Every fact row with ``terminal_type`` and ``terminal_city`` as valid on its date.

    The terminals are counted, and sent to the fact unless they are too many:
    shuffling the fact by terminal would send an online shop's rows to one task.
    """
    t = terminal_versions(terminals)
    if terminals.limit(BROADCAST_TERMINALS + 1).count() <= BROADCAST_TERMINALS:
        t = F.broadcast(t)
    return fact.join(t, (_probe("terminal") == F.col("t_id"))
                     & F.to_date("trans_date").between(F.col("t_from"), F.col("t_to")), "left").drop("t_id", "t_from", "t_to")


def enrich_point_in_time(fact: DataFrame, terminals: DataFrame, cards: DataFrame,
                         accounts: DataFrame, clients: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Every fact row with the dimension versions valid on its date; one row per fact row.

    Keeps ``oper_type`` and ``terminal_type`` beside the enriched columns. With
    ``busy``, the fact's busy cards (see ``sequence.busy_keys``), rows also get
    ``card_key`` and ``part`` and are partitioned by them, so that the feature
    view finds a card's neighbours without another shuffle.
    """
    day = F.to_date("trans_date")
    tx = fact.select("trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result",
                     "terminal", day.alias("_day"))
    tx = with_terminal(tx, terminals).withColumn("card_key", _probe("card_num"))
    pieces = ownership_pieces(cards, accounts, clients).withColumnRenamed("card_num", "p_card")
    owned = (F.col("card_key") == F.col("p_card")) & F.col("_day").between(F.col("piece_from"), F.col("piece_to"))
    if busy is None:
        return tx.join(pieces, owned, "left").select(*ENRICHED_COLUMNS, "oper_type", "terminal_type")
    pieces = in_all_parts(pieces, "p_card", busy).withColumnRenamed("part", "p_part")
    tx = with_parts(tx, "card_num", busy, F.col("_day")).join(pieces, owned & (F.col("part") == F.col("p_part")), "left")
    return tx.select(*ENRICHED_COLUMNS, "oper_type", "terminal_type", "card_key", "part")


def enrich_all_versions(fact: DataFrame, terminals: DataFrame, cards: DataFrame,
                        accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Every fact row joined to every version of each dimension by business key alone.

    A row appears once per combination of matching versions (once, with
    nulls, where a dimension has none). ``dim_card_num`` is the matched card
    version's number, null for an unknown card.
    """
    t = terminals.select(F.col("terminal_id").alias("t_id"), "terminal_city")
    c = cards.select(F.col("card_num").alias("c_card"), F.col("account_num").alias("c_account"))
    a = accounts.select(F.col("account_num").alias("a_account"), "valid_to",
                        F.col("client").alias("a_client"))
    cl = clients.select(
        F.col("client_id").alias("l_client"), "passport_num", "passport_valid_to", "phone",
        full_name("last_name", "first_name", "patronymic").alias("fio"))
    tx = fact.select("trans_id", "trans_date", "amt", "card_num", "oper_result", "terminal")
    tx = tx.join(t, _probe("terminal") == F.col("t_id"), "left")
    tx = tx.join(c, _probe("card_num") == F.col("c_card"), "left")
    tx = tx.join(a, _probe("c_account") == F.col("a_account"), "left")
    tx = tx.join(cl, _probe("a_client") == F.col("l_client"), "left")
    return tx.select(
        "trans_id", "trans_date", "amt", "card_num", "oper_result", "terminal", "terminal_city",
        F.col("a_account").alias("account_num"), "valid_to", F.col("l_client").alias("client_id"),
        "passport_num", "passport_valid_to", "phone", "fio",
        F.col("c_card").alias("dim_card_num"),
    )
