"""Watchlists, directories and summaries on small hand-made tables with stated answers."""

from __future__ import annotations

import datetime as dt

from bankwatch.operators import analytics
from bankwatch.operators.enrich import enrich_all_versions, enrich_point_in_time
from tests.conftest import rows

D = dt.date
OPEN = D(2999, 12, 31)
VERSION = "start_dt date, end_dt date, deleted_flg string"


def clients(spark, *found):
    return spark.createDataFrame(
        [(k, "Last", "First", "Middle", passport, expiry, phone, D(1990, 1, 1), *version)
         for k, passport, expiry, phone, *version in found],
        "client_id string, last_name string, first_name string, patronymic string, passport_num string, "
        f"passport_valid_to date, phone string, date_of_birth date, {VERSION}")


def accounts(spark, *found):
    return spark.createDataFrame(list(found), f"account_num string, valid_to date, client string, {VERSION}")


def cards(spark, *found):
    return spark.createDataFrame(list(found), f"card_num string, account_num string, {VERSION}")


def terminals(spark, *found):
    return spark.createDataFrame([(k, "ATM", city, "Street 1", *version) for k, city, *version in found],
                                 "terminal_id string, terminal_type string, terminal_city string, "
                                 f"terminal_address string, {VERSION}")


def fact(spark, *found):
    return spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(at), amt, card, "PAYMENT", result, terminal)
         for i, at, amt, card, result, terminal in found],
        "trans_id string, trans_date timestamp_ntz, amt int, card_num string, oper_type string, "
        "oper_result string, terminal string")


def test_passports_expiring_within_the_window(spark):
    live = (D(2025, 1, 1), OPEN, "0")
    found = clients(spark, ("first", "p1", D(2025, 3, 5), "1", *live), ("last", "p2", D(2025, 4, 4), "1", *live),
                    ("after", "p3", D(2025, 4, 5), "1", *live), ("before", "p4", D(2025, 3, 4), "1", *live),
                    ("unknown", "p5", None, "1", *live), ("gone", "p6", D(2025, 3, 6), "1", D(2025, 1, 1), OPEN, "1"))
    assert rows(analytics.passport_expiry_watchlist(found, D(2025, 3, 5))) == [
        ("first", "p1", D(2025, 3, 5), 0), ("last", "p2", D(2025, 4, 4), 30)]


def test_ending_contracts_count_their_live_cards(spark):
    live = (D(2025, 1, 1), OPEN, "0")
    found = accounts(spark, ("a", D(2025, 3, 6), "x", *live), ("b", D(2025, 5, 4), "y", *live), ("c", None, "z", *live))
    held = cards(spark, ("1", "a", *live), ("2", "a", *live), ("3", "a", D(2025, 1, 1), OPEN, "1"))
    assert rows(analytics.contract_expiry_watchlist(found, held, D(2025, 3, 5))) == [
        ("a", "x", D(2025, 3, 6), 1, 2), ("b", "y", D(2025, 5, 4), 60, 0)]


def test_owner_chain_keeps_cards_without_account_or_client(spark):
    live = (D(2025, 1, 1), OPEN, "0")
    found = analytics.current_card_owner(
        cards(spark, ("1", "a", *live), ("2", "none", *live), ("3", "b", *live)),
        accounts(spark, ("a", None, "x", *live), ("b", None, "nobody", *live)),
        clients(spark, ("x", "p", None, "7", *live)))
    assert rows(found.select("card_num", "client_id", "fio", "passport_num")) == [
        ("1", "x", "Last First Middle", "p"), ("2", None, None, None), ("3", "nobody", None, None)]


def test_terminal_moves_and_directory(spark):
    found = terminals(spark, ("t", "Omsk", D(2025, 2, 1), D(2025, 2, 9), "0"), ("t", "Omsk", D(2025, 2, 10), D(2025, 2, 19), "1"),
                      ("t", "Perm", D(2025, 2, 20), OPEN, "0"), ("web", None, D(2025, 2, 1), OPEN, "0"))
    assert rows(analytics.terminal_relocations(found)) == [("t", D(2025, 2, 20), "Omsk", "Perm")]
    for day, there in ((D(2025, 2, 9), ["t", "web"]), (D(2025, 2, 10), ["web"]), (D(2025, 2, 20), ["t", "web"])):
        assert [r[0] for r in rows(analytics.terminals_as_of(found, day))] == there


def test_each_transaction_gets_the_versions_of_its_day(spark):
    first, second = (D(2025, 2, 1), D(2025, 2, 9), "0"), (D(2025, 2, 10), OPEN, "0")
    dims = (terminals(spark, ("t", "Omsk", *first), ("t", "Perm", *second)),
            cards(spark, ("1", "a", *first), ("1", "b", *second)),
            accounts(spark, ("a", None, "x", D(2025, 2, 1), OPEN, "0"), ("b", None, "x", D(2025, 2, 1), OPEN, "0")),
            clients(spark, ("x", "old", None, "7", D(2025, 2, 1), D(2025, 2, 14), "0"),
                    ("x", "new", None, "7", D(2025, 2, 15), OPEN, "0")))
    sent = fact(spark, ("before", "2025-01-05 10:00:00", 1, "1", "SUCCESS", "t"),
                ("eve", "2025-02-09 23:59:59", 1, "1", "SUCCESS", "t"), ("next", "2025-02-10 00:00:00", 1, "1", "SUCCESS", "t"),
                ("renewed", "2025-02-15 00:00:00", 1, "1", "SUCCESS", "t"), ("unknown", "2025-02-15 00:00:00", 1, None, "SUCCESS", None))
    found = enrich_point_in_time(sent, *dims).select("trans_id", "terminal_city", "account_num", "passport_num")
    assert rows(found) == [("before", "Omsk", "a", "old"), ("eve", "Omsk", "a", "old"), ("next", "Perm", "b", "old"),
                           ("renewed", "Perm", "b", "new"), ("unknown", None, None, None)]
    # Two versions each of terminal, card and client; one row for the transaction without keys.
    repeated = enrich_all_versions(sent, *dims).groupBy("trans_id").count()
    assert rows(repeated) == [("before", 8), ("eve", 8), ("next", 8), ("renewed", 8), ("unknown", 1)]


def test_summaries_of_transactions(spark):
    sent = fact(spark, ("1", "2025-02-01 10:00:00", 5, "c", "SUCCESS", "t"), ("2", "2025-02-01 11:00:00", 9, "c", "REJECT", "t"),
                ("3", "2025-02-02 00:00:00", 2, "c", "REJECT", "u"), ("4", "2025-02-02 00:00:00", 2, None, "SUCCESS", None))
    assert rows(analytics.card_daily_activity(sent)) == [("c", D(2025, 2, 1), 2, 1, 5, 9), ("c", D(2025, 2, 2), 1, 1, 0, 2)]
    assert rows(analytics.terminal_daily_load(sent)) == [("t", D(2025, 2, 1), 2, 1, 14), ("u", D(2025, 2, 2), 1, 1, 2)]
    # Transactions without a terminal count in the total only: 2 of 4 is not over half.
    assert rows(analytics.approx_top_terminals(sent, share=0.3)) == [("t", 2.0)]
    assert rows(analytics.approx_top_terminals(sent, share=0.5)) == []
