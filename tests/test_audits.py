"""Audits and summaries of the feeds on small hand-made tables with stated answers."""

from __future__ import annotations

import datetime as dt
import random

from bankwatch.operators import analytics
from bankwatch.operators.graph import connected_components
from bankwatch.plans.reports import report_reference_compatible
from bankwatch.plans.state import WarehouseState
from tests.conftest import rows
from tests.test_summaries import OPEN, accounts, cards, clients, fact, terminals

D = dt.date
LIVE = (D(2025, 1, 1), OPEN, "0")


def enriched(spark, *found):
    return spark.createDataFrame(
        [(card, dt.datetime.fromisoformat(at), amt, result, kind, city, client) for card, at, amt, result, kind, city, client in found],
        "card_num string, trans_date timestamp_ntz, amt int, oper_result string, terminal_type string, terminal_city string, "
        "client_id string").selectExpr("*", "'PAYMENT' as oper_type")


def test_summaries_of_enriched_rows(spark):
    found = enriched(
        spark, ("1", "2025-02-01 10:00:00", 5, "SUCCESS", "ATM", "Omsk", "x"), ("1", "2025-02-01 11:00:00", 7, "REJECT", "ATM", "Perm", "x"),
        ("1", "2025-02-01 23:59:59", 9, "SUCCESS", "POS", "Tver", "x"), ("2", "2025-02-02 00:00:00", 1, "REJECT", None, None, None),
        ("2", "2025-02-02 01:00:00", 1, "SUCCESS", "ATM", "Omsk", "x"), (None, "2025-02-02 01:00:00", 1, "SUCCESS", "POS", "Perm", None))
    assert rows(analytics.reject_rate_by_terminal_type(found)) == [
        (None, "PAYMENT", 1, 1, 1.0), ("ATM", "PAYMENT", 3, 1, 1 / 3), ("POS", "PAYMENT", 2, 0, 0.0)]
    assert rows(analytics.client_daily_spend(found)) == [("x", D(2025, 2, 1), 3, 1, 14, 1), ("x", D(2025, 2, 2), 1, 0, 1, 1)]
    assert rows(analytics.card_multi_city_days(found)) == [("1", D(2025, 2, 1), 3, 3)]


def test_audits_of_lines(spark):
    raw = spark.createDataFrame(
        [("1", "a", "f"), ("1", "a", "f"), ("1", "a", "f"), ("1", "b", "f"), ("1", "a", "g"), (None, None, "g"), (None, None, "g")],
        "transaction_id string, amount string, file_name string").selectExpr(
        "*", *[f"cast(null as string) {c}" for c in ("transaction_date", "card_num", "oper_type", "oper_result", "terminal")])
    assert rows(analytics.duplicate_transaction_lines(raw)) == [("f", 2, 1), ("g", 1, 1)]

    lines = spark.createDataFrame(
        [("1", "2025-02-01 10:00:00", 5, D(2025, 2, 1), "f1"), ("1", "2025-02-01 10:00:00", 6, D(2025, 2, 2), "f2"),
         ("2", "2025-01-29 23:00:00", 5, D(2025, 2, 2), "f2"), ("2", "2025-01-29 23:00:00", 5, D(2025, 2, 3), "f3")],
        "trans_id string, at string, amt int, update_dt date, file_name string").selectExpr(
        "trans_id", "cast(at as timestamp_ntz) trans_date", "amt", "update_dt", "file_name",
        *[f"'x' {c}" for c in ("card_num", "oper_type", "oper_result", "terminal")])
    assert rows(analytics.late_transaction_lines(lines)) == [("f2", 2, 4), ("f3", 1, 5)]
    kept = lines.where("file_name = 'f1' or trans_id = '2' and file_name = 'f2'")
    assert rows(analytics.resent_transaction_ids(lines, kept)) == [("1", 2, 2, 5, "f1")]

    rejected = spark.createDataFrame([("f", "bad_date"), ("f", "bad_date"), ("f", "long_id"), ("g", "bad_date")],
                                     "file_name string, reason string")
    assert rows(analytics.quarantine_reasons_by_file(rejected).select("file_name", "reason", "lines")) == [
        ("f", "bad_date", 2), ("f", "long_id", 1), ("g", "bad_date", 1)]


def test_orphans_and_moves(spark):
    held = cards(spark, ("1", "a", D(2025, 1, 1), D(2025, 1, 9), "0"), ("1", "b", D(2025, 1, 10), OPEN, "0"), ("2", "lost", *LIVE))
    owned = accounts(spark, ("a", None, "x", *LIVE), ("b", None, "ghost", *LIVE))
    sent = fact(spark, ("1", "2025-02-01 10:00:00", 5, "1", "SUCCESS", "t"), ("2", "2025-02-01 10:00:00", 5, "9", "SUCCESS", "u"),
                ("3", "2025-02-01 10:00:00", 5, "9", "SUCCESS", None))
    found = analytics.orphan_references(sent, terminals(spark, ("t", "Omsk", *LIVE)), held, owned, clients(spark, ("x", "p", None, "7", *LIVE)))
    assert rows(found) == [("account_client", 1, 1), ("card_account", 1, 1), ("txn_card", 2, 1), ("txn_terminal", 1, 1)]
    assert rows(analytics.card_account_moves(held)) == [("1", D(2025, 1, 10), "a", "b")]


def test_approximate_summaries_of_few_rows_are_exact(spark):
    sent = fact(spark, *[(str(i), "2025-02-01 10:00:00", i, f"c{i % 7}", "SUCCESS", "t" if i % 2 else "u") for i in range(1, 101)])
    found = {r[0]: r[1] for r in analytics.approx_distinct_cards_per_terminal(sent).collect()}
    assert found == {"t": 7, "u": 7}
    assert rows(analytics.approx_amount_quantiles(sent)) == [("PAYMENT", 100, 50.0, 90.0, 99.0)]


def test_unmatched_and_misspelt_passports(spark):
    draw = random.Random(8)

    def number():
        digits = "".join(draw.choice("012") for _ in range(10))
        return digits[:4] + " " * draw.randrange(2) + digits[4:]

    listed = {number(): D(2025, 2, 1) for _ in range(60)} | {"0": None, "": None, "12": None}
    known = [(str(i % 90), number(), None, "7", *LIVE) for i in range(120)] + [("n", None, None, "7", *LIVE), ("s", "1", None, "7", *LIVE)]
    black, held = spark.createDataFrame(list(listed.items()), "passport_num string, entry_dt date"), clients(spark, *known)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    own = {(k, p) for k, p, *_ in known if p}
    exact, squeezed = {p for _, p in own}, {p.replace(" ", "") for _, p in own}
    unmatched = {p: p.replace(" ", "") in squeezed for p in listed if p not in exact}
    assert {r.passport_num: r.space_match for r in analytics.blacklist_unmatched_passports(black, held).collect()} == unmatched
    expected = {(p, listed[p], k, q, distance(p.replace(" ", ""), q.replace(" ", "")))
                for p, spaces in unmatched.items() if not spaces for k, q in own}
    found = [tuple(r) for r in analytics.blacklist_misspelt_passports(black, held).collect()]
    assert len(found) == len(set(found)) > 20 and set(found) == {r for r in expected if r[-1] <= 2}


def test_every_version_counts_in_the_compatible_report(spark):
    first, second = (D(2025, 2, 1), D(2025, 2, 9), "0"), (D(2025, 2, 10), OPEN, "0")
    state = WarehouseState(
        transactions=fact(spark, ("1", "2025-02-15 10:00:00", 5, "1", "SUCCESS", "t"), ("2", "2025-02-16 10:00:00", 5, "2", "SUCCESS", "t")),
        blacklist=spark.createDataFrame([("old", D(2025, 3, 1))], "passport_num string, entry_dt date"),
        clients=clients(spark, ("x", "old", None, "7", *first), ("x", "new", None, "7", *second), ("y", "fine", None, "7", *LIVE)),
        accounts=accounts(spark, ("a", None, "x", *LIVE), ("b", None, "y", *LIVE)),
        cards=cards(spark, ("1", "a", *LIVE), ("2", "b", *LIVE)), terminals=terminals(spark, ("t", "Omsk", *LIVE)))
    # The closed version's passport is listed, on a day after the transaction: both count here.
    found = report_reference_compatible(state)
    assert rows(found.select("passport", "event_type", "report_dt")) == [("old", "1", D(2025, 2, 15))]


def test_a_hub_with_many_links_is_one_group(spark):
    edges = spark.createDataFrame([(i, 5000) for i in range(1, 3000)] + [(7000, 7001)], "src long, dst long")
    nodes = spark.range(1, 3000).withColumnRenamed("id", "node")
    assert connected_components(nodes, edges).where("label != 1").isEmpty()
