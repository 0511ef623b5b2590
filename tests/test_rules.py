"""Fraud rule boundaries on one card, through enrichment, features and labels."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankwatch.functions.scalars import OPEN_END
from bankwatch.operators.rules import city_hop
from bankwatch.plans import reports
from bankwatch.plans.state import WarehouseState

DAY = dt.date(2021, 3, 2)
START = dt.date(2020, 1, 1)


def at(hh, mm, ss=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, hh, mm, ss)


def make_state(spark, txns, passport_valid_to=dt.date(2030, 1, 1), valid_to=dt.date(2030, 1, 1),
               patronymic="Petrovna", blacklist=()):
    """One client, account and card; terminals A and B in two cities plus U unknown."""
    fact = spark.createDataFrame(
        [(f"t{i:03d}", ts, Decimal(amt), "C1", "PAYMENT", res, term, DAY)
         for i, (ts, amt, res, term) in enumerate(txns)],
        "trans_id string, trans_date timestamp_ntz, amt decimal(14,2), card_num string, "
        "oper_type string, oper_result string, terminal string, update_dt date")
    terminals = spark.createDataFrame(
        [("A", "ATM", "Moskva", "a", START, OPEN_END, "0"),
         ("B", "POS", "Kazan", "b", START, OPEN_END, "0")],
        "terminal_id string, terminal_type string, terminal_city string, "
        "terminal_address string, start_dt date, end_dt date, deleted_flg string")
    cards = spark.createDataFrame([("C1", "AC1", START, OPEN_END, "0")],
                                  "card_num string, account_num string, start_dt date, "
                                  "end_dt date, deleted_flg string")
    accounts = spark.createDataFrame([("AC1", valid_to, "K1", START, OPEN_END, "0")],
                                     "account_num string, valid_to date, client string, "
                                     "start_dt date, end_dt date, deleted_flg string")
    clients = spark.createDataFrame(
        [("K1", "Ivanova", "Anna", patronymic, dt.date(1980, 1, 1), "1234 567890",
          passport_valid_to, "+79000000000", START, OPEN_END, "0")],
        "client_id string, last_name string, first_name string, patronymic string, "
        "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
        "start_dt date, end_dt date, deleted_flg string")
    bl = spark.createDataFrame(list(blacklist), "passport_num string, entry_dt date")
    return WarehouseState(fact, bl, clients, accounts, cards, terminals)


def labels(state, **kw):
    out = reports.labelled_all(state, **kw).select("trans_id", "event_type", "fio")
    return {r["trans_id"]: r["event_type"] for r in out.collect()}


def report_day(state):
    return {(r["event_dt"], r["event_type"]) for r in reports.report_for_day(state, DAY).collect()}


def test_passport_last_day(spark):
    s = make_state(spark, [(at(0, 0, 0), "10", "SUCCESS", "A"), (at(0, 0, 1), "10", "SUCCESS", "A")],
                   passport_valid_to=DAY)
    assert labels(s) == {"t000": None, "t001": "1"}
    assert report_day(s) == {(at(0, 0, 1), "1")}


def test_no_expiry_and_blacklist(spark):
    s = make_state(spark, [(at(10, 0), "10", "REJECT", "A")], passport_valid_to=None)
    assert labels(s) == {"t000": None}
    s = make_state(spark, [(at(10, 0), "10", "REJECT", "A")], passport_valid_to=None,
                   blacklist=[("1234 567890", DAY)])
    assert labels(s) == {"t000": "1"}
    later = make_state(spark, [(at(10, 0), "10", "REJECT", "A")], passport_valid_to=None,
                       blacklist=[("1234 567890", DAY + dt.timedelta(days=1))])
    assert labels(later) == {"t000": None}


def test_contract_and_precedence(spark):
    assert labels(make_state(spark, [(at(10, 0), "1", "SUCCESS", "A")], valid_to=DAY)) == {
        "t000": None}
    assert labels(make_state(spark, [(at(10, 0), "1", "SUCCESS", "A")],
                             valid_to=DAY - dt.timedelta(days=1))) == {"t000": "2"}
    both = make_state(spark, [(at(10, 0), "1", "SUCCESS", "A")],
                      valid_to=DAY - dt.timedelta(days=1), passport_valid_to=DAY - dt.timedelta(days=1))
    assert labels(both) == {"t000": "1"}
    assert len(report_day(both)) == 1


@pytest.mark.parametrize("txns,expected", [
    ([(at(10, 0), "1", "SUCCESS", "A"), (at(10, 59, 59), "1", "SUCCESS", "B")], {"t000": "3", "t001": None}),
    ([(at(10, 0), "1", "SUCCESS", "A"), (at(11, 0), "1", "SUCCESS", "B")], {"t000": None, "t001": None}),
    ([(at(10, 0), "1", "SUCCESS", "A"), (at(10, 10), "1", "SUCCESS", "A"), (at(10, 20), "1", "SUCCESS", "B")],
     {"t000": None, "t001": "3", "t002": None}),
    ([(at(10, 0), "1", "SUCCESS", "A"), (at(10, 10), "1", "SUCCESS", "U")], {"t000": None, "t001": None}),
])
def test_city_hop(spark, txns, expected):
    assert labels(make_state(spark, txns)) == expected


def test_hop_over_midnight(spark):
    nxt = DAY + dt.timedelta(days=1)
    s = make_state(spark, [(at(23, 50), "1", "SUCCESS", "A"), (at(0, 10, day=nxt), "1", "SUCCESS", "B")])
    assert labels(s) == {"t000": "3", "t001": None}
    assert labels(s, hop_mark="later") == {"t000": None, "t001": "3"}
    one_shot = reports.report_all_days(s).collect()
    assert one_shot == []
    # A daily run has not loaded the next day's row yet; a restatement has.
    only_day = make_state(spark, [(at(23, 50), "1", "SUCCESS", "A")])
    assert report_day(only_day) == set()
    assert report_day(s) == {(at(23, 50), "3")}
    flagged = reports.features(s).where(city_hop(same_day=True)).count()
    assert flagged == 0


PROBING = [
    ([(at(10, 0), "400", "REJECT", "A"), (at(10, 5), "300", "REJECT", "A"),
      (at(10, 10), "200", "REJECT", "A"), (at(10, 15), "100", "SUCCESS", "A")], "4", "4"),
    ([(at(10, 0), "400", "REJECT", "A"), (at(10, 10), "300", "REJECT", "A"),
      (at(10, 20, 0), "200", "REJECT", "A"), (at(10, 21), "100", "SUCCESS", "A")], "4", None),
    ([(at(10, 0), "400", "REJECT", "A"), (at(10, 10), "300", "REJECT", "A"),
      (at(10, 20, 1), "200", "REJECT", "A"), (at(10, 21), "100", "SUCCESS", "A")], None, None),
    ([(at(10, 0), "400", "REJECT", "A"), (at(10, 5), "300", "REJECT", "A"),
      (at(10, 10), "200", "REJECT", "A"), (at(18, 0), "100", "SUCCESS", "A")], "4", None),
    ([(at(10, 0), "400", "REJECT", "A"), (at(10, 5), "300", "REJECT", "A"),
      (at(10, 10), "300", "REJECT", "A"), (at(10, 15), "100", "SUCCESS", "A")], None, None),
    ([(at(10, 5), "300", "REJECT", "A"), (at(10, 10), "200", "REJECT", "A"),
      (at(10, 15), "100", "SUCCESS", "A")], None, None),
]


@pytest.mark.parametrize("txns,coded,chain", PROBING)
def test_amount_probing(spark, txns, coded, chain):
    s = make_state(spark, txns)
    last = f"t{len(txns) - 1:03d}"
    assert labels(s)[last] == coded
    assert labels(s, probing_span="chain")[last] == chain
    assert all(v is None for k, v in labels(s).items() if k != last)


def test_missing_patronymic_keeps_row(spark):
    s = make_state(spark, [(at(10, 0), "1", "SUCCESS", "A")], patronymic=None,
                   valid_to=DAY - dt.timedelta(days=1))
    got = reports.report_for_day(s, DAY).collect()
    assert len(got) == 1 and got[0]["fio"] is None and got[0]["event_type"] == "2"


def test_day_report_equals_full_view(spark):
    prev = DAY - dt.timedelta(days=1)
    txns = [(at(23, 50, day=prev), "400", "REJECT", "A"), (at(23, 55, day=prev), "300", "REJECT", "A"),
            (at(0, 1), "200", "REJECT", "A"), (at(0, 5), "100", "SUCCESS", "B"),
            (at(12, 0), "50", "SUCCESS", "A"), (at(12, 30), "40", "SUCCESS", "B")]
    s = make_state(spark, txns)
    full = (reports.labelled_all(s).where(F.to_date("trans_date") == DAY)
            .where(F.col("event_type").isNotNull()))
    expected = {(r["trans_date"], r["event_type"]) for r in full.collect()}
    assert report_day(s) == expected
    assert (at(0, 5), "4") in expected
