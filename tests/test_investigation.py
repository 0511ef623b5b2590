"""Card velocity against brute force; alert evidence, leaks and restatements on hand-made rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from bankwatch.operators import sequence
from bankwatch.operators.velocity import card_velocity_features
from tests.conftest import rows

START = dt.datetime(2025, 2, 24)
FACT = ("trans_id string, card_num string, trans_date timestamp_ntz, amt decimal(14,2), "
        "oper_result string, terminal string")


@pytest.mark.parametrize("busy", [50, 100_000])
def test_velocity_equals_brute_force(spark, monkeypatch, busy):
    monkeypatch.setattr(sequence, "BUSY_ROWS", busy)
    rng = random.Random(3)
    data = [(f"t{i:03d}", rng.choice(["hot", "hot", "a", "b", None]), START + dt.timedelta(hours=rng.randrange(300)),
             Decimal(rng.randrange(1, 900)), rng.choice(["SUCCESS", "REJECT", None]), rng.choice(["A", "B", "C", None]))
            for i in range(250)]

    def window(row, hours):
        if row[1] is None:
            return [row]
        return [r for r in data if r[1] == row[1] and row[2] - dt.timedelta(hours=hours) < r[2] <= row[2]]

    def spent(found):
        return Decimal(sum(r[3] for r in found if r[4] == "SUCCESS"))

    expected = {}
    for row in data:
        hour, day, week = (window(row, n) for n in (1, 24, 168))
        expected[row[0]] = (*row[1:3], len(hour), len(day), len(week), sum(r[4] == "REJECT" for r in hour), spent(day),
                            spent(week), len({r[5] for r in day} - {None}))
    found = card_velocity_features(spark.createDataFrame(data, FACT)).collect()
    assert len(found) == len(data)
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert card_velocity_features(spark.createDataFrame([], FACT)).isEmpty()


MART = "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt date"
