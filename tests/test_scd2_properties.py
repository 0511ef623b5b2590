"""Properties of type-2 histories on generated snapshot sequences.

Each example is a run of daily snapshots of a few keys whose tracked value
changes, disappears or comes back at random, including nulls.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankwatch.functions.scalars import OPEN_END
from bankwatch.operators import scd2
from bankwatch.operators.analytics import history_integrity
from bankwatch.session import shared_dir
from tests.conftest import rows

DDL = "card_num string, account_num string, create_dt date, snapshot_dt date"
KEYS = ["c1", "c2", "c3"]
VALUES = st.sampled_from(["a1", "a2", None])


def snapshot_days():
    day = st.dictionaries(st.sampled_from(KEYS), VALUES, min_size=1, max_size=3)
    return st.lists(day, min_size=1, max_size=4)


def as_rows(days, created=dt.date(2020, 1, 1)):
    start = dt.date(2021, 3, 1)
    out = []
    for i, snap in enumerate(days):
        for key, value in snap.items():
            out.append((key, value, created, start + dt.timedelta(days=2 * i)))
    return out


def merged(spark, data, spec):
    """The history after merging one snapshot day after another."""
    hist = scd2.empty_history(spark, spec, {})
    for (day,) in sorted(data.select("snapshot_dt").distinct().collect()):
        snap = data.where(F.col("snapshot_dt") == day)
        prepared = scd2.prepare_snapshots(snap, spec).drop("snapshot_dt")
        hist = scd2.merge_snapshot(hist, prepared, spec, day).checkpoint()
    return hist


def test_replay_equals_fold_for_creation_dates_ahead(spark):
    shared_dir(spark)
    days = [{"c1": "a1", "c2": "a1", "c3": "a1"}, {"c1": "a2", "c3": "a1"}, {"c1": "a2", "c2": "a1", "c3": None}]
    for created in (dt.date(2021, 3, 3), dt.date(2021, 3, 9)):
        data = spark.createDataFrame(as_rows(days, created), DDL)
        cols = scd2.history_columns(scd2.CARDS)
        assert rows(scd2.replay_history(data, scd2.CARDS).select(*cols)) == rows(merged(spark, data, scd2.CARDS).select(*cols))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=snapshot_days())
def test_replay_equals_fold_and_keeps_the_laws(spark, days):
    shared_dir(spark)
    data = spark.createDataFrame(as_rows(days), DDL)
    spec = scd2.CARDS
    replayed = scd2.replay_history(data, spec).cache()

    cols = scd2.history_columns(spec)
    assert rows(replayed.select(*cols)) == rows(merged(spark, data, spec).select(*cols))

    audit = history_integrity(replayed, "card", "card_num").first()
    assert audit["bad_keys"] == 0

    last_day = max(r[3] for r in as_rows(days))
    last = {k: v for k, v, _, d in as_rows(days) if d == last_day}
    live = {r["card_num"]: r["account_num"] for r in replayed.where(
        (F.col("end_dt") == F.lit(OPEN_END)) & (F.col("deleted_flg") == "0")).collect()}
    assert live == last
