"""Type-2 history: a hand-checked timeline, replay against day-by-day merges, laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankwatch.functions.scalars import OPEN_END
from bankwatch.operators import scd2
from bankwatch.operators.analytics import history_integrity
from bankwatch.plans import state as st
from bankwatch.session import shared_dir
from tests.conftest import rows

D = dt.date
CLIENT_DDL = ("client_id string, last_name string, first_name string, patronymic string, "
              "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
              "create_dt date, snapshot_dt date")


def client(key, phone, day, dob=D(1980, 1, 1)):
    return (key, "Ivanova", "Anna", "Petrovna", dob, "0001 000001", None, phone,
            D(2020, 1, 1), day)


def timeline(spark):
    # One tracked client "c1" and a companion "c2" that keeps every snapshot non-empty.
    days = {
        D(2021, 3, 1): [client("c1", "P1", D(2021, 3, 1))],
        D(2021, 3, 2): [client("c1", "P1", D(2021, 3, 2), dob=D(1980, 1, 2))],
        D(2021, 3, 3): [client("c1", None, D(2021, 3, 3), dob=D(1980, 1, 2))],
        D(2021, 3, 4): [client("c1", None, D(2021, 3, 4), dob=D(1980, 1, 2))],
        D(2021, 3, 5): [],
        D(2021, 3, 6): [],
        D(2021, 3, 7): [client("c1", "P2", D(2021, 3, 7), dob=D(1980, 1, 2))],
    }
    for day, snap in days.items():
        snap.append(client("c2", "Q", day))
    return days


EXPECTED_C1 = [
    ("P1", D(2020, 1, 1), D(2021, 3, 2), "0", D(1980, 1, 1)),
    (None, D(2021, 3, 3), D(2021, 3, 4), "0", D(1980, 1, 2)),
    (None, D(2021, 3, 5), D(2021, 3, 6), "1", D(1980, 1, 2)),
    ("P2", D(2021, 3, 7), OPEN_END, "0", D(1980, 1, 2)),
]


def c1_versions(hist):
    got = hist.where(F.col("client_id") == "c1").select(
        "phone", "start_dt", "end_dt", "deleted_flg", "date_of_birth").orderBy("start_dt")
    return [tuple(r) for r in got.collect()]


def test_replay_timeline(spark):
    days = timeline(spark)
    snaps = spark.createDataFrame([r for v in days.values() for r in v], CLIENT_DDL)
    hist = scd2.replay_history(snaps, scd2.CLIENTS)
    assert c1_versions(hist) == EXPECTED_C1
    log = scd2.change_log(snaps, scd2.CLIENTS).where(F.col("key_value") == "c1")
    assert rows(log.select("snapshot_dt", "action")) == [
        (D(2021, 3, 1), "new"), (D(2021, 3, 3), "changed"), (D(2021, 3, 5), "deleted"),
        (D(2021, 3, 7), "returned")]


def fold_merges(spark, snapshots_by_day, spec, ddl_values):
    shared_dir(spark)
    hist = scd2.empty_history(spark, spec, ddl_values)
    for day in sorted(snapshots_by_day):
        snap = snapshots_by_day[day]
        if snap.limit(1).count() == 0:
            continue
        prepared = scd2.prepare_snapshots(snap, spec).drop("snapshot_dt")
        # Each day's history is checkpointed, as a stored version would be.
        hist = scd2.merge_snapshot(hist, prepared, spec, day).checkpoint()
    return hist


CLIENT_TYPES = {"date_of_birth": "date", "passport_valid_to": "date"}


def test_merge_timeline_and_repeat(spark):
    days = timeline(spark)
    hist = scd2.empty_history(spark, scd2.CLIENTS, CLIENT_TYPES)
    for day in sorted(days):
        snap = spark.createDataFrame(days[day], CLIENT_DDL)
        prepared = scd2.prepare_snapshots(snap, scd2.CLIENTS).drop("snapshot_dt")
        hist = scd2.merge_snapshot(hist, prepared, scd2.CLIENTS, day).cache()
        if day == D(2021, 3, 3):
            again = scd2.merge_snapshot(hist, prepared, scd2.CLIENTS, day)
            assert rows(again) == rows(hist)
    assert c1_versions(hist) == EXPECTED_C1


def test_conflicting_rows_fail(spark):
    snap = spark.createDataFrame(
        [client("c1", "P1", D(2021, 3, 1)), client("c1", "P9", D(2021, 3, 1)),
         client("c1", "P1", D(2021, 3, 1))], CLIENT_DDL)
    with pytest.raises(Exception, match="conflicting"):
        scd2.replay_history(snap, scd2.CLIENTS).collect()


def test_exact_repeats_count_once(spark):
    snap = spark.createDataFrame([client("c1", "P1", D(2021, 3, 1))] * 3, CLIENT_DDL)
    assert scd2.replay_history(snap, scd2.CLIENTS).count() == 1


@pytest.mark.parametrize("entity", ["client", "account", "card", "terminal"])
def test_replay_equals_daily_merges(spark, small_tables, entity):
    feeds = st.FeedTables.from_parquet(spark, small_tables)
    snaps = {"client": st.client_snapshots, "account": st.account_snapshots,
             "card": st.card_snapshots, "terminal": st.terminal_snapshots}[entity](feeds).cache()
    spec = scd2.SPECS[entity]
    days = sorted(r[0] for r in snaps.select("snapshot_dt").distinct().collect())
    types = {c: f.dataType.simpleString() for c in spec.values
             for f in snaps.schema.fields if f.name == c}
    by_day = {d: snaps.where(F.col("snapshot_dt") == d) for d in days}
    folded = fold_merges(spark, by_day, spec, types)
    replayed = scd2.replay_history(snaps, spec)
    cols = scd2.history_columns(spec)
    assert rows(folded.select(*cols)) == rows(replayed.select(*cols))
    audit = history_integrity(replayed, entity, spec.key).first()
    assert audit["bad_keys"] == 0
    assert audit["open_rows"] == audit["keys"]


def test_a_merge_shuffles_each_row_of_a_snapshot_once(spark, capsys):
    day = D(2021, 3, 1)
    snapshot = spark.createDataFrame([("c", "a", None, day)] * 2, "card_num string, account_num string, create_dt date, snapshot_dt date")
    prepared = scd2.prepare_snapshots(snapshot, scd2.CARDS, day=day)
    prepared.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "min(" not in plan[plan.index("Exchange"):]
    assert prepared.count() == 1
