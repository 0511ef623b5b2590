"""Files that land out of order: held-back days, late terminal snapshots, archiving and restated reports."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bankwatch.operators import scd2
from bankwatch.plans import jobs
from bankwatch.plans.state import FeedTables
from bankwatch.plans.warehouse import TableLanding, TableSource, Warehouse
from bankwatch.session import fresh_work_dir
from tests.conftest import rows

FIRST, LAST = dt.date(2025, 2, 24), dt.date(2025, 2, 27)


class PartlyLanded(TableLanding):
    """A landing folder that holds only the files in ``landed``."""

    landed: tuple = ()

    def listing(self):
        return super().listing().where(F.col("file_name").isin(*self.landed, ""))


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("late", [0, 1, 3, 4])
def test_a_late_snapshot_is_merged_as_if_in_time(spark, late):
    draw = random.Random(late)
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=2 * i) for i in range(6)]
    seen = [(f"t{key}", draw.choice(["ATM", "POS"]), draw.choice(["Omsk", None]), "x", day)
            for key in range(400) for day in days if draw.random() < 0.6]
    seen += [("t-always", "ATM", None, "x", day) for day in days]
    data = spark.createDataFrame(seen, "terminal_id string, terminal_type string, terminal_city string, "
                                       "terminal_address string, snapshot_dt date")
    spec, day = scd2.TERMINALS, days[late]
    whole = rows(scd2.replay_history(data, spec))
    history = scd2.replay_history(data.where(F.col("snapshot_dt") != day), spec)
    snapshot = data.where(F.col("snapshot_dt") == day).drop("snapshot_dt")
    for _ in range(2):
        history = scd2.insert_late_snapshot(history, snapshot, spec, day, days[late + 1])
        assert rows(history) == whole


def test_late_snapshots_of_clients_are_refused(spark):
    with pytest.raises(ValueError, match="client"):
        scd2.insert_late_snapshot(spark.range(0), spark.range(0), scd2.CLIENTS, FIRST, LAST)


@pytest.fixture(scope="module")
def landed_one_by_one(spark, small_tables):
    """Days run after each landed file; the terminals of the 27th land after the files of the 28th."""
    feeds = FeedTables.from_parquet(spark, small_tables)
    order = [r["file_name"] for r in feeds.feed_inbox.orderBy("modification_time").collect()]
    root, landing, source = fresh_work_dir(spark, "test"), PartlyLanded(feeds), TableSource(feeds)
    runs = {}
    for at in range(1, 1 + order.index("terminals_27022025.xlsx")):
        landing.landed = tuple(order[:at])
        if not landing.landed[-1].startswith(("transactions_", "terminals_", "passport_")):
            continue
        # A new object each time: nothing but the stored tables is known.
        runs |= {r.day: landing.landed[-1] for r in Warehouse(spark, root).run_complete_days(landing, source, FIRST)}
    held_back = dict(runs)
    landing.landed = tuple(order[:1 + order.index("terminals_27022025.xlsx")])
    wh = Warehouse(spark, root)
    after = [r.day for r in wh.run_complete_days(landing, source, FIRST)]
    return wh, landing, held_back, after


def test_days_wait_for_their_files(spark, small_tables, landed_one_by_one):
    wh, _, held_back, after = landed_one_by_one
    assert held_back == {FIRST: "terminals_24022025.xlsx", dt.date(2025, 2, 25): "transactions_25022025.txt",
                         dt.date(2025, 2, 26): "terminals_26022025.xlsx"}
    assert after == [LAST, dt.date(2025, 2, 28)]
    expected = jobs.warehouse_replay_all_days(spark, small_tables).where(F.col("report_dt") <= after[-1])
    assert bag(wh.mart()) == bag(expected)


def test_only_consumed_files_are_archived(landed_one_by_one):
    wh, landing, _, _ = landed_one_by_one
    strays = {n for n in landing.landed if n.startswith(("~", "transactions_31", "terminals_2025"))}
    moved = {}

    def move(name, new_name):
        if len(moved) == 5 and "stopped" not in moved:
            moved["stopped"] = None
            raise OSError("stopped half-way")
        moved[name] = new_name
        landing.landed = tuple(n for n in landing.landed if n != name)

    with pytest.raises(OSError):
        wh.retire_files(landing, move)
    retired = {r.file_name: r.archived_as for r in wh.retire_files(landing, move).collect()}
    moved.pop("stopped")
    assert retired == moved == {n: f"{n}.backup" for n in moved} and len(moved) == 15
    assert set(landing.landed) == strays
    assert wh.retire_files(landing, move).count() == 15


def test_restating_the_mart_equals_each_day_restated(spark, small_tables):
    feeds = FeedTables.from_parquet(spark, small_tables)
    wh = Warehouse(spark, fresh_work_dir(spark, "test"))
    wh.run_until(TableLanding(feeds), TableSource(feeds), last_day=dt.date(2025, 2, 26))
    before = wh.mart().groupBy("report_dt").count().count()
    changed = wh.restate_mart()
    assert changed and dt.date(2025, 2, 26) not in changed
    restated = bag(wh.mart())
    for day in (FIRST, dt.date(2025, 2, 25), dt.date(2025, 2, 26)):
        wh.restate_day(day)
    assert bag(wh.mart()) == restated and wh.restate_mart() == []
    assert wh.mart().groupBy("report_dt").count().count() == before
