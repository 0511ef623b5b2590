"""The stored warehouse: late files, repeated runs, the load audit and restated days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bankwatch.operators import facts
from bankwatch.operators.enrich import with_terminal
from bankwatch.operators.graph import connected_components
from bankwatch.plans.jobs import load_reconciliation
from bankwatch.plans.reports import day_window_input, last_rows_before
from bankwatch.plans.state import FeedTables
from bankwatch.plans.warehouse import HISTORY_DDL, TableLanding, TableSource, Warehouse
from bankwatch.session import fresh_work_dir
from bankwatch.sources.transactions import UnusableFiles, parse_transaction_text

DAY = dt.date(2025, 2, 25)
LATE = ["transactions_25022025.txt", "terminals_25022025.xlsx"]


class Without(TableLanding):
    """A landing folder where some files have not arrived yet."""

    missing: tuple = ()

    def listing(self):
        return super().listing().where(~F.col("file_name").isin(*self.missing, ""))


@pytest.fixture(scope="module")
def late_load(spark, small_tables):
    """Three days run without two files of 25 February, which land afterwards."""
    feeds = FeedTables.from_parquet(spark, small_tables)
    wh, landing, source = Warehouse(spark, fresh_work_dir(spark, "test")), Without(feeds), TableSource(feeds)
    landing.missing = (*LATE, "transactions_26022025.txt", "terminals_26022025.xlsx")
    wh.run_until(landing, source, last_day=DAY + dt.timedelta(1))
    before = wh.state_as_of(DAY + dt.timedelta(1)).clients.count()
    landing.missing = ("transactions_26022025.txt", "terminals_26022025.xlsx")
    runs = wh.run_until(landing, source, last_day=DAY + dt.timedelta(1))
    return wh, runs, before


def test_late_files_load_once(late_load):
    wh, runs, before = late_load
    assert [r.day for r in runs] == [DAY]
    assert sorted(runs[0].files.values()) == sorted(LATE)
    marks = wh.watermark_values()
    assert marks["fact_transactions"] == marks["dim_terminals"] == DAY
    assert marks["dim_clients"] == DAY + dt.timedelta(1)
    # Each day keeps its own versions.
    assert wh.state_as_of(DAY).clients.where(F.col("start_dt") > DAY).isEmpty()
    assert wh.state_as_of(DAY + dt.timedelta(1)).clients.count() == before


def test_audit_equals_reconciliation_also_when_repeated(spark, small_tables, late_load):
    wh = late_load[0]
    columns = ["lines", "accepted", "quarantined", "inserted", "skipped"]
    expected = {r["file_name"]: r for r in load_reconciliation(spark, small_tables).collect()}
    feeds = FeedTables.from_parquet(spark, small_tables)
    for _ in range(2):
        audit = spark.read.parquet(wh.path("load_audit")).collect()
        assert len(audit) == 2
        for r in audit:
            assert [r[c] for c in columns] == [expected[r["file_name"]][c] for c in columns]
            assert r["inserted"] > 0
        # As if the run had stopped after it wrote the fact.
        wh.load_transaction_lines(feeds.txn_feed.where(F.col("file_name") == LATE[0]), LATE[0])


def test_restating_replaces_one_day(late_load):
    wh = late_load[0]
    others = sorted(map(tuple, wh.mart().where(F.col("report_dt") != DAY).collect()), key=str)
    wh.restate_day(DAY)
    first = wh.restate_day(DAY).count()
    assert first == wh.mart().where(F.col("report_dt") == DAY).count()
    assert others == sorted(map(tuple, wh.mart().where(F.col("report_dt") != DAY).collect()), key=str)
    wh.accumulate_report(wh.mart().limit(0), DAY)
    assert wh.mart().where(F.col("report_dt") == DAY).isEmpty()


def test_a_missing_history_version_is_an_error(late_load):
    with pytest.raises(AnalysisException):
        late_load[0].history("client", {"dim_clients": dt.date(2024, 1, 1)}).count()


def lines(spark, *texts):
    return spark.createDataFrame([(t, "f.txt") for t in texts], "value string, file_name string")


@pytest.mark.parametrize("header", [
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal;note",
    '"transaction_id";"transaction_date";"amount";"card_num";"oper_type";"oper_result";"terminal";"note"',
    " TRANSACTION_ID ; Transaction_Date;AMOUNT;card_num ;oper_type;oper_result;terminal;note"])
def test_headers_bind_by_name(spark, header):
    (row,) = parse_transaction_text(lines(spark, header, "1;2025-02-24 10:00:00;5,00;4;PAYMENT;SUCCESS;A1;x")).collect()
    assert (row.transaction_id, row.amount, row.terminal) == ("1", "5,00", "A1")


def test_an_extra_first_column_shifts_nothing(spark):
    (row,) = parse_transaction_text(lines(
        spark, "no;transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal", "9;1;d;5;4;P;S;A1")).collect()
    assert (row.transaction_id, row.terminal) == ("1", "A1")


@pytest.mark.parametrize("header", ["transaction_id;amount", "1;2;3"])
def test_unusable_files_are_named(spark, header):
    with pytest.raises(UnusableFiles, match="f.txt: no "):
        parse_transaction_text(lines(spark, header, "1;2"))


def test_long_chains_are_one_group(spark):
    order = [*range(0, 300, 2), *range(299, 0, -2)]  # the highest ids lie in the middle
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*range(300), 900]], "node long")
    labels = {r["node"]: r["label"] for r in connected_components(nodes, edges).collect()}
    assert labels == dict.fromkeys(range(300), 0) | {900: 900}


def test_a_backfilled_file_changes_only_its_day(spark, small_tables):
    feeds, missed = FeedTables.from_parquet(spark, small_tables), dt.date(2025, 2, 24)
    wh, landing, source = Warehouse(spark, fresh_work_dir(spark, "test")), Without(feeds), TableSource(feeds)
    name = "transactions_24022025.txt"
    landing.missing = (name,)
    wh.run_until(landing, source, last_day=DAY)
    stored = wh.transactions().count()
    marks, other = wh.watermark_values(), sorted(map(str, wh.mart().collect()))
    counts = {wh.backfill_transactions(landing, name, missed).count() for _ in range(2)}
    assert len(counts) == 1 and counts != {0}
    assert wh.watermark_values() == marks
    assert sorted(map(str, wh.mart().where(F.col("report_dt") != missed).collect())) == other
    ids = wh.transactions().select("trans_id")
    assert ids.count() == ids.distinct().count() > stored
    # The next day's report finds the cards' earlier rows in the file as well.
    wh.run_day(landing, source, DAY + dt.timedelta(1))
    tail = spark.read.parquet(wh.path("card_tail", "as_of=2025-02-26")).select("trans_id")
    expected = last_rows_before(wh.transactions(), DAY + dt.timedelta(1)).select("trans_id")
    assert sorted(tail.collect()) == sorted(expected.collect())


def test_corrections_rewrite_only_their_days(spark):
    def rows(*found):
        return spark.createDataFrame(list(found), "trans_id string, at string, amt int, update_dt date, file_name string").selectExpr(
            "trans_id", "cast(at as timestamp_ntz) trans_date", "cast(amt as decimal(14,2)) amt", "'c' card_num", "'PAYMENT' oper_type",
            "'SUCCESS' oper_result", "cast(null as string) terminal", "update_dt", "file_name")

    first, later = dt.date(2025, 2, 24), dt.date(2025, 2, 26)
    loaded = [("same", "2025-02-24 10:00:00", 1, first, "f1"), ("amount", "2025-02-24 11:00:00", 2, first, "f1"),
              ("moved", "2025-02-20 10:00:00", 3, first, "f1"), ("alone", "2025-02-22 10:00:00", 4, first, "f1")]
    again = [("same", "2025-02-24 10:00:00", 1, later, "f3"), ("amount", "2025-02-24 11:00:00", 9, DAY, "f2"),
             ("amount", "2025-02-24 11:00:00", 5, later, "f3"), ("amount", "2025-02-24 11:00:00", 6, later, "f3"),
             ("moved", "2025-02-25 10:00:00", 3, DAY, "f2")]
    wh = Warehouse(spark, fresh_work_dir(spark, "test"))
    wh.store_transactions(rows(*loaded))
    lines = rows(*loaded, *again)
    expected = [("alone", 4, first), ("amount", 5, later), ("moved", 3, DAY), ("same", 1, first)]
    untouched = spark.read.parquet(wh.path("fact_transactions", "trans_day=2025-02-22")).inputFiles()
    assert wh.correct_transactions(lines) == [dt.date(2025, 2, 20), first, DAY]
    for _ in range(2):
        stored = wh.transactions().orderBy("trans_id").collect()
        assert [(r.trans_id, r.amt, r.update_dt) for r in stored] == expected
        assert wh.correct_transactions(lines) == []
    assert spark.read.parquet(wh.path("fact_transactions", "trans_day=2025-02-22")).inputFiles() == untouched
    # As if a run had stopped between the two days of a moved row.
    wh.store_transactions(rows(loaded[2]))
    wh.correct_transactions(lines)
    assert [(r.trans_id, r.amt, r.update_dt) for r in wh.transactions().orderBy("trans_id").collect()] == expected


def test_a_card_tail_takes_one_shuffle(spark, capsys):
    fact = spark.range(40).selectExpr(
        "cast(id as string) trans_id", "if(id % 4 = 0, 'rare', 'busy') card_num",
        "timestamp_ntz'2025-02-20 00:00:00' + make_dt_interval(0, cast(3 * id as int)) trans_date")
    tail = last_rows_before(fact, DAY)
    tail.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(int(r.trans_id) for r in tail.collect()) == [28, 32, 36, 37, 38, 39]


def test_a_large_batch_leaves_most_stored_ids_where_they_are(spark, monkeypatch):
    def lines(ids):
        return ids.selectExpr(
            "cast(id as string) trans_id", "timestamp_ntz'2025-02-25 10:00:00' trans_date", "cast(1 as decimal(14,2)) amt", "'c' card_num",
            "'PAYMENT' oper_type", "'SUCCESS' oper_result", "'T' terminal", "date'2025-02-25' update_dt", "'f' file_name")

    monkeypatch.setattr(facts, "BROADCAST_IDS", 100)
    stored, batch = lines(spark.range(50_000)), lines(spark.range(49_000, 52_000))
    assert sorted(int(r.trans_id) for r in facts.append_transactions(stored, batch).collect()) == list(range(50_000, 52_000))
    sent = {int(r.trans_id) for r in facts.possibly_among(stored.select("trans_id"), batch.select("trans_id"), 3_000).collect()}
    assert sent >= set(range(49_000, 50_000)) and len(sent) < 8_000


def test_only_lines_of_repeated_ids_are_shuffled(spark):
    def lines(ids, amount):
        return ids.selectExpr(
            "cast(id as string) trans_id", "timestamp_ntz'2025-02-25 10:00:00' trans_date", f"cast({amount} as decimal(14,2)) amt", "'c' card_num",
            "'PAYMENT' oper_type", "'SUCCESS' oper_result", "'T' terminal", "date'2025-02-25' update_dt", "'f' file_name")

    stored = lines(spark.range(1_000), 1)
    batch = lines(spark.range(990, 30_000), 3).union(lines(spark.range(20_000, 20_010), 2)).union(lines(spark.range(1), 1).withColumn("trans_id", F.lit(None)))
    repeated = facts.repeated_ids(stored, batch)
    assert repeated.count() == 20
    added = {r.trans_id: r.amt for r in facts.append_transactions(stored, batch).collect()}
    assert added == {str(i): 2 if 20_000 <= i < 20_010 else 3 for i in range(1_000, 30_000)}
    assert facts.split_by_ids(batch, repeated, batch.count())[0].count() < 100


def test_a_day_reads_only_declines_that_a_success_may_follow(spark):
    # Three cards' rows before the day, oldest first: R was declined, S succeeded.
    rows = [(f"{card}{i}", card, i, {"R": "REJECT", "S": "SUCCESS"}.get(result))
            for card, results in (("a", "RSRR"), ("b", "RRS"), ("c", "RRRR"), ("d", "R?R")) for i, result in enumerate(results)]
    fact = spark.createDataFrame(rows, "trans_id string, card_num string, n int, oper_result string").selectExpr(
        "trans_id", "card_num", "oper_result", "timestamp_ntz'2025-02-20 00:00:00' + make_dt_interval(0, n) trans_date")
    before = day_window_input(fact, DAY)
    assert sorted(r.trans_id for r in before.collect()) == ["a2", "a3", "c1", "c2", "c3", "d2"]


def test_terminals_are_sent_to_the_fact(spark, capsys):
    fact = spark.createDataFrame([("1", "t", DAY), ("2", None, DAY)], "trans_id string, terminal string, trans_date date")
    terminals = spark.createDataFrame([("t", "ATM", "City", "Street", DAY, dt.date(2999, 12, 31), "0")], HISTORY_DDL["terminal"])
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_terminal(fact, terminals)
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {r.trans_id: r.terminal_city for r in found.collect()} == {"1": "City", "2": None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)
