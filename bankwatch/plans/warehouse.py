"""The stored warehouse and its daily load.

Layout under the warehouse root (all Parquet):

* ``dim_<entity>/as_of=YYYY-MM-DD/`` - each day's complete history of a
  dimension as a fresh version; the version named by the dimension's
  watermark is the current one, so a run that stops half-way leaves the
  previous version current.
* ``fact_transactions/trans_day=YYYY-MM-DD/`` - insert-only, partitioned by
  transaction date so a day's report prunes to its partitions.
* ``fact_passport_blacklist/`` - insert-only.
* ``quarantine/file_name=.../`` - rejected transaction lines, keyed by file.
* ``load_audit/file_name=.../`` - per-file reconciliation counts.
* ``rep_fraud/report_dt=YYYY-MM-DD/`` - the mart; a day's partition is
  replaced as a whole, also by an empty report.
* ``failed_files/file_name=.../`` - feed files rejected as a whole.
* ``card_tail/as_of=YYYY-MM-DD/`` - each card's last three rows before a day.
* ``corrected/`` - ids of stored transactions that were corrected.
* ``archive/file_name=.../`` - the files each run consumed.
* ``retired/file_name=.../`` - consumed files that have left the landing folder.
* ``meta/revisions/`` - corrected versions of a history, which replace the
  version of the same day: ``dim_<entity>/as_of=YYYY-MM-DD.<number>/``.
* ``meta/watermarks/as_of=YYYY-MM-DD/`` - load watermarks, written last.

Every step of ``run_day`` can be repeated: histories and mart partitions are
overwritten, facts only receive keys they lack, and the watermarks that make
the day count as loaded are written after everything else. A stopped run is
resumed by running the same day again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators.facts import (
    BROADCAST_IDS,
    FACT_TRANSACTION_COLUMNS,
    append_blacklist,
    append_transactions,
    corrected_transactions,
    repeated_ids,
)
from bankwatch.operators.scd2 import (
    SPECS,
    DimensionSpec,
    history_columns,
    insert_late_snapshot,
    merge_snapshot,
    prepare_snapshots,
)
from bankwatch.operators.rules import report_rows
from bankwatch.functions.scalars import file_date
from bankwatch.plans.reports import labelled_all, last_rows_before, report_for_day, with_open_declines
from bankwatch.plans.state import FeedTables, WarehouseState
from bankwatch.session import fresh_work_dir
from bankwatch.sources.transactions import UnusableFiles
from bankwatch.sources import snapshots as snapshot_src
from bankwatch.sources.blacklist import ingest_blacklist_files
from bankwatch.sources.feed_files import feed_file_dates, next_pending_batch
from bankwatch.sources.terminals import check_terminal_files
from bankwatch.sources.transactions import (
    accepted_transaction_lines,
    check_transaction_lines,
    quarantined_transaction_lines,
)

SCHEMA_NAME = "bankwatch"
INITIAL_WATERMARK = _dt.date(1800, 1, 1)

# Watermark rows: table name, and the feed whose files advance it (None for
# the source extracts, which advance by snapshot date).
WATERMARK_TABLES = {
    "dim_clients": None,
    "dim_accounts": None,
    "dim_cards": None,
    "dim_terminals": "terminals",
    "fact_transactions": "transactions",
    "fact_passport_blacklist": "passport_blacklist",
}
DIM_TABLES = {"client": "dim_clients", "account": "dim_accounts", "card": "dim_cards",
              "terminal": "dim_terminals"}

HISTORY_DDL = {
    "client": ("client_id string, last_name string, first_name string, patronymic string, "
               "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
               "start_dt date, end_dt date, deleted_flg string"),
    "account": ("account_num string, valid_to date, client string, start_dt date, end_dt date, "
                "deleted_flg string"),
    "card": "card_num string, account_num string, start_dt date, end_dt date, deleted_flg string",
    "terminal": ("terminal_id string, terminal_type string, terminal_city string, "
                 "terminal_address string, start_dt date, end_dt date, deleted_flg string"),
}
FACT_DDL = ("trans_id string, trans_date timestamp_ntz, amt decimal(14,2), card_num string, "
            "oper_type string, oper_result string, terminal string, update_dt date, "
            "file_name string, trans_day date")
# What sequences need of a card's last rows before a day, and whether they are declines that a
# success may follow: only those are read for the day's report.
TAIL_DDL = "trans_id string, trans_date timestamp_ntz, amt decimal(14,2), card_num string, oper_result string, declined boolean"
BLACKLIST_DDL = "passport_num string, entry_dt date, file_dt date"
MART_DDL = ("event_dt timestamp_ntz, passport string, fio string, phone string, "
            "event_type string, report_dt date")
# Watermark rows also name the history version a dimension currently reads
# (``version_dt``), which stays put when a day's file fails or is empty, and
# the number of the run that wrote them: late files are loaded out of date order.
WATERMARK_DDL = ("schema_name string, table_name string, max_update_dt date, version_dt date, "
                 "run_no bigint, as_of date")
REVISION_DDL = "table_name string, version_dt date, revision bigint, merged_dt date"


class Landing(Protocol):
    """Where feed files land: a listing plus the rows of one named file."""

    def listing(self) -> DataFrame: ...

    def transaction_lines(self, file_name: str) -> DataFrame: ...

    def terminal_rows(self, file_name: str) -> DataFrame: ...

    def blacklist_rows(self, file_name: str) -> DataFrame: ...


class SourceSystem(Protocol):
    """The bank's source tables, extracted as of a day."""

    def clients(self, day: _dt.date) -> DataFrame: ...

    def accounts(self, day: _dt.date) -> DataFrame: ...

    def cards(self, day: _dt.date) -> DataFrame: ...


@dataclass
class TableLanding:
    """A landing folder held as tables: the listing and each file's rows keyed by name."""

    feeds: FeedTables

    def listing(self) -> DataFrame:
        return self.feeds.feed_inbox

    def transaction_lines(self, file_name: str) -> DataFrame:
        return self.feeds.txn_feed.where(F.col("file_name") == file_name)

    def terminal_rows(self, file_name: str) -> DataFrame:
        return self.feeds.terminal_feed.where(F.col("file_name") == file_name)

    def blacklist_rows(self, file_name: str) -> DataFrame:
        return self.feeds.blacklist_feed.where(F.col("file_name") == file_name)


@dataclass
class TableSource:
    """Source tables held as stored daily extracts with a ``snapshot_dt`` column."""

    feeds: FeedTables

    def clients(self, day: _dt.date) -> DataFrame:
        return snapshot_src.extract_client_snapshot(self.feeds.client_snap, day)

    def accounts(self, day: _dt.date) -> DataFrame:
        return snapshot_src.extract_account_snapshot(self.feeds.account_snap, day)

    def cards(self, day: _dt.date) -> DataFrame:
        return snapshot_src.extract_card_snapshot(self.feeds.card_snap, day)


@dataclass
class DayResult:
    """What one daily run did."""

    day: _dt.date | None
    files: dict
    failed: list
    skipped_dims: list


class Warehouse:
    """A warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths and reads

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, ddl: str, *parts: str) -> DataFrame:
        try:
            return self.spark.read.schema(ddl).parquet(self.path(*parts))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], ddl)
            raise

    def bootstrap(self) -> None:
        """Create the initial watermarks; safe to repeat."""
        rows = [(SCHEMA_NAME, t, INITIAL_WATERMARK, INITIAL_WATERMARK, 0, INITIAL_WATERMARK)
                for t in WATERMARK_TABLES]
        initial = self.spark.createDataFrame(rows, WATERMARK_DDL).drop("as_of")
        initial.coalesce(1).write.mode("ignore").parquet(
            self.path("meta", "watermarks", f"as_of={INITIAL_WATERMARK.isoformat()}"))

    def watermarks(self) -> DataFrame:
        """Per table the greatest date loaded and the newest version, whichever run wrote them."""
        return self._read(WATERMARK_DDL, "meta", "watermarks").groupBy("schema_name", "table_name").agg(
            F.max("max_update_dt").alias("max_update_dt"), F.max("version_dt").alias("version_dt"))

    def versions_for(self, day: _dt.date) -> dict[str, _dt.date]:
        """The versions a run for ``day`` builds on: the newest histories up to it, and the
        card tail of the latest run, which knows of late files."""
        marks = self._read(WATERMARK_DDL, "meta", "watermarks").where(F.col("as_of") <= F.lit(day))
        found = marks.groupBy("table_name").agg(
            F.max("version_dt").alias("newest"), F.max_by("version_dt", "run_no").alias("latest")).collect()
        return {r["table_name"]: r["latest" if r["table_name"] == "fact_transactions" else "newest"] for r in found}

    def state_as_of(self, day: _dt.date) -> WarehouseState:
        """What the warehouse held once the run for ``day`` had finished.

        Histories are the versions named by that run's watermark rows; facts
        keep the rows of files dated up to ``day``.
        """
        marks = self._read(WATERMARK_DDL, "meta", "watermarks").where(F.col("as_of") <= F.lit(day))
        latest = marks.groupBy("table_name").agg(
            F.max(F.struct("as_of", "version_dt")).alias("m"))
        # One row per watermark table.
        versions = {r["table_name"]: r["m"]["version_dt"] for r in latest.collect()}
        state = self.state(versions)
        state.transactions = state.transactions.where(F.col("update_dt") <= F.lit(day))
        state.blacklist = (self.blacklist().where(F.col("file_dt") <= F.lit(day))
                           .select("passport_num", "entry_dt"))
        return state

    def watermark_values(self) -> dict[str, _dt.date]:
        # Six rows: one per watermark table.
        return {r["table_name"]: r["max_update_dt"] for r in self._marks()}

    def _marks(self) -> list:
        return self.watermarks().collect()

    def versions(self) -> dict[str, _dt.date]:
        return {r["table_name"]: r["version_dt"] for r in self._marks()}

    def history(self, entity: str, versions: dict[str, _dt.date] | None = None) -> DataFrame:
        """The current history of a dimension: the version its watermark row names."""
        versions = versions if versions is not None else self.versions()
        as_of = versions.get(DIM_TABLES[entity]) or INITIAL_WATERMARK
        if as_of == INITIAL_WATERMARK:
            return self.spark.createDataFrame([], HISTORY_DDL[entity])
        revision = self._revisions(entity).where(F.col("version_dt") == F.lit(as_of)).agg(F.max("revision")).first()[0]
        # A version that a watermark names must exist: read as empty, it would lose every key's past.
        return self.spark.read.schema(HISTORY_DDL[entity]).parquet(self._version_path(entity, as_of, revision))

    def _version_path(self, entity: str, as_of: _dt.date, revision: int | None) -> str:
        return self.path(f"dim_{entity}", f"as_of={as_of.isoformat()}{f'.{revision}' if revision else ''}")

    def _revisions(self, entity: str) -> DataFrame:
        return self._read(REVISION_DDL, "meta", "revisions").where(F.col("table_name") == DIM_TABLES[entity])

    def transactions(self) -> DataFrame:
        return self._read(FACT_DDL, "fact_transactions")

    def blacklist(self) -> DataFrame:
        return self._read(BLACKLIST_DDL, "fact_passport_blacklist")

    def mart(self) -> DataFrame:
        return self._read(MART_DDL, "rep_fraud")

    def state(self, marks: dict[str, _dt.date] | None = None) -> WarehouseState:
        """Facts and current histories; ``marks`` maps dimension tables to versions."""
        marks = marks if marks is not None else self.versions()
        return WarehouseState(
            transactions=self.transactions().select(*FACT_TRANSACTION_COLUMNS, "file_name",
                                                    "trans_day"),
            blacklist=self.blacklist().select("passport_num", "entry_dt"),
            clients=self.history("client", marks),
            accounts=self.history("account", marks),
            cards=self.history("card", marks),
            terminals=self.history("terminal", marks),
        )

    # ------------------------------------------------------------ writes

    def _write_history(self, entity: str, hist: DataFrame, day: _dt.date, revision: int | None = None) -> None:
        spec = SPECS[entity]
        (hist.select(*history_columns(spec))
         .write.mode("overwrite")
         .parquet(self._version_path(entity, day, revision)))

    def accumulate_report(self, report: DataFrame, day: _dt.date) -> None:
        """Replace the mart's ``report_dt = day`` partition with ``report``."""
        accumulate_mart(self.path("rep_fraud"), report, day)

    def _write_watermarks(self, updates: dict[str, _dt.date],
                          versions: dict[str, _dt.date], day: _dt.date) -> None:
        current = self.watermark_values()
        run = self._read(WATERMARK_DDL, "meta", "watermarks").agg(F.max("run_no")).first()[0] + 1
        rows = []
        for table in WATERMARK_TABLES:
            old = current.get(table, INITIAL_WATERMARK)
            new = updates.get(table)
            rows.append((SCHEMA_NAME, table, max(old, new) if new else old, versions.get(table), run))
        df = self.spark.createDataFrame(rows, "schema_name string, table_name string, "
                                              "max_update_dt date, version_dt date, run_no bigint")
        df.coalesce(1).write.mode("overwrite").parquet(
            self.path("meta", "watermarks", f"as_of={day.isoformat()}"))

    # ------------------------------------------------------------ the daily run

    def pending(self, landing: Landing) -> list:
        """Per feed, the next file after its watermark (at most one row per feed)."""
        self.bootstrap()
        marks = self.watermarks()
        feed_marks = [(feed, table) for table, feed in WATERMARK_TABLES.items() if feed]
        mapping = self.spark.createDataFrame(feed_marks, "feed string, table_name string")
        per_feed = mapping.join(marks, "table_name").select("feed", "max_update_dt")
        return next_pending_batch(feed_file_dates(landing.listing()), per_feed).collect()

    def run_day(self, landing: Landing, source: SourceSystem,
                day: _dt.date | None = None) -> DayResult:
        """Load one business day end to end and write its fraud report.

        ``day`` defaults to the earliest date among the pending files. Files
        of other dates stay pending.
        """
        self.bootstrap()
        pending = self.pending(landing)
        if day is None:
            if not pending:
                return DayResult(None, {}, [], [])
            day = min(p["file_dt"] for p in pending)
        files = {p["feed"]: p["file_name"] for p in pending if p["file_dt"] == day}
        marks = self.watermark_values()
        versions = self.versions_for(day)
        updates: dict[str, _dt.date] = {}
        failed: list = []
        skipped: list = []

        def load_dimension(entity: str, extract) -> None:
            if marks.get(DIM_TABLES[entity], INITIAL_WATERMARK) >= day:
                return
            snapshot = extract(day)
            if snapshot.limit(1).count() == 0:
                skipped.append(entity)
                return
            self._merge(entity, snapshot.withColumn("snapshot_dt", F.lit(day)), day, versions)
            updates[DIM_TABLES[entity]] = day
            versions[DIM_TABLES[entity]] = day

        def load_terminals(name: str) -> None:
            good, failures = check_terminal_files(landing.terminal_rows(name))
            if failures.limit(1).count() > 0:
                failures.write.mode("overwrite").parquet(
                    self.path("failed_files", f"file_name={name}"))
                failed.append(name)
            elif good.limit(1).count() == 0:
                skipped.append("terminal")
            else:
                self._merge("terminal", good, day, versions)
                versions["dim_terminals"] = day
            # The file is consumed either way; a failed file is reported, not retried.
            updates["dim_terminals"] = day

        def load_transactions(name: str) -> None:
            try:
                self._load_transactions(landing, name)
            except UnusableFiles as err:
                self.record_failed(err)
                failed.append(name)
            updates["fact_transactions"] = day

        def load_blacklist(name: str) -> None:
            self._load_blacklist(landing, name)
            updates["fact_passport_blacklist"] = day

        # The six loads touch disjoint tables, so they run as concurrent Spark jobs.
        tasks = [(load_dimension, ("client", source.clients)),
                 (load_dimension, ("card", source.cards)),
                 (load_dimension, ("account", source.accounts))]
        if "terminals" in files:
            tasks.append((load_terminals, (files["terminals"],)))
        if "transactions" in files:
            tasks.append((load_transactions, (files["transactions"],)))
        if "passport_blacklist" in files:
            tasks.append((load_blacklist, (files["passport_blacklist"],)))
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            for future in [pool.submit(fn, *args) for fn, args in tasks]:
                future.result()

        if "transactions" in files:
            tail = self._update_card_tail(day, versions)
            report = report_for_day(self.state(versions), day, tail)
            self.accumulate_report(report, day)
        self.archive(files, day)
        self._write_watermarks(updates, versions, day)
        return DayResult(day, files, failed, skipped)

    def _update_card_tail(self, day: _dt.date, versions: dict[str, _dt.date]) -> DataFrame:
        """Write, per card, the last three loaded rows dated before ``day``; returns those of ``card_tail``.

        The previous tail (named by the transactions row's ``version_dt``) is
        merged with the rows dated between its day and ``day`` and with the
        late rows loaded since, so the history is not rescanned: the stored
        fact is partitioned by transaction day, and Parquet statistics on
        ``update_dt`` skip the older files of earlier days.
        """
        columns = [c.split(" ")[0] for c in TAIL_DDL.split(", ")[:-1]]
        fact = self.transactions()
        prev = versions.get("fact_transactions")
        if prev is None or prev == INITIAL_WATERMARK or prev >= day:
            candidates = fact.where(F.col("trans_day") < F.lit(day))
        else:
            old = self._read(TAIL_DDL, "card_tail", f"as_of={prev.isoformat()}").select(*columns)
            recent = fact.where((F.col("trans_day") >= F.lit(prev)) & (F.col("trans_day") < F.lit(day)))
            # One name per file that was loaded after its successors.
            backfilled = [r["file_name"] for r in self._read("file_dt date, file_name string", "backfilled").collect()]
            late = fact.where((F.col("trans_day") < F.lit(prev))
                              & ((F.col("update_dt") > F.lit(prev)) | F.col("file_name").isin(backfilled)))
            # A late row may stand in the old tail too, after runs out of date order, and so may one that was
            # corrected since; no other row dated from then on can.
            again, corrected = late.select("trans_id"), self._read("trans_id string", "corrected")
            if not corrected.isEmpty():
                again = again.union(recent.select("trans_id").join(corrected, "trans_id", "left_semi"))
            if again.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
                again = F.broadcast(again)
            candidates = old.join(again, "trans_id", "left_anti").unionByName(recent.unionByName(late).select(*columns))
        tail = last_rows_before(candidates.select(*columns), day)
        with_open_declines(tail).write.mode("overwrite").parquet(self.path("card_tail", f"as_of={day.isoformat()}"))
        versions["fact_transactions"] = day
        return self.card_tail(day)

    def card_tail(self, day: _dt.date) -> DataFrame:
        """The rows dated before ``day`` that its report needs, as they were known when the day was run."""
        tail = self._read(TAIL_DDL, "card_tail", f"as_of={day.isoformat()}")
        # Tails stored before declines were marked have no mark: all their rows are read.
        return tail.where(F.coalesce("declined", F.lit(True))).drop("declined")

    def _merge(self, entity: str, snapshot: DataFrame, day: _dt.date,
               versions: dict[str, _dt.date]) -> None:
        spec: DimensionSpec = SPECS[entity]
        prepared = prepare_snapshots(snapshot, spec, day=day).drop("snapshot_dt")
        merged = merge_snapshot(self.history(entity, versions), prepared, spec, day)
        self._write_history(entity, merged, day)

    def _load_transactions(self, landing: Landing, name: str) -> None:
        self.load_transaction_lines(landing.transaction_lines(name), name)

    def load_transaction_lines(self, raw: DataFrame, name: str) -> int:
        """Validate one transaction file's raw lines, quarantine the rejects, append
        unseen ids to the fact and record the file's counts. Returns the file's rows in the fact."""
        checked = check_transaction_lines(raw).persist()
        accepted = accepted_transaction_lines(checked)
        (quarantined_transaction_lines(checked).drop("file_name")
         .write.mode("overwrite").parquet(self.path("quarantine", f"file_name={name}")))
        fact = self.transactions()
        repeated = repeated_ids(fact, accepted).persist()
        self.store_transactions(append_transactions(fact, accepted, repeated))
        repeated.unpersist()
        # Counted in the stored fact, so a repeated run records the same.
        inserted = self.transactions().where(F.col("file_name") == name).count()
        audit = checked.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"))
        (audit.withColumn("inserted", F.lit(inserted).cast("bigint"))
         .withColumn("skipped", F.col("accepted") - F.col("inserted"))
         .write.mode("overwrite").parquet(self.path("load_audit", f"file_name={name}")))
        checked.unpersist()
        return inserted

    def store_transactions(self, rows: DataFrame, mode: str = "append") -> None:
        """Write rows of the transaction fact into their days, or replace these days' rows."""
        (rows.withColumn("trans_day", F.to_date("trans_date"))
         .write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("trans_day").parquet(self.path("fact_transactions")))

    def correct_transactions(self, accepted: DataFrame) -> list[_dt.date]:
        """Replace stored transactions by what later files said about them; returns the days that were rewritten.

        ``accepted`` holds the accepted lines of all files. Only the days that
        lose or gain a corrected row are written again; watermarks stay as they
        are. A run that stopped half-way is put right by the next one: ids that
        it left in both days or in none are corrected like any other.
        """
        fact, work = self.transactions(), fresh_work_dir(self.spark, "corrections")
        corrected_transactions(fact, accepted).write.parquet(f"{work}/corrected")
        corrected = self.spark.read.parquet(f"{work}/corrected")
        ids = corrected.select("trans_id").distinct()
        # Days are few; the rows in them are not.
        days = sorted(r[0] for r in fact.join(ids, "trans_id", "left_semi").select("trans_day").union(
            corrected.select(F.to_date("trans_date"))).distinct().collect())
        if not days:
            return []
        ids.write.mode("append").parquet(self.path("corrected"))
        columns = [*FACT_TRANSACTION_COLUMNS, "file_name"]
        kept = fact.where(F.col("trans_day").isin(days)).join(ids, "trans_id", "left_anti").select(*columns)
        # Written aside first, since the days are read while they are replaced.
        kept.unionByName(corrected.select(*columns)).write.parquet(f"{work}/days")
        rewritten = self.spark.read.parquet(f"{work}/days")
        self.store_transactions(rewritten, "overwrite")
        left = {r[0] for r in rewritten.select(F.to_date("trans_date")).distinct().collect()}
        for day in set(days) - left:
            rewritten.limit(0).write.mode("overwrite").parquet(self.path("fact_transactions", f"trans_day={day.isoformat()}"))
        return days

    def record_failed(self, err: UnusableFiles) -> None:
        """Keep what is wrong with transaction files that cannot be read."""
        for name, problem in err.problems.items():
            self.spark.createDataFrame([(problem,)], "problem string").write.mode("overwrite").parquet(
                self.path("failed_files", f"file_name={name}"))

    def restate_day(self, day: _dt.date) -> DataFrame:
        """Report a past day again with all that is loaded now, and replace its mart partition."""
        self.accumulate_report(report_for_day(self.state(), day), day)
        return self.mart().where(F.col("report_dt") == F.lit(day))

    def backfill_transactions(self, landing: Landing, name: str, day: _dt.date) -> DataFrame:
        """Load the transaction file of ``day`` that landed after its successors, and report the day again.

        Watermarks and the other days' reports stay as they are. A file that
        cannot be read is recorded and changes nothing. Safe to repeat.
        """
        try:
            # Noted first: the next card tail must look for the file's rows, however far this gets.
            self.spark.createDataFrame([(day,)], "file_dt date").write.mode("overwrite").parquet(
                self.path("backfilled", f"file_name={name}"))
            self._load_transactions(landing, name)
        except UnusableFiles as err:
            self.record_failed(err)
        else:
            self.restate_day(day)
        self.archive({"transactions": name}, day)
        return self.mart().where(F.col("report_dt") == F.lit(day))

    def _load_blacklist(self, landing: Landing, name: str) -> None:
        self.load_blacklist_rows(landing.blacklist_rows(name), name)

    def load_blacklist_rows(self, raw: DataFrame, name: str) -> None:
        """Append the passports of one blacklist file that the fact does not hold yet."""
        rows = ingest_blacklist_files(raw)
        fresh = append_blacklist(self.blacklist(), rows)
        (fresh.withColumn("file_dt", file_date(F.lit(name)))
         .write.mode("append").parquet(self.path("fact_passport_blacklist")))

    def apply_terminal_file(self, raw: DataFrame, name: str, day: _dt.date) -> str:
        """Apply one terminal snapshot file if it is newer than the last applied one.

        Returns ``applied``, ``skipped`` (dated on or before the last applied
        snapshot; recorded under ``skipped_snapshots``) or ``failed``.
        """
        marks = self.watermark_values()
        versions = self.versions()
        if marks.get("dim_terminals", INITIAL_WATERMARK) >= day:
            self.spark.createDataFrame([(day, marks["dim_terminals"])],
                                       "file_dt date, last_applied date").write.mode(
                "overwrite").parquet(self.path("skipped_snapshots", f"file_name={name}"))
            return "skipped"
        good, failures = check_terminal_files(raw)
        outcome = "applied"
        if failures.limit(1).count() > 0:
            failures.write.mode("overwrite").parquet(self.path("failed_files", f"file_name={name}"))
            outcome = "failed"
        elif good.limit(1).count() > 0:
            self._merge("terminal", good, day, versions)
            versions["dim_terminals"] = day
        self._write_watermarks({"dim_terminals": day}, versions, day)
        return outcome

    def snapshot_days(self, entity: str) -> list[_dt.date]:
        """The days whose snapshots the current history holds, late ones included."""
        marks = self._read(WATERMARK_DDL, "meta", "watermarks").where(
            (F.col("table_name") == DIM_TABLES[entity]) & (F.col("version_dt") > F.lit(INITIAL_WATERMARK)))
        # One row per loaded day.
        days = marks.select("version_dt").union(self._revisions(entity).select("merged_dt")).distinct().collect()
        return sorted(r[0] for r in days)

    def merge_late_terminal_file(self, raw: DataFrame, name: str, day: _dt.date) -> str:
        """Merge a terminal snapshot that landed after its successors at its own date.

        The corrected history is written beside the current version and then
        takes its place; watermarks stay as they are. Returns ``merged``,
        ``empty``, or ``failed`` for a file that fails validation, which leaves
        the history untouched. Merging a file again changes nothing.
        """
        later = [d for d in self.snapshot_days("terminal") if d > day]
        if not later:
            raise ValueError(f"{name} is not late: no later snapshot has been applied")
        good, failures = check_terminal_files(raw)
        if not failures.isEmpty():
            failures.write.mode("overwrite").parquet(self.path("failed_files", f"file_name={name}"))
            return "failed"
        if good.isEmpty():
            return "empty"
        spec, version = SPECS["terminal"], self.versions()["dim_terminals"]
        snapshot = prepare_snapshots(good, spec).drop("snapshot_dt")
        corrected = insert_late_snapshot(self.history("terminal"), snapshot, spec, day, later[0])
        number = 1 + (self._revisions("terminal").agg(F.max("revision")).first()[0] or 0)
        self._write_history("terminal", corrected, version, number)
        self.spark.createDataFrame([("dim_terminals", version, number, day)], REVISION_DDL).coalesce(1).write.mode(
            "append").parquet(self.path("meta", "revisions"))
        self.archive({"terminals": name}, day)
        return "merged"

    def merge_skipped_terminal_files(self, landing: Landing) -> dict[str, str]:
        """Merge every terminal file that was skipped because a later one had been applied."""
        skipped = self._read("file_dt date, file_name string", "skipped_snapshots").orderBy("file_dt").collect()
        return {r["file_name"]: self.merge_late_terminal_file(landing.terminal_rows(r["file_name"]), r["file_name"], r["file_dt"])
                for r in skipped}

    def archive(self, files: dict, day: _dt.date) -> None:
        """Note files as consumed: what they hold is stored, so they may leave the landing folder."""
        for feed, name in files.items():
            manifest = self.spark.createDataFrame(
                [(feed, day)], "feed string, load_dt date")
            manifest.write.mode("overwrite").parquet(self.path("archive", f"file_name={name}"))

    def retire_files(self, landing: Landing, move: Callable[[str, str], None]) -> DataFrame:
        """Have every consumed file that is still landed moved to the archive under a new name.

        ``move(name, new_name)`` belongs to whoever owns the landing folder;
        the warehouse itself never moves or removes a landed file. Returns
        ``file_name, feed, archived_as`` of all files retired so far. A run
        that stopped half-way is finished by the next one.
        """
        consumed = self._read("feed string, load_dt date, file_name string", "archive")
        landed = landing.listing().select("file_name")
        # A few files a day.
        for r in consumed.join(landed, "file_name", "left_semi").orderBy("load_dt", "file_name").collect():
            new_name = f"{r['file_name']}.backup"
            move(r["file_name"], new_name)
            self.spark.createDataFrame([(r["feed"], new_name)], "feed string, archived_as string").write.mode(
                "overwrite").parquet(self.path("retired", f"file_name={r['file_name']}"))
        return self._read("feed string, archived_as string, file_name string", "retired").select(
            "file_name", "feed", "archived_as")

    def restate_mart(self, days: Collection[_dt.date] | None = None) -> list[_dt.date]:
        """Bring past reports up to date with everything loaded since; returns the days that were rewritten.

        All reported days, or the given ones, are reported again in one pass
        over the stored state. Only days whose rows differ are replaced.
        """
        state, reported = self.state(), F.col("report_dt")
        stored = self.mart() if days is None else self.mart().where(reported.isin(list(days)))
        if days is None:
            days = [r[0] for r in self._read("feed string, load_dt date, file_name string", "archive")
                    .where("feed = 'transactions'").select("load_dt").distinct().collect()]  # one row per day
        fresh = report_rows(labelled_all(state), F.to_date("trans_date")).where(reported.isin(list(days)))
        work = f"{fresh_work_dir(self.spark, 'restated')}/mart"
        fresh.write.partitionBy("report_dt").parquet(work)
        fresh = self.spark.read.schema(MART_DDL).parquet(work)
        columns = [c.split(" ")[0] for c in MART_DDL.split(", ")]
        counts = [df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")) for df in (stored, fresh)]
        changed = counts[0].exceptAll(counts[1]).union(counts[1].exceptAll(counts[0])).select("report_dt").distinct()
        rewritten = sorted(r[0] for r in changed.collect())
        for day in rewritten:
            self.accumulate_report(fresh.where(reported == F.lit(day)), day)
        return rewritten

    def run_until(self, landing: Landing, source: SourceSystem,
                  last_day: _dt.date | None = None) -> list[DayResult]:
        """Run day after day while files are pending (up to ``last_day``)."""
        done = []
        while True:
            pending = self.pending(landing)
            if not pending:
                return done
            day = min(p["file_dt"] for p in pending)
            if last_day is not None and day > last_day:
                return done
            done.append(self.run_day(landing, source, day))

    def run_complete_days(self, landing: Landing, source: SourceSystem, first_day: _dt.date,
                          closed_days: Collection[_dt.date] = ()) -> list[DayResult]:
        """Run the days that are due, in order, and stop before the first whose files have not all landed.

        The first day due is the one after the last that was run, or
        ``first_day`` in an empty warehouse. Files may land in any order: a
        missing one holds back its day and all later ones. Days on which no
        files are sent have to be named in ``closed_days``.
        """
        self.bootstrap()
        day = max(first_day, self.watermark_values()["fact_transactions"] + _dt.timedelta(days=1))
        feeds = {feed for feed in WATERMARK_TABLES.values() if feed}
        # One row per landed file of a day that is still due.
        due = feed_file_dates(landing.listing()).where(F.col("file_dt") >= F.lit(day)).select("file_dt", "feed").collect()
        done = []
        while day in closed_days or {r["feed"] for r in due if r["file_dt"] == day} == feeds:
            if day not in closed_days:
                done.append(self.run_day(landing, source, day))
            day += _dt.timedelta(days=1)
        return done


def accumulate_mart(mart_dir: str, report: DataFrame, day: _dt.date) -> None:
    """Replace the mart partition ``report_dt = day`` with the report's rows.

    The partition's folder is overwritten directly, so an empty report leaves
    the day empty instead of keeping an older run's rows.
    """
    (report.where(F.col("report_dt") == F.lit(day)).drop("report_dt")
     .hint("rebalance")
     .write.mode("overwrite")
     .parquet(f"{mart_dir.rstrip('/')}/report_dt={day.isoformat()}"))


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The accumulated mart with its ``report_dt`` partition column."""
    return spark.read.schema(MART_DDL).parquet(mart_dir)

