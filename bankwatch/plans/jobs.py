"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input (see ``FeedTables``). Every job
returns a lazy DataFrame; nothing is collected to the driver. Date
parameters default to days inside the ten-day sample period (2025-02-24 to
2025-03-05) and can be passed explicitly.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import analytics, graph, investigation, model, runs, velocity
from bankwatch.operators.enrich import ENRICHED_COLUMNS, enrich_all_versions
from bankwatch.operators.facts import FACT_TRANSACTION_COLUMNS
from bankwatch.operators.features import FEATURE_COLUMNS
from bankwatch.operators.rules import RULE_FLAGS, hits
from bankwatch.operators.scd2 import SPECS, change_log, history_columns
from bankwatch.plans import reports
from bankwatch.plans.state import (
    FEED_TABLES,
    FeedTables,
    accepted_lines,
    account_snapshots,
    build_state,
    card_snapshots,
    client_snapshots,
    history,
    terminal_snapshots,
)
from bankwatch.sources import blacklist as blacklist_src
from bankwatch.sources import feed_files
from bankwatch.sources import snapshots as snapshot_src
from bankwatch.sources import terminals as terminal_src
from bankwatch.sources import transactions as txn_src
from bankwatch.session import fresh_work_dir
from bankwatch.plans.warehouse import (
    TableLanding,
    TableSource,
    Warehouse,
    accumulate_mart,
    read_mart,
)

REPORT_DAY = _dt.date(2025, 3, 1)
RESTATE_DAY = _dt.date(2025, 2, 28)
WATCH_DAY = _dt.date(2025, 3, 5)
DIRECTORY_DAY = _dt.date(2025, 2, 27)
PENDING_WATERMARK = _dt.date(2025, 2, 25)
EXTRACT_DAY = _dt.date(2025, 3, 1)
HOLDOUT_DAY = _dt.date(2025, 3, 3)
AUDIT_DAYS = (_dt.date(2025, 2, 24), _dt.date(2025, 3, 5))


def _feeds(spark: SparkSession, tables_dir: str) -> FeedTables:
    return FeedTables.from_parquet(spark, tables_dir)


def _state(spark: SparkSession, tables_dir: str, up_to: _dt.date | None = None):
    return build_state(_feeds(spark, tables_dir), up_to)


# ---------------------------------------------------------------- landed files

def feed_file_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are feed files, with their feed and business date."""
    return feed_files.feed_file_dates(_feeds(spark, tables_dir).feed_inbox).select(
        "file_name", "feed", "file_dt")


def next_pending_batch(spark: SparkSession, tables_dir: str,
                       watermark: _dt.date = PENDING_WATERMARK) -> DataFrame:
    """Per feed, the earliest file dated after ``watermark``."""
    files = feed_files.feed_file_dates(_feeds(spark, tables_dir).feed_inbox)
    marks = files.select("feed").distinct().withColumn("max_update_dt", F.lit(watermark))
    return feed_files.next_pending_batch(files, marks)


# ---------------------------------------------------------------- ingest

def ingest_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, typed transaction lines (repeats kept)."""
    return txn_src.ingest_transaction_lines(_feeds(spark, tables_dir).txn_feed)


def quarantine_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected transaction lines, untouched, with the first failed check."""
    return txn_src.quarantine_transaction_lines(_feeds(spark, tables_dir).txn_feed)


def ingest_terminal_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of every valid terminal file, dated by the file name."""
    return terminal_src.ingest_terminal_snapshots(_feeds(spark, tables_dir).terminal_feed)


def ingest_blacklist_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blacklist rows with a passport, renamed to the fact's names, with the file date."""
    return blacklist_src.ingest_blacklist_files(_feeds(spark, tables_dir).blacklist_feed)


def load_transactions_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only transaction fact after loading every file in date order."""
    return _state(spark, tables_dir).transactions.select(*FACT_TRANSACTION_COLUMNS)


def load_blacklist_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only blacklist fact after loading every file in date order."""
    return _state(spark, tables_dir).blacklist


def extract_client_snapshot(spark: SparkSession, tables_dir: str,
                            day: _dt.date = EXTRACT_DAY) -> DataFrame:
    """One day's client extract stamped with the load date."""
    return snapshot_src.extract_client_snapshot(_feeds(spark, tables_dir).client_snap, day)


def extract_account_snapshot(spark: SparkSession, tables_dir: str,
                             day: _dt.date = EXTRACT_DAY) -> DataFrame:
    """One day's account extract, account numbers trimmed."""
    return snapshot_src.extract_account_snapshot(_feeds(spark, tables_dir).account_snap, day)


def extract_card_snapshot(spark: SparkSession, tables_dir: str,
                          day: _dt.date = EXTRACT_DAY) -> DataFrame:
    """One day's card extract, card and account numbers trimmed."""
    return snapshot_src.extract_card_snapshot(_feeds(spark, tables_dir).card_snap, day)


# ---------------------------------------------------------------- histories

def _history(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    return history(_feeds(spark, tables_dir), entity).select(*history_columns(SPECS[entity]))


def scd2_clients_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client history replayed over every daily extract."""
    return _history(spark, tables_dir, "client")


def scd2_accounts_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account history replayed over every daily extract."""
    return _history(spark, tables_dir, "account")


def scd2_cards_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card history replayed over every daily extract."""
    return _history(spark, tables_dir, "card")


def scd2_terminals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal history replayed over every valid daily terminal file."""
    return _history(spark, tables_dir, "terminal")


def snapshot_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key each snapshot day inserted, changed, deleted or brought back."""
    feeds = _feeds(spark, tables_dir)
    logs = [
        change_log(client_snapshots(feeds), SPECS["client"]),
        change_log(account_snapshots(feeds), SPECS["account"]),
        change_log(card_snapshots(feeds), SPECS["card"]),
        change_log(terminal_snapshots(feeds), SPECS["terminal"]),
    ]
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def dimension_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per dimension, snapshot day and action."""
    return (snapshot_change_log(spark, tables_dir)
            .groupBy("entity", "snapshot_dt", "action")
            .agg(F.count(F.lit(1)).alias("keys")))


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the four histories."""
    state = _state(spark, tables_dir)
    parts = [
        analytics.history_integrity(state.clients, "client", "client_id"),
        analytics.history_integrity(state.accounts, "account", "account_num"),
        analytics.history_integrity(state.cards, "card", "card_num"),
        analytics.history_integrity(state.terminals, "terminal", "terminal_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_card_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner of each live card from the live versions."""
    s = _state(spark, tables_dir)
    return analytics.current_card_owner(s.cards, s.accounts, s.clients)


def passport_expiry_watchlist(spark: SparkSession, tables_dir: str,
                              as_of: _dt.date = WATCH_DAY) -> DataFrame:
    """Live clients whose passport expires within 30 days of ``as_of``."""
    return analytics.passport_expiry_watchlist(history(_feeds(spark, tables_dir), "client"), as_of)


def contract_expiry_watchlist(spark: SparkSession, tables_dir: str,
                              as_of: _dt.date = WATCH_DAY) -> DataFrame:
    """Live accounts whose contract ends within 60 days of ``as_of``."""
    feeds = _feeds(spark, tables_dir)
    return analytics.contract_expiry_watchlist(history(feeds, "account"), history(feeds, "card"),
                                               as_of)


def terminal_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move of a terminal to another city."""
    return analytics.terminal_relocations(history(_feeds(spark, tables_dir), "terminal"))


def terminals_as_of(spark: SparkSession, tables_dir: str,
                    as_of: _dt.date = DIRECTORY_DAY) -> DataFrame:
    """The terminal directory as it stood on ``as_of``."""
    return analytics.terminals_as_of(history(_feeds(spark, tables_dir), "terminal"), as_of)


# ---------------------------------------------------------------- enrichment

def enrich_transactions_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions with the dimension versions valid on their date."""
    return reports.enriched(_state(spark, tables_dir)).select(*ENRICHED_COLUMNS)


def enrich_transactions_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions joined to every version of each dimension by key."""
    s = _state(spark, tables_dir)
    return enrich_all_versions(s.transactions, *s.dims()).select(*ENRICHED_COLUMNS)


def fraud_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time enriched transactions with their card neighbours."""
    return reports.features(_state(spark, tables_dir)).select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------- fraud rules

def _labelled(spark, tables_dir, **kw) -> DataFrame:
    return reports.labelled_all(_state(spark, tables_dir), **kw)


def fraud_expired_passport_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions made on an expired passport."""
    return hits(_labelled(spark, tables_dir), F.col("expired"))


def fraud_blacklisted_passport_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions by a client whose passport was blacklisted by that day."""
    return hits(_labelled(spark, tables_dir), F.col("blacklisted"))


def fraud_invalid_contract_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions on an account whose contract had ended."""
    return hits(_labelled(spark, tables_dir), F.col("contract"))


def fraud_city_hop_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions followed within an hour by the card's next one in another city."""
    return hits(_labelled(spark, tables_dir), F.col("hop"))


def fraud_city_hop_later_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick city moves, marking the later transaction of the pair."""
    return hits(_labelled(spark, tables_dir, hop_mark="later"), F.col("hop"))


def fraud_amount_probing_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes ending three declines at falling amounts within 20 minutes."""
    return hits(_labelled(spark, tables_dir), F.col("probing"))


def fraud_amount_probing_chain_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 4 with the whole run, first decline to success, within 20 minutes."""
    return hits(_labelled(spark, tables_dir, probing_span="chain"), F.col("probing"))


def fraud_rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagged transaction with all the rules that fire and the kept label."""
    labelled = _labelled(spark, tables_dir)
    any_rule = F.col(RULE_FLAGS[0])
    for flag in RULE_FLAGS[1:]:
        any_rule = any_rule | F.col(flag)
    return labelled.where(any_rule).select("trans_id", *RULE_FLAGS, "event_type")


def fraud_events_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled transactions and their amount per terminal city and event type."""
    labelled = _labelled(spark, tables_dir).where(F.col("event_type").isNotNull())
    return (labelled.groupBy("terminal_city", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("amt").cast("decimal(24,2)").alias("amount")))


# ---------------------------------------------------------------- reports

def fraud_report_day(spark: SparkSession, tables_dir: str, day: _dt.date = REPORT_DAY) -> DataFrame:
    """The report a daily run for ``day`` writes, with everything up to ``day`` loaded."""
    return reports.report_for_day(_state(spark, tables_dir, day), day)


def fraud_report_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-shot report over the final warehouse for every transaction day."""
    return reports.report_all_days(_state(spark, tables_dir))


def restate_fraud_report_day(spark: SparkSession, tables_dir: str,
                             day: _dt.date = RESTATE_DAY) -> DataFrame:
    """A past day's report re-run over the final warehouse (late lines included).

    ``Warehouse.restate_day`` also replaces the day in a stored mart.
    """
    return reports.report_for_day(_state(spark, tables_dir), day)


def fraud_report_reference_compatible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original report's join and window semantics over the final warehouse."""
    return reports.report_reference_compatible(_state(spark, tables_dir))


def fraud_rule_mimic_model(spark: SparkSession, tables_dir: str,
                           holdout_from: _dt.date = HOLDOUT_DAY) -> DataFrame:
    """Rule-label classifier trained on earlier days; every transaction scored."""
    return model.train_and_score(reports.labelled_all(_state(spark, tables_dir)), holdout_from)


# ---------------------------------------------------------------- audits and analytics

def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction file: lines read, accepted, quarantined, inserted, skipped."""
    feeds = _feeds(spark, tables_dir)
    checked = txn_src.check_transaction_lines(feeds.txn_feed)
    return analytics.load_reconciliation(checked, build_state(feeds).transactions)


def quarantine_reasons_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected transaction lines per file and reason, to see what each feed gets wrong."""
    return analytics.quarantine_reasons_by_file(quarantine_transaction_lines(spark, tables_dir))


def failed_terminal_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal snapshot files rejected as a whole, with the first problem found."""
    _, failures = terminal_src.check_terminal_files(_feeds(spark, tables_dir).terminal_feed)
    return failures


def card_account_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move of a card to another account in the card history."""
    return analytics.card_account_moves(history(_feeds(spark, tables_dir), "card"))


def late_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, accepted lines dated before the file's day."""
    return analytics.late_transaction_lines(ingest_transaction_lines(spark, tables_dir))


def resent_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids sent again with other content and the version the fact kept."""
    feeds = _feeds(spark, tables_dir)
    return analytics.resent_transaction_ids(txn_src.ingest_transaction_lines(feeds.txn_feed),
                                            build_state(feeds).transactions)


def duplicate_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated lines per transaction file."""
    return analytics.duplicate_transaction_lines(_feeds(spark, tables_dir).txn_feed)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References pointing to no known key."""
    s = _state(spark, tables_dir)
    return analytics.orphan_references(s.transactions, s.terminals, s.cards, s.accounts, s.clients)


def blacklist_unmatched_passports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blacklisted passports matching no client, and whether spaces explain it."""
    s = _state(spark, tables_dir)
    return analytics.blacklist_unmatched_passports(s.blacklist, s.clients)


def blacklist_misspelt_passports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose passport differs from an unmatched blacklisted one by a typing error or two."""
    s = _state(spark, tables_dir)
    return analytics.blacklist_misspelt_passports(s.blacklist, s.clients)


def card_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and day: transactions, declines and successful spend."""
    return analytics.card_daily_activity(_state(spark, tables_dir).transactions)


def terminal_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal and day: transactions, distinct cards and amount."""
    return analytics.terminal_daily_load(_state(spark, tables_dir).transactions)


def reject_rate_by_terminal_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decline share per terminal type and operation type."""
    return analytics.reject_rate_by_terminal_type(reports.at_terminals(_state(spark, tables_dir)))


def client_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and day: spend, declines and cards, through the versions valid then."""
    return analytics.client_daily_spend(reports.enriched(_state(spark, tables_dir)))


def card_multi_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards used in three or more cities on one day."""
    return analytics.card_multi_city_days(reports.at_terminals(_state(spark, tables_dir)))


def approx_distinct_cards_per_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per terminal."""
    return analytics.approx_distinct_cards_per_terminal(_state(spark, tables_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated amount percentiles per operation type."""
    return analytics.approx_amount_quantiles(_state(spark, tables_dir).transactions)


def approx_top_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals carrying over 1% of all transactions."""
    return analytics.approx_top_terminals(_state(spark, tables_dir).transactions)


def linked_client_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients linked by shared phones, passports or accounts, grouped transitively."""
    s = _state(spark, tables_dir)
    return graph.linked_client_groups(s.clients, s.accounts)


def card_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card sessions split at more than 30 minutes of silence."""
    return runs.card_activity_sessions(reports.at_terminals(_state(spark, tables_dir)))


def probing_decline_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of three or more declines per card."""
    return runs.probing_decline_runs(_state(spark, tables_dir).transactions)


def card_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's card activity in the hour, day and week up to it."""
    return velocity.card_velocity_features(_state(spark, tables_dir).transactions)


def fraud_alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions behind each city-hop and amount-probing alert."""
    return investigation.fraud_alert_evidence(reports.enriched_by_card(_state(spark, tables_dir)))


def common_compromise_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals that many cards used before they were attacked by amount probing."""
    state, folder = _state(spark, tables_dir), fresh_work_dir(spark, "leaks")
    # The busy cards, the features and the terminals' cards all read the fact: it is loaded once for them.
    state.transactions.withColumn("trans_day", F.to_date("trans_date")).write.parquet(folder)
    state.transactions = spark.read.parquet(folder)
    return investigation.common_compromise_terminals(state.transactions, reports.features(state))


# ---------------------------------------------------------------- the stored warehouse

# Warehouses already replayed in this process, by (application, tables folder, version of
# its files), so queries over the replayed state share one replay.
_REPLAYED: dict[tuple[str, str, int], str] = {}


def _files_version(feeds: FeedTables) -> int:
    """A number that changes when a file of the input tables is added, replaced or removed."""
    seen = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = [getattr(feeds, name).select(*seen).distinct() for name in FEED_TABLES]
    return reduce(DataFrame.union, files).agg(
        F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0]


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_work_dir(spark, label))


def replayed_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A warehouse loaded day by day from an empty start over every pending day."""
    feeds = _feeds(spark, tables_dir)
    key = (spark.sparkContext.applicationId, tables_dir, _files_version(feeds))
    if key not in _REPLAYED:
        wh = _fresh_warehouse(spark, "replay")
        wh.run_until(TableLanding(feeds), TableSource(feeds))
        _REPLAYED[key] = wh.root
    return Warehouse(spark, _REPLAYED[key])


def warehouse_replay_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulated fraud mart after replaying every business day in order."""
    return replayed_warehouse(spark, tables_dir).mart()


def advance_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load watermarks after the replay of every business day."""
    return replayed_warehouse(spark, tables_dir).watermarks().select(
        "schema_name", "table_name", "max_update_dt")


def daily_warehouse_load(spark: SparkSession, tables_dir: str,
                         day: _dt.date = REPORT_DAY) -> DataFrame:
    """Mart rows a run for ``day`` writes on a warehouse holding the earlier days."""
    feeds = _feeds(spark, tables_dir)
    landing, source = TableLanding(feeds), TableSource(feeds)
    wh = _fresh_warehouse(spark, "daily")
    wh.run_until(landing, source, last_day=day - _dt.timedelta(days=1))
    wh.run_day(landing, source, day)
    return wh.mart().where(F.col("report_dt") == F.lit(day))


def accumulate_fraud_mart(spark: SparkSession, tables_dir: str,
                          repeat_day: _dt.date = REPORT_DAY) -> DataFrame:
    """Mart built by adding each day's report in order, then one day's report again.

    Each day's report is computed from the warehouse as it stood after that
    day's load (the stored history versions and the facts of files up to the
    day), and written into a fresh mart one partition at a time.
    """
    feeds = _feeds(spark, tables_dir)
    files = feed_files.feed_file_dates(feeds.feed_inbox).where(F.col("feed") == "transactions")
    # One row per landed transaction file: a bounded list of business days.
    days = sorted({r["file_dt"] for r in files.select("file_dt").collect()})
    wh = replayed_warehouse(spark, tables_dir)
    mart_dir = fresh_work_dir(spark, "mart")
    for day in days + [repeat_day]:
        accumulate_mart(mart_dir, reports.report_for_day(wh.state_as_of(day), day, wh.card_tail(day)), day)
    return read_mart(spark, mart_dir)


def fraud_mart_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct passports per report day and event type of the replayed mart."""
    return (warehouse_replay_all_days(spark, tables_dir)
            .groupBy("report_dt", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("passport").alias("passports")))


def repeat_fraud_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passports flagged on two or more report days of the replayed mart."""
    mart = warehouse_replay_all_days(spark, tables_dir).where(F.col("passport").isNotNull())
    return (mart.groupBy("passport")
            .agg(F.countDistinct("report_dt").alias("days"),
                 F.count(F.lit(1)).alias("events"),
                 # At most four distinct event types per passport.
                 F.concat_ws(",", F.sort_array(F.collect_set("event_type"))).alias("types"),
                 F.min("event_dt").alias("first_event_dt"),
                 F.max("event_dt").alias("last_event_dt"))
            .where(F.col("days") >= 2))


def activity_after_first_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What went through after each passport's first alert, which a block would have stopped."""
    wh = replayed_warehouse(spark, tables_dir)
    return investigation.activity_after_first_alert(wh.mart(), reports.enriched(wh.state()))


def report_restatement_audit(spark: SparkSession, tables_dir: str, first: _dt.date = AUDIT_DAYS[0],
                             last: _dt.date = AUDIT_DAYS[1]) -> DataFrame:
    """Per report day, alerts that a restatement with all later files would add or withdraw.

    Every stored row is labelled against its own day, so one pass restates all days.
    """
    wh = replayed_warehouse(spark, tables_dir)
    restated = reports.report_rows(reports.labelled_all(wh.state()), F.to_date("trans_date"))
    return investigation.report_restatement_audit(wh.mart(), restated, first, last)


def restate_fraud_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mart once every past report knows of all that was loaded after it."""
    feeds = _feeds(spark, tables_dir)
    wh = _fresh_warehouse(spark, "restate")
    wh.run_until(TableLanding(feeds), TableSource(feeds))
    wh.restate_mart()
    return wh.mart()


def apply_transaction_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact once transactions that later files sent again with other values are corrected."""
    feeds = _feeds(spark, tables_dir)
    wh = _fresh_warehouse(spark, "corrections")
    wh.store_transactions(build_state(feeds).transactions)
    wh.correct_transactions(accepted_lines(feeds))
    return wh.transactions().select(*FACT_TRANSACTION_COLUMNS)
