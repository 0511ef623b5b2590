"""The warehouse state derived from landed feeds, as lazy DataFrames.

``FeedTables`` holds the raw inputs: landed transaction lines, terminal and
blacklist file rows keyed by ``file_name``, the daily source extracts, and
the landing folder's listing. ``build_state`` turns them into what a
date-ordered daily load would have stored by a given day: the transaction
and blacklist facts and the four type-2 histories.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.functions.scalars import feed_of_file, file_date, trim_outer
from bankwatch.operators.facts import load_blacklist_fact, load_transactions_fact
from bankwatch.operators.scd2 import ACCOUNTS, CARDS, CLIENTS, TERMINALS, replay_history
from bankwatch.sources.blacklist import ingest_blacklist_files
from bankwatch.sources.terminals import ingest_terminal_snapshots
from bankwatch.sources.transactions import ingest_transaction_lines

FEED_TABLES = ["txn_feed", "terminal_feed", "blacklist_feed", "client_snap", "account_snap",
               "card_snap", "feed_inbox"]


@dataclass
class FeedTables:
    """Raw inputs of the warehouse."""

    txn_feed: DataFrame
    terminal_feed: DataFrame
    blacklist_feed: DataFrame
    client_snap: DataFrame
    account_snap: DataFrame
    card_snap: DataFrame
    feed_inbox: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "FeedTables":
        """Read ``<folder>/<table>.parquet`` for each input table."""
        folder = folder.rstrip("/")
        return cls(**{name: spark.read.parquet(f"{folder}/{name}.parquet") for name in FEED_TABLES})


@dataclass
class WarehouseState:
    """Facts and histories as stored after loading every batch up to a day."""

    transactions: DataFrame
    blacklist: DataFrame
    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    terminals: DataFrame

    def dims(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Terminal, card, account and client histories, in enrichment order."""
        return self.terminals, self.cards, self.accounts, self.clients


def _up_to(df: DataFrame, col: str, day: _dt.date | None) -> DataFrame:
    return df if day is None else df.where(F.col(col) <= F.lit(day))


def feed_rows(df: DataFrame, feed: str) -> DataFrame:
    """Rows of files whose name is exactly a file of ``feed`` with a real date."""
    return df.where((feed_of_file("file_name") == feed) & file_date("file_name").isNotNull())


def accepted_lines(feeds: FeedTables, up_to: _dt.date | None = None) -> DataFrame:
    """Accepted transaction lines of the transaction files dated up to ``up_to``."""
    lines = ingest_transaction_lines(feed_rows(feeds.txn_feed, "transactions"))
    return _up_to(lines, "update_dt", up_to)


def blacklist_rows(feeds: FeedTables, up_to: _dt.date | None = None) -> DataFrame:
    """Ingested blacklist rows of the files dated up to ``up_to``."""
    rows = ingest_blacklist_files(feed_rows(feeds.blacklist_feed, "passport_blacklist"))
    return _up_to(rows, "file_dt", up_to)


def client_snapshots(feeds: FeedTables, up_to: _dt.date | None = None) -> DataFrame:
    return _up_to(feeds.client_snap, "snapshot_dt", up_to)


def account_snapshots(feeds: FeedTables, up_to: _dt.date | None = None) -> DataFrame:
    snap = feeds.account_snap.select(
        trim_outer("account").alias("account_num"), "valid_to", "client", "create_dt",
        "snapshot_dt")
    return _up_to(snap, "snapshot_dt", up_to)


def card_snapshots(feeds: FeedTables, up_to: _dt.date | None = None) -> DataFrame:
    snap = feeds.card_snap.select(
        trim_outer("card_num").alias("card_num"), trim_outer("account").alias("account_num"),
        "create_dt", "snapshot_dt")
    return _up_to(snap, "snapshot_dt", up_to)


def terminal_snapshots(feeds: FeedTables, up_to: _dt.date | None = None) -> DataFrame:
    snap = ingest_terminal_snapshots(feed_rows(feeds.terminal_feed, "terminals"))
    return _up_to(snap, "snapshot_dt", up_to)


def history(feeds: FeedTables, entity: str, up_to: _dt.date | None = None) -> DataFrame:
    """The replayed type-2 history of one dimension."""
    if entity == "client":
        return replay_history(client_snapshots(feeds, up_to), CLIENTS)
    if entity == "account":
        return replay_history(account_snapshots(feeds, up_to), ACCOUNTS)
    if entity == "card":
        return replay_history(card_snapshots(feeds, up_to), CARDS)
    if entity == "terminal":
        return replay_history(terminal_snapshots(feeds, up_to), TERMINALS)
    raise ValueError(f"unknown entity {entity!r}")


def build_state(feeds: FeedTables, up_to: _dt.date | None = None) -> WarehouseState:
    """Everything a date-ordered load of the batches dated up to ``up_to`` stores."""
    return WarehouseState(
        transactions=load_transactions_fact(accepted_lines(feeds, up_to)),
        blacklist=load_blacklist_fact(blacklist_rows(feeds, up_to)),
        clients=history(feeds, "client", up_to),
        accounts=history(feeds, "account", up_to),
        cards=history(feeds, "card", up_to),
        terminals=history(feeds, "terminal", up_to),
    )
