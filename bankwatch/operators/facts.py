"""Insert-only fact tables: transactions and the passport blacklist.

Both keep the first load of a key. Loading many files at once and loading
them one by one in date order give the same table: the bulk form picks, per
key, the smallest ``(file date, ...)`` tuple in one aggregation, which Spark
pre-aggregates on the map side, so a key repeated in a third of all lines
still shuffles only one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_TRANSACTION_COLUMNS = [
    "trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result",
    "terminal", "update_dt",
]

# Lines of a batch whose ids are small enough to broadcast (about 30 bytes each).
BROADCAST_IDS = 1_000_000
# Bits for each line of a larger batch, and for all of them at most (128 MB).
BITS_PER_ID, MOST_BITS = 12, 1 << 30

# Order deciding which line of an id is kept: first file, then the line with
# the earliest time and smallest remaining values (nulls first).
_KEEP_ORDER = ["update_dt", "file_name", "trans_date", "amt", "card_num", "terminal",
               "oper_type", "oper_result"]


def first_line_per_id(lines: DataFrame) -> DataFrame:
    """One accepted line per ``trans_id``: the one a date-ordered, insert-only load keeps.

    Keeps ``file_name`` so every fact row can be traced to its source file.
    """
    keep = F.min(F.struct(*_KEEP_ORDER)).alias("k")
    best = lines.where(F.col("trans_id").isNotNull()).groupBy("trans_id").agg(keep)
    return best.select("trans_id", *[F.col(f"k.{c}").alias(c) for c in _KEEP_ORDER])


def valid_line_per_id(lines: DataFrame) -> DataFrame:
    """One accepted line per ``trans_id``: of its last file, the line that a load of that file would keep."""
    order = [c for c in _KEEP_ORDER if c != "update_dt"]
    latest = F.min(F.struct((-F.unix_date("update_dt")).alias("_age"), *order, "update_dt")).alias("k")
    best = lines.where(F.col("trans_id").isNotNull()).groupBy("trans_id").agg(latest)
    return best.select("trans_id", *[F.col(f"k.{c}").alias(c) for c in _KEEP_ORDER])


def corrected_transactions(fact: DataFrame, accepted: DataFrame) -> DataFrame:
    """Valid lines of ids that the fact stores with other values, or lacks, in the fact's columns."""
    content = ["trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal"]
    stored = fact.select("trans_id", F.struct(*content).alias("_stored"))
    valid = valid_line_per_id(accepted)
    return (valid.join(stored, "trans_id", "left").where(~F.struct(*content).eqNullSafe(F.col("_stored")))
            .select(*FACT_TRANSACTION_COLUMNS, "file_name"))


def load_transactions_fact(accepted: DataFrame) -> DataFrame:
    """Fact from all accepted lines: files in ascending date, the first load of an id wins."""
    return first_line_per_id(accepted).select(*FACT_TRANSACTION_COLUMNS, "file_name")


def id_number(trans_id: str = "trans_id") -> Column:
    """A number below 2 ** 32 that stands for an id; few different ids share one."""
    return F.pmod(F.xxhash64(trans_id), F.lit(1 << 32))


def split_by_ids(rows: DataFrame, numbers: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``trans_id`` may be among ``numbers`` (column ``_id``), and those whose id is surely not.

    Every number sets one of the bits that ``count`` ids get, in bitmaps that
    are broadcast; a row may be among them if the bit of its own id is set.
    """
    bits = F.lit(min(BITS_PER_ID * count, MOST_BITS))
    marked = F.pmod("_id", bits) + 1
    marks = numbers.select(marked.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_marks"))
    bit = F.pmod(id_number(), bits) + 1
    placed = rows.withColumn("_place", F.bitmap_bit_position(bit)).withColumn("_bucket", F.bitmap_bucket_number(bit))
    byte = F.conv(F.hex(F.expr("substring(_marks, cast(_place div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False))
    found = placed.join(F.broadcast(marks), "_bucket", "left")
    return found.where(is_set).select(*rows.columns), found.where(~is_set).select(*rows.columns)


def possibly_among(stored: DataFrame, ids: DataFrame, count: int) -> DataFrame:
    """``stored`` without most ``trans_id`` that the ``count`` ones in ``ids`` lack, and with all that they hold."""
    return split_by_ids(stored, ids.select(id_number().alias("_id")), count)[0]


def repeated_ids(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Numbers (``_id``) of the batch's ids that come more than once in it or that the fact holds.

    Only numbers are shuffled for it. A batch of up to ``BROADCAST_IDS`` lines is
    sent to the fact's ids to find those that it repeats; of a larger one,
    bitmaps are sent. The batch is counted for that: pass a persisted one.
    """
    ids, stored, lines = batch.select("trans_id").where(F.col("trans_id").isNotNull()), fact.select("trans_id"), batch.count()
    stored = (stored.join(F.broadcast(ids), "trans_id", "left_semi") if lines <= BROADCAST_IDS
              else possibly_among(stored, ids, lines))
    # A line counts 1 and a stored id 2 ** 32, so that the sum also tells whether the batch has the id.
    met = ids.select(id_number().alias("_id"), F.lit(1).cast("long").alias("_n")).union(
        stored.select(id_number(), F.lit(1 << 32)))
    return (met.groupBy("_id").agg(F.sum("_n").alias("_n"))
            .where((F.col("_n") > 1) & (F.col("_n") % (1 << 32) > 0)).select("_id"))


def append_transactions(fact: DataFrame, batch: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rows of one batch to append: one line per id, ids already in the fact left out.

    Nearly all ids are new and come once. Only lines whose id may be among the
    ``repeated_ids`` are shuffled and sorted; the others are appended from where
    they are. ``repeated`` is read three times: pass a persisted one.
    """
    repeated = repeated_ids(fact, batch) if repeated is None else repeated
    lines = max(batch.count(), 1)
    unclear, new = split_by_ids(batch.where(F.col("trans_id").isNotNull()), repeated, lines)
    stored, _ = split_by_ids(fact.select("trans_id"), repeated, lines)
    columns = [*FACT_TRANSACTION_COLUMNS, "file_name"]
    return new.select(*columns).unionByName(
        first_line_per_id(unclear).join(stored, "trans_id", "left_anti").select(*columns))


def first_entry_per_passport(rows: DataFrame) -> DataFrame:
    """Per passport, the first file holding it and its smallest non-null entry date there."""
    pick = F.min(F.struct(
        F.col("file_dt"),
        F.col("entry_dt").isNull().alias("no_date"),
        F.col("entry_dt"),
    )).alias("k")
    best = rows.groupBy("passport_num").agg(pick)
    return best.select("passport_num", F.col("k.entry_dt").alias("entry_dt"),
                       F.col("k.file_dt").alias("file_dt"))


def load_blacklist_fact(ingested: DataFrame) -> DataFrame:
    """Blacklist fact from all files in date order: the first entry of a passport wins."""
    return first_entry_per_passport(ingested).select("passport_num", "entry_dt")


def append_blacklist(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of one blacklist file to append: passports not yet stored."""
    fresh = first_entry_per_passport(batch)
    return (fresh.join(fact.select("passport_num"), "passport_num", "left_anti")
            .select("passport_num", "entry_dt"))
