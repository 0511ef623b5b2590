"""Neighbours in a per-key ordered sequence, computed without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends each key's whole
sequence to one task, so one card holding a third of all transactions would
become a single giant sort. Instead the sequence is cut into chunks (for
example the transaction day) and windowed on ``(key, chunk)``. Values that
cross a chunk boundary are then fixed from a small side table: the first and
last few rows of every chunk. Within that table the true k-th previous (or
next) row of a chunk's edge row is its k-th previous (or next) row, because
every chunk contributes its first and last ``n`` rows. The edge table has at
most ``2n`` rows per (key, chunk), so its window is cheap even for hot keys.

Cost: one shuffle of the data on ``(key, chunk)`` plus one shuffle of the edge
rows; no join back, because edge rows carry their own within-chunk values.

Most keys have few rows in a chunk, so that nearly all of them are edges. Such
keys need no chunks: ``with_parts`` counts the rows of each key and cuts only the
busy ones. Their parts are numbers from a short list, which a table to be joined
by key can repeat, so that the join and the windows share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a key that one task may take.
BUSY_ROWS = 100_000
# Groups of keys whose rows are counted together, to find out quickly that no key is busy.
KEY_GROUPS = 1 << 16
# Tasks that the days of a busy key are dealt to.
PARTS = 64


def busy_keys(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """Keys with more than ``rows`` rows (``BUSY_ROWS``): at most one in so many rows, so small enough to broadcast."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return F.broadcast(counts.where(F.col("_rows") > (BUSY_ROWS if rows is None else rows)).select(F.col(key).alias("_busy")))


def stored_busy_keys(df: DataFrame, key: str) -> DataFrame:
    """``busy_keys`` of stored rows, which are read at once to see whether there can be any.

    Rows are counted in groups of keys, so hardly anything is shuffled. Where no
    group is busy, the plan knows it: nothing is cut, and the rows are not read
    a second time for the ends of the parts.
    """
    groups = df.where(F.col(key).isNotNull()).groupBy(F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).agg(F.count(F.lit(1)).alias("_rows"))
    busy = busy_keys(df, key)
    return busy.limit(0) if groups.where(F.col("_rows") > BUSY_ROWS).isEmpty() else busy


def with_parts(df: DataFrame, key: str, busy: DataFrame, day: Column) -> DataFrame:
    """Add ``part``: 0 for a key that stays whole, and from 1 to ``PARTS`` for the days of a busy one."""
    part = F.when(F.col("_busy").isNotNull(), F.pmod(F.unix_date(day), F.lit(PARTS)) + 1)
    return df.join(busy, F.col(key) == F.col("_busy"), "left").withColumn("part", F.coalesce(part, F.lit(0))).drop("_busy")


def in_all_parts(df: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """Rows to be joined by key and ``part``: those of a busy key once for each of its parts."""
    parts = F.when(F.col("_busy").isNotNull(), F.sequence(F.lit(1), F.lit(PARTS))).otherwise(F.array(F.lit(0)))
    return df.join(busy, F.col(key) == F.col("_busy"), "left").withColumn("part", F.explode(parts)).drop("_busy")


def sequence_neighbours(df: DataFrame, key: str, order: list[str], chunk: Column,
                        prev_cols: list[str], n_prev: int, next_cols: list[str],
                        part: str | None = None) -> DataFrame:
    """Add ``prev_<c>_<k>`` (k = 1..n_prev) and ``next_<c>`` columns.

    ``df`` rows must have a non-null ``key``. ``order`` sorts a key's rows and
    ``chunk`` must never decrease along that order. A missing neighbour is
    null. Output keeps every input column.

    ``part`` names the column of ``with_parts``, which ``chunk`` must decide:
    keys whose part is 0 are not cut, and rows that are already partitioned by
    ``key`` and ``part`` are not shuffled again.
    """
    n_edge = max(n_prev, 1 if next_cols else 0, 1)
    cut = F.lit(True) if part is None else F.col(part) != 0
    base = df.withColumn("_chunk", chunk if part is None else F.when(cut, chunk))
    in_chunk = Window.partitionBy(key, *([part] if part else []), "_chunk").orderBy(*order)
    prev_names = [(c, k, f"prev_{c}_{k}") for c in prev_cols for k in range(1, n_prev + 1)]
    next_names = [(c, f"next_{c}") for c in next_cols]
    windowed = base.select(
        "*",
        F.row_number().over(in_chunk).alias("_rn"),
        F.lead(F.lit(True), n_edge).over(in_chunk).isNull().alias("_near_end"),
        F.lead(F.lit(True), 1).over(in_chunk).isNull().alias("_at_end"),
        *[F.lag(c, k).over(in_chunk).alias(name) for c, k, name in prev_names],
        *[F.lead(c, 1).over(in_chunk).alias(name) for c, name in next_names],
    )
    is_edge = cut & ((F.col("_rn") <= n_edge) | F.col("_near_end"))
    inner = windowed.where(~is_edge)

    # By row number, so that ties keep the order they got inside the chunk.
    across = Window.partitionBy(key).orderBy("_chunk", "_rn")
    edges = windowed.where(is_edge)
    fixed_cols = []
    for c, k, name in prev_names:
        fixed_cols.append(
            F.when(F.col("_rn") <= k, F.lag(c, k).over(across)).otherwise(F.col(name)).alias(name))
    for c, name in next_names:
        fixed_cols.append(
            F.when(F.col("_at_end"), F.lead(c, 1).over(across))
            .otherwise(F.col(name)).alias(name))
    replaced = {name for _, _, name in prev_names} | {name for _, name in next_names}
    keep = [c for c in windowed.columns if c not in replaced]
    edges_fixed = edges.select(*keep, *fixed_cols)
    out_cols = [c for c in windowed.columns if c not in ("_rn", "_near_end", "_at_end", "_chunk")]
    return inner.select(*out_cols).unionByName(edges_fixed.select(*out_cols))
