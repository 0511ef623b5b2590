"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.session import fresh_work_dir, shared_dir

# ASCII white space, and the words between it.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# A side of a join with at most this many narrow rows is broadcast.
BROADCAST_ROWS = 1_000_000


def whole_text(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """What tells documents apart: the id, missing ones last, and two hashes of the text.

    Keys can be compared and ordered like ids. Only rows with the same id and
    the same text share one.
    """
    text = whole_text(text_column)
    return F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                    F.xxhash64(text).alias("text"), F.xxhash64(F.lit(1), text).alias("text2"))


def keep_rows(docs: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The documents that ``found`` keeps, one for each key.

    ``found`` has a row with ``key`` and ``kept`` for each document. Of rows
    that share a key, one stays if any of them is to be kept.
    """
    keys = frozen(found.groupBy(key).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("_rows"))
                  .where("not kept or _rows > 1"))
    left = docs.join(small_side(keys.where("not kept").select(key)), key, "left_anti")
    repeated = keys.where("kept").select(key)
    if repeated.isEmpty():
        return left
    repeated = small_side(repeated)
    return left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates([key]))


def frozen(df: DataFrame) -> DataFrame:
    """The same rows, written once to the cluster's checkpoint folder and read from there.

    Rows that depend on how Spark dealt them out (partition numbers, sort
    order of ties) stay as they are even if an executor is lost later.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once as Parquet to the cluster's shared folder: smaller than ``frozen`` for long texts."""
    folder = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is counted to be small, else left to a shuffled join."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def running_totals(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """``rows`` in a global order, with what comes before each of them.

    Adds ``before`` (sum of ``amount`` over earlier rows), ``place`` (number of
    earlier rows) and ``total`` (sum over all). The rows are range-partitioned
    by ``order``, each partition is summed up, and the partitions' sums (one
    row per partition) become the starting values, so no task sees more than
    its own range. Pass narrow rows: they are written to the checkpoint folder.
    Ties in ``order`` are broken by the other columns, then in any way.
    """
    if not order:
        raise ValueError("order needs at least one column")
    keys = [F.col(c).asc_nulls_last() for c in order]
    # A number of its own lets even rows that are equal throughout go to different partitions.
    apart = [*keys, *[F.col(c).asc_nulls_last() for c in rows.columns if c not in order], F.col("_row")]
    ranged = frozen(rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*apart)
                    .withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy("_range").agg(F.sum(amount).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    starts = sums.select(
        "_range",
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_place"),
        F.sum("_sum").over(everything).alias("total"))
    inside = Window.partitionBy("_range").orderBy(*apart)
    so_far = inside.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: always small enough to broadcast.
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn("before", F.col("_before") + F.coalesce(F.sum(amount).over(so_far), F.lit(0)))
            .withColumn("place", F.col("_place") + F.row_number().over(inside) - 1)
            .drop("_range", "_before", "_place", "_row"))
