"""Landed feed files: listing, business dates, and the next file to load per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.functions.scalars import feed_of_file, file_date


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Names and landing times of the files in a folder, read without their content.

    The ``binaryFile`` source prunes the ``content`` column, so only file
    metadata is touched.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "false")
               .load(folder)
               .select("path", "modificationTime"))
    return listing.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("path"),
    )


def feed_file_dates(listing: DataFrame) -> DataFrame:
    """Keep the files whose whole name is a feed name with a real DDMMYYYY date.

    Returns ``file_name, feed, file_dt`` plus any other listing columns.
    Names in another case, with another date form, an impossible date, a
    prefix, a suffix or a copy marker are left out.
    """
    extra = [c for c in listing.columns if c not in ("file_name",)]
    tagged = listing.select(
        "file_name",
        feed_of_file("file_name").alias("feed"),
        file_date("file_name").alias("file_dt"),
        *extra,
    )
    return tagged.where(F.col("feed").isNotNull() & F.col("file_dt").isNotNull())


def next_pending_batch(files: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Per feed, the earliest-dated file after the feed's watermark.

    ``files`` has ``feed, file_name, file_dt``; ``watermarks`` has ``feed`` and
    ``max_update_dt``. Dates are compared as dates, never as name text. A feed
    with nothing pending gives no row.
    """
    # One watermark row per feed: a bounded table, joined by broadcast.
    marks = watermarks.select("feed", "max_update_dt")
    pending = (files.join(F.broadcast(marks), "feed", "inner")
               .where(F.col("file_dt") > F.col("max_update_dt")))
    first = (pending.groupBy("feed")
             .agg(F.min(F.struct("file_dt", "file_name")).alias("first")))
    return first.select(
        "feed",
        F.col("first.file_name").alias("file_name"),
        F.col("first.file_dt").alias("file_dt"),
    )

