"""Passport blacklist files (cumulative within a calendar month)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.functions.scalars import file_date


def ingest_blacklist_files(raw: DataFrame) -> DataFrame:
    """Rows with a passport, renamed ``date -> entry_dt`` and ``passport -> passport_num``.

    Passports are kept exactly as written (a value without the space is a
    different passport); null entry dates are kept; ``file_dt`` comes from the
    file name. Repeated rows stay.
    """
    return raw.where(F.col("passport").isNotNull()).select(
        F.col("passport").alias("passport_num"),
        F.col("date").cast("date").alias("entry_dt"),
        file_date("file_name").alias("file_dt"),
    )
