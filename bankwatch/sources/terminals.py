"""Daily terminal snapshot files: de-duplication and whole-file validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.functions.scalars import file_date

TERMINAL_VALUES = ["terminal_type", "terminal_city", "terminal_address"]

# Column widths of the terminal dimension.
WIDTHS = {"terminal_id": 10, "terminal_type": 10, "terminal_city": 30, "terminal_address": 100}


def check_terminal_files(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw terminal rows into the distinct rows of valid files and a failure report.

    One aggregation per ``(file_name, terminal_id)`` both removes exact repeats
    and finds conflicts: the smallest and largest value tuple of a group differ
    exactly when the file holds two different rows for that terminal. A file
    fails as a whole on a null ``terminal_id``, an over-width value or such a
    conflict. Returns ``(rows, failures)``; ``failures`` has
    ``file_name, snapshot_dt, reason``.
    """
    values = F.struct(*TERMINAL_VALUES)
    too_wide = None
    for name, width in WIDTHS.items():
        cond = F.coalesce(F.length(name) > width, F.lit(False))
        too_wide = cond if too_wide is None else (too_wide | cond)
    grouped = (raw.groupBy("file_name", "terminal_id")
               .agg(F.min(values).alias("lo"), F.max(values).alias("hi"),
                    F.max(too_wide.cast("int")).alias("wide")))
    problem = (F.when(F.col("terminal_id").isNull(), "null_terminal_id")
               .when(F.col("wide") == 1, "over_width")
               .when(~F.col("lo").eqNullSafe(F.col("hi")), "conflicting_rows"))
    flagged = grouped.withColumn("problem", problem)
    failures = (flagged.where(F.col("problem").isNotNull())
                .groupBy("file_name")
                .agg(F.min("problem").alias("reason"))
                .select("file_name", file_date("file_name").alias("snapshot_dt"), "reason"))
    good = (flagged.join(failures.select("file_name"), "file_name", "left_anti")
            .select(
                "terminal_id",
                *[F.col(f"lo.{c}").alias(c) for c in TERMINAL_VALUES],
                file_date("file_name").alias("snapshot_dt"),
                "file_name",
            ))
    return good, failures


def ingest_terminal_snapshots(raw: DataFrame) -> DataFrame:
    """Distinct rows of every valid terminal file, dated by the file name; text kept as written."""
    good, _ = check_terminal_files(raw)
    return good.select("terminal_id", *TERMINAL_VALUES, "snapshot_dt")
