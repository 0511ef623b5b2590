"""Transaction feed lines: reading by header name, validation, typing and quarantine.

A transaction file is ``;``-separated text with a header. Columns are bound by
the header's names, so a file may list them in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.functions.scalars import WHITESPACE, file_date, parse_trans_date, trim_outer, valid_amount

# Raw columns of a transaction file, in the order the quarantine keeps them.
RAW_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal",
]

# A line is a header if one of its fields names the id column.
HEADER_PATTERN = r'(?i)(^|;)[\s"\x{FEFF}]*transaction_id[\s"]*(;|$)'

# Widths of the typed fact columns.
WIDTHS = {"trans_id": 20, "card_num": 25, "oper_type": 20, "oper_result": 20, "terminal": 20}

# Validation checks in the order they are tried; the first failure names the line's reason.
CHECK_ORDER = ["missing_id", "long_id", "bad_date", "bad_amount", "too_long"]

ACCEPTED_COLUMNS = [
    "trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result",
    "terminal", "update_dt", "file_name",
]


def read_transaction_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read transaction files as raw text columns, binding each file's columns by its header.

    Every line is parsed with Spark's CSV parser into positional fields, and
    each field is picked by the position of its name in that file's own header
    line, so files with different column orders read correctly together. An
    empty field reads as null.
    """
    lines = (spark.read.text(paths)
             .select(F.col("value"), F.col("_metadata.file_name").alias("file_name")))
    return parse_transaction_text(lines)


class UnusableFiles(ValueError):
    """Files whose lines cannot be bound by name; ``problems`` says why, by file name."""

    def __init__(self, problems: dict[str, str]):
        super().__init__("; ".join(f"{name}: {why}" for name, why in sorted(problems.items())))
        self.problems = problems


def parse_transaction_text(lines: DataFrame) -> DataFrame:
    """Raw transaction columns from ``value, file_name`` text lines, header lines included.

    Header names may be quoted, padded or in any case, and a file may hold
    further columns. Raises ``UnusableFiles`` if a file lacks a header or a
    column, so that none is dropped unseen.
    """
    is_header = F.col("value").rlike(HEADER_PATTERN)
    names = F.transform(F.split("header", ";"), lambda n: F.lower(F.btrim(n, F.lit(WHITESPACE + '"\ufeff'))))
    headers = (lines.groupBy("file_name").agg(F.min(F.when(is_header, F.col("value"))).alias("header"))
               .select("file_name", names.alias("names")))
    # One row per file, kept so that the lines are neither read again for it nor shuffled to it.
    found = {r["file_name"]: r["names"] for r in headers.collect()}
    problems = {name: "no header" if columns is None else f"no column {', '.join(missing)}"
                for name, columns in found.items()
                if (missing := [c for c in RAW_COLUMNS if c not in (columns or [])])}
    if problems:
        raise UnusableFiles(problems)
    width = max((len(columns) for columns in found.values()), default=1)
    positional = ", ".join(f"f{i} string" for i in range(width))
    parsed = lines.where(~is_header & (F.length("value") > 0)).select(
        "file_name", F.from_csv("value", positional, {"sep": ";"}).alias("row"))
    fields = F.array(*[F.col(f"row.f{i}") for i in range(width)])
    bound = lines.sparkSession.createDataFrame(list(found.items()), "file_name string, names array<string>")
    return parsed.join(F.broadcast(bound), "file_name").select(
        *[F.element_at(fields, F.array_position("names", c).cast("int")).alias(c) for c in RAW_COLUMNS],
        "file_name")


def check_transaction_lines(raw: DataFrame) -> DataFrame:
    """Raw lines plus ``reason``: the first failed check, or null for an accepted line.

    The parsed time, amount and trimmed card number are computed once, kept
    as ``_trans_date``, ``_amt`` and ``_card`` for the accepted lines, with
    the file's business date as ``_file_dt``.
    """
    typed = raw.select(
        *RAW_COLUMNS, "file_name", file_date("file_name").alias("_file_dt"),
        parse_trans_date("transaction_date").alias("_trans_date"),
        valid_amount("amount").alias("_amt"),
        trim_outer("card_num").alias("_card"),
    )
    reason = (
        F.when(F.col("transaction_id").isNull(), "missing_id")
        .when(F.length("transaction_id") > WIDTHS["trans_id"], "long_id")
        .when(F.col("_trans_date").isNull(), "bad_date")
        .when(F.col("_amt").isNull(), "bad_amount")
        .when((F.length("_card") > WIDTHS["card_num"])
              | (F.length("terminal") > WIDTHS["terminal"])
              | (F.length("oper_type") > WIDTHS["oper_type"])
              | (F.length("oper_result") > WIDTHS["oper_result"]), "too_long")
    )
    return typed.withColumn("reason", reason)


def accepted_transaction_lines(checked: DataFrame) -> DataFrame:
    """Typed accepted lines: ids as written, amounts with a decimal comma read as a point,
    card numbers trimmed, ``update_dt`` taken from the file name."""
    ok = checked.where(F.col("reason").isNull())
    return ok.select(
        F.col("transaction_id").alias("trans_id"),
        F.col("_trans_date").alias("trans_date"),
        F.col("_amt").alias("amt"),
        F.col("_card").alias("card_num"),
        "oper_type",
        "oper_result",
        "terminal",
        F.col("_file_dt").alias("update_dt"),
        "file_name",
    )


def quarantined_transaction_lines(checked: DataFrame) -> DataFrame:
    """Lines that failed a check, untouched, with the first failed check as ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "file_name", "reason")


def ingest_transaction_lines(raw: DataFrame) -> DataFrame:
    """Accepted, typed lines of raw transaction rows (repeated lines stay)."""
    return accepted_transaction_lines(check_transaction_lines(raw))


def quarantine_transaction_lines(raw: DataFrame) -> DataFrame:
    """Rejected raw transaction rows with their reason."""
    return quarantined_transaction_lines(check_transaction_lines(raw))
