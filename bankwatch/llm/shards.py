"""Contiguous shards of nearly equal size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import running_totals, whole_text

# Bytes that a stored record takes besides its text.
RECORD_BYTES = 8


def cut(placed: DataFrame, shards: int) -> DataFrame:
    """Rows with ``before, size, total`` and the ``shard`` that their middle byte falls into."""
    # As decimals, since bytes times shards can exceed a long.
    middle = F.expr(f"(cast(2 * before + size as decimal(38, 0)) * {int(shards)}) div (2 * total)")
    return placed.withColumn("shard", F.least(middle, F.lit(shards - 1)).cast("int"))


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    In order of id (null last), the running byte total is cut at equal targets,
    so every shard holds consecutive documents and differs from the target by
    at most a document. ``slot`` counts from 0 within a shard. A null text has
    no bytes; repeated rows each take a slot; fewer documents than shards leave
    some shards empty. Other columns are ignored.
    """
    text = whole_text(text_column)
    rows = docs.select(F.col(id_column), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    placed = running_totals(rows, [id_column], "size")
    dealt = cut(placed, shards)
    first = dealt.groupBy("shard").agg(F.min("place").alias("_first"))
    # One row per shard.
    return dealt.join(F.broadcast(first), "shard").select(
        id_column, "size", "text_crc32", "shard", (F.col("place") - F.col("_first")).alias("slot"))
