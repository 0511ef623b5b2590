"""Exact duplicates by an exchange of compressed fingerprints.

Every partition of the documents sends the sorted 48-bit fingerprints of its
texts to the owners of their value ranges, as Golomb-Rice codes. An owner
answers each partition with a bitmap that marks the fingerprints seen more than
once. Only texts with a marked fingerprint are shuffled and compared byte for
byte, so a chance match of fingerprints never joins different texts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import SPACES, frozen, keep_rows, row_key, small_side, whole_text

MARK_BITS = 48
# Fingerprints that one owner compares at a time, on average.
OWNER_MARKS = 1_000_000


def normalised(column: str):
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(whole_text(column), SPACES, " ")


def golomb_encode(values: np.ndarray, start: int, shift: int) -> tuple[bytes, bytes]:
    """Golomb-Rice code of sorted values from ``start`` on: unary quotients, packed remainders."""
    gaps = np.diff(values, prepend=np.int64(start))
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    low = ((gaps[:, None] >> np.arange(shift)) & 1).astype(np.uint8)
    return np.packbits(unary).tobytes(), np.packbits(low).tobytes()


def golomb_decode(unary: bytes, low: bytes, count: int, start: int, shift: int) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=count * shift).reshape(count, shift)
    gaps = (quotients << shift) + bits.astype(np.int64) @ (np.int64(1) << np.arange(shift, dtype=np.int64))
    return start + np.cumsum(gaps)


def _owner_start(owner, owners: int):
    return -((-owner << MARK_BITS) // owners)


def _send(owners: int):
    """Per partition: its distinct fingerprints, coded for each owner, with the ones it holds twice."""
    def run(batches):
        parts: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, marks in batch.groupby("part")["mark"]:
                parts.setdefault(part, []).append(marks.to_numpy(np.int64))
        for part, pieces in parts.items():
            marks, copies = np.unique(np.concatenate(pieces), return_counts=True)
            owner = (marks * owners) >> MARK_BITS
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            rows = []
            for lo, hi in zip(cuts, [*cuts[1:], len(marks)], strict=True):
                own, start = int(owner[lo]), _owner_start(int(owner[lo]), owners)
                mean = (int(marks[hi - 1]) - start) / (hi - lo)
                shift = max(0, int(math.log2(max(mean * math.log(2), 1))))
                unary, low = golomb_encode(marks[lo:hi], start, shift)
                rows.append((part, own, hi - lo, shift, unary, low, np.packbits(copies[lo:hi] > 1).tobytes()))
            yield pd.DataFrame(rows, columns=["part", "owner", "n", "shift", "unary", "low", "twice"])
    return run


def _answer(owners: int):
    """Per owner: a bitmap for each partition's list, set where a fingerprint has other copies."""
    def run(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        start = _owner_start(int(key[0]), owners)
        marks = [golomb_decode(r.unary, r.low, r.n, start, r.shift) for r in lists.itertuples()]
        twice = [np.unpackbits(np.frombuffer(r.twice, np.uint8), count=r.n) for r in lists.itertuples()]
        _, where, seen = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
        copied = np.split((seen[where] > 1) | (np.concatenate(twice) > 0), np.cumsum(lists["n"])[:-1])
        return pd.DataFrame({"part": lists["part"], "owner": lists["owner"],
                             "bitmap": [np.packbits(c).tobytes() for c in copied]})
    return run


def _receive(owners: int):
    """Per partition: its fingerprints whose bit came back set."""
    def run(marks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(marks["mark"].to_numpy(np.int64))
        counts = np.bincount((own * owners) >> MARK_BITS, minlength=owners)
        bits = [np.unpackbits(np.frombuffer(r.bitmap, np.uint8), count=counts[r.owner])
                for r in answers.sort_values("owner").itertuples()]
        return pd.DataFrame({"mark": own[np.concatenate(bits) > 0] if bits else own[:0]})
    return run


def copied_marks(marks: DataFrame) -> DataFrame:
    """The distinct fingerprints of ``part, mark`` rows that occur more than once."""
    owners = max(8, min(1 << 14, math.ceil(marks.count() / OWNER_MARKS)))
    lists = marks.mapInPandas(_send(owners), "part int, owner int, n int, shift int, unary binary, low binary, twice binary")
    answers = lists.groupBy("owner").applyInPandas(_answer(owners), "part int, owner int, bitmap binary")
    return (marks.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInPandas(_receive(owners), "mark long").distinct())


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space; a null text counts as empty. Of equal texts the row with
    the smallest id stays; of several with that id, any one. Rows without an id
    come last, so one of them stays only if no equal text has an id. No
    documents give no rows. Other columns are ignored.
    """
    rows = frozen(docs.select(F.col(id_column), normalised(text_column).alias("_text")).select(
        F.col(id_column), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("_row"),
        F.shiftrightunsigned(F.xxhash64("_text"), 64 - MARK_BITS).alias("mark"),
        F.sha2("_text", 256).alias("text_sha256")))
    suspects = small_side(frozen(copied_marks(rows.select("part", "mark"))))
    texts = (docs.select(normalised(text_column).alias("_text"))
             .withColumn("mark", F.shiftrightunsigned(F.xxhash64("_text"), 64 - MARK_BITS))
             .join(suspects, "mark", "left_semi"))
    # Grouping by the text itself compares the bytes; copies merge before the shuffle.
    groups = (texts.groupBy("_text").agg(F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select(F.sha2("_text", 256).alias("text_sha256"), "group_size"))
    first = (rows.join(suspects, "mark", "left_semi").groupBy("text_sha256")
             .agg(F.min(F.struct(F.col(id_column).isNull(), F.col(id_column).alias("id"), "_row")).alias("_first")))
    copied = frozen(groups.join(first, "text_sha256"))
    alone = F.col("group_size").isNull()
    return rows.join(copied, "text_sha256", "left").select(
        F.col(id_column), F.when(alone, F.col(id_column)).otherwise(F.col("_first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("_first._row"))).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``find_exact_copies``."""
    keyed = docs.withColumn("_key", row_key(id_column, text_column))
    return keep_rows(keyed, find_exact_copies(keyed, "_key", text_column), "_key").select(*docs.columns)
