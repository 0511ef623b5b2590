"""Long passages that occur more than once in a corpus, by sorting suffixes into ever finer buckets.

Every start of a passage (``SPAN`` bytes) belongs to one sampled suffix: the one
with the smallest hash of its first eight bytes among the next ``REACH`` places.
Equal passages choose equal suffixes at equal distances, so only sampled
suffixes have to be sorted.

The first buckets hold suffixes that share their first bytes, as many as all of
a suffix's passages have in common. A suffix alone in its bucket is done: none
of its passages occurs elsewhere. The others are refined by the identifiers of
buckets at other offsets: those of all the text that their passages cover. Where
these are equal too, every passage of both suffixes is repeated. Where not, the
suffix's passages are split into groups, and each group is put into buckets by
the longer text that it has in common, until groups hold a single passage.
Identifiers are hashes of the text they stand for, so any task can name the
bucket of any offset, and no bucket is ever collected: buckets are only counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import frozen, small_side, whole_text
from bankwatch.session import fresh_work_dir

SPAN = 400
# A sampled suffix speaks for passages that start at most so many bytes before it, less one.
REACH = 200
# Passages in a group, from the first buckets to the last.
GROUPS = (REACH, 25, 5, 1)

# Places that are looked at together; small arrays stay in the processor's cache.
_STRIDE = 1 << 14
_PLACE = np.uint64((1 << 20) - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# A text is known by two hashes of it, so copies share their results.
OWNER = ["owner", "owner2"]
_RANGE = "owner long, owner2 long, place long, low long, high long, core long, full long, copies long"


def _owner(text):
    return F.xxhash64(text).alias("owner"), F.xxhash64(F.lit(1), text).alias("owner2")


def sampled_suffixes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampled suffixes of a text, and for each the first and last start of its passages."""
    starts = len(data) - SPAN + 1
    grams = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    chosen = []
    for lo in range(0, starts, _STRIDE):
        here = min(_STRIDE, starts - lo)
        marks = grams[lo:lo + here + REACH - 1] * _FACTOR
        marks ^= marks >> np.uint64(29)
        marks *= _FACTOR
        marks = marks & ~_PLACE | np.arange(len(marks), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH:
            marks, width = np.minimum(marks[:-width], marks[width:]), 2 * width
        least = np.minimum(marks[:here], marks[REACH - width:][:here])
        chosen.append((least & _PLACE).astype(np.int64) + lo)
    chosen = np.concatenate(chosen)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[first], first, np.append(first[1:], starts) - 1


def _ranges(data: bytes, place: int, low: int, high: int, size: int, copies: int, shift: int = 0):
    """Groups of the passages that start ``low`` to ``high`` bytes before ``place``.

    ``core`` names the text that all passages of a whole group share, ``full``
    the text that this group's own passages cover. ``data`` starts at ``shift``.
    """
    for at in range(low - low % size, high + 1, size):
        a, b = max(at, low), min(at + size - 1, high)
        core = data[place - at - shift:place - at - size + 1 + SPAN - shift]
        full = data[place - b - shift:place - a + SPAN - shift]
        yield place, a, b, xxhash.xxh64_intdigest(core), xxhash.xxh64_intdigest(full, 1), copies


def _batch(owners: list, rows: list) -> pa.RecordBatch:
    """Ranges with the text that each belongs to; hashes become signed numbers."""
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    numbers = [np.array(c, np.uint64).view(np.int64) for c in columns]
    keys = np.array(owners, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[:, 0], keys[:, 1], *numbers)],
                                      names=["owner", "owner2", "place", "low", "high", "core", "full", "copies"])


def _first_ranges(batches):
    for batch in batches:
        owners, rows = [], []
        for owner, owner2, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            data, owner = text.as_py(), (owner.as_py(), owner2.as_py())
            for place, first, last in zip(*(x.tolist() for x in sampled_suffixes(data)), strict=True):
                rows += _ranges(data, place, place - last, place - first, REACH, 1)
                owners.append(owner)
            if len(rows) > 50_000:
                yield _batch(owners, rows)
                owners, rows = [], []
        yield _batch(owners, rows)


def _finer_ranges(size: int):
    def run(batches):
        for batch in batches:
            owners, rows = [], []
            for r in batch.to_pylist():
                found = list(_ranges(r["around"], r["place"], r["low"], r["high"], size, r["copies"], r["shift"]))
                rows += found
                owners += [(r["owner"], r["owner2"])] * len(found)
            yield _batch(owners, rows)
    return run


def _surroundings(batches):
    """The text that the passages of each wanted suffix cover."""
    for batch in batches:
        out = []
        for owner, owner2, text, wanted in zip(*(batch.column(i) for i in range(4)), strict=True):
            data = text.as_py()
            for place, low, high in {(w["place"], w["low"], w["high"]) for w in wanted.as_py()}:
                out.append((owner.as_py(), owner2.as_py(), place, place - high, data[place - high:place - low + SPAN]))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
            names=["owner", "owner2", "place", "shift", "around"])


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _of_owners(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` with their row of ``wanted``; only texts that have one are shuffled if those are few."""
    return texts.join(small_side(wanted.select(*OWNER)), OWNER, "left_semi").join(wanted, OWNER)


def repeated_passages(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``owner, owner2, spans``: where texts hold bytes of passages that start more than once.

    One row for each different text with such a passage; ``spans`` are the
    ``start, end`` of maximal stretches in bytes, end exclusive, in order.
    """
    text = whole_text(text_column)
    texts = docs.select(*_owner(text), text.cast("binary").alias("data")).where(F.octet_length("data") >= SPAN)
    folder = fresh_work_dir(docs.sparkSession, "repeats")
    ranges = _stored(texts.mapInArrow(_first_ranges, _RANGE), folder, "suffixes")
    around, found = None, None
    for level, size in enumerate(GROUPS):
        if level:
            if around is None:
                wanted = frozen(unlike.groupBy(*OWNER).agg(F.collect_set(F.struct("place", "low", "high")).alias("wanted")))
                around = _stored(_of_owners(texts, wanted).mapInArrow(
                    _surroundings, "owner long, owner2 long, place long, shift long, around binary")
                    .dropDuplicates([*OWNER, "place"]), folder, "surroundings")
            ranges = _stored(around.join(small_side(unlike), [*OWNER, "place"]).mapInArrow(_finer_ranges(size), _RANGE),
                             folder, f"groups{size}")
        buckets = frozen(ranges.groupBy("core").agg(
            F.sum("copies").alias("_all"), (F.min("full") != F.max("full")).alias("unlike")).where("_all > 1").drop("_all"))
        shared = _stored(ranges.join(small_side(buckets), "core"), folder, f"shared{size}")
        kinds = frozen(shared.groupBy("core", "full").agg(
            F.sum("copies").alias("copies"), F.first("unlike").alias("unlike"),
            F.min(F.struct(*OWNER, "place", "low", "high")).alias("one")))
        repeated = shared.join(small_side(kinds.where("copies > 1").select("core", "full")), ["core", "full"], "left_semi")
        spans = repeated.select(*OWNER, (F.col("place") - F.col("high")).alias("start"),
                                (F.col("place") - F.col("low") + SPAN).alias("end"))
        found = spans if found is None else found.unionByName(spans)
        unlike = frozen(kinds.where("unlike").select("one.*", F.least("copies", F.lit(2)).cast("long").alias("copies")))
    together = found.groupBy(*OWNER).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return together.mapInArrow(_joined, together.schema)


def _joined(batches):
    """Overlapping and touching spans as one."""
    for batch in batches:
        joined = []
        for spans in batch.column("spans").to_pylist():
            out = spans[:1]
            for span in spans[1:]:
                if span["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], span["end"])
                else:
                    out.append(span)
            joined.append(out)
        yield batch.set_column(2, "spans", pa.array(joined, batch.column(2).type))


def _cut(batches):
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column("kept"), batch.column("spans"), strict=True):
            data, at, parts = text.as_py(), 0, []
            for span in spans.as_py():
                parts.append(data[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, data[at:]]))
        yield batch.set_column(batch.schema.get_field_index("kept"), "kept", pa.array(kept, pa.binary()))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``spans`` (``start, end`` of what was removed), ``kept``.

    Every byte goes that lies in a passage of ``SPAN`` bytes which also starts
    elsewhere, in any document or in the same one; passages may overlap, never
    reach over two documents, and are judged before anything is removed. ``kept``
    holds the other bytes, which may cut a character in two. Null and empty
    texts have no bytes, shorter texts than a passage stay whole, repeated rows
    each get a row, no documents give none. Other columns are ignored.
    """
    text = whole_text(text_column)
    spans = frozen(repeated_passages(docs, text_column))
    rows = docs.select(F.col(id_column), *_owner(text), F.octet_length(text).cast("long").alias("n_bytes"), text.cast("binary").alias("kept"))
    cut = _of_owners(rows, spans).select(id_column, "n_bytes", "spans", "kept")
    whole = rows.join(small_side(spans.select(*OWNER)), OWNER, "left_anti").select(
        id_column, "n_bytes", F.array().cast(spans.schema["spans"].dataType).alias("spans"), "kept")
    return cut.mapInArrow(_cut, cut.schema).unionByName(whole)
