"""Word sequences that repeat themselves over and over, found by internal pattern matching.

A run is a stretch of words with a smallest period ``q`` that goes on for at
least four periods and cannot be extended. For every power of two, a text is cut
into blocks of so many words. A run holds a whole block at least as long as its
period and less than twice as long, and the block's next or previous occurrence
is one period away. The occurrences of a block are an interval of the suffix
array, and a wavelet tree over it finds those nearest to the block; their
distance, the step of the progression that they form in a run, is a candidate
period. Candidates are extended word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import whole_text

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Words of several texts that are searched together.
BATCH_WORDS = 1 << 16
RUN = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Values below a power of two, split by their bits from the highest to the lowest."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values)).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            high = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~high)]).astype(np.int32))
            values = np.concatenate([values[~high], values[high]])

    def smaller(self, lo: np.ndarray, hi: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in ``[lo, hi)`` are smaller than ``value``."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            low, up, high = zeros[lo], zeros[hi], (value >> bit & 1).astype(bool)
            found += np.where(high, up - low, 0)
            lo, hi = np.where(high, lo - low + zeros[-1], low), np.where(high, hi - up + zeros[-1], up)
        return found

    def at_rank(self, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in ``[lo, hi)``."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            low, up = zeros[lo], zeros[hi]
            high = rank >= up - low
            rank = np.where(high, rank - (up - low), rank)
            found |= high.astype(np.int64) << bit
            lo, hi = np.where(high, lo - low + zeros[-1], low), np.where(high, hi - up + zeros[-1], up)
        return found


def sorted_blocks(words: np.ndarray, longest: int):
    """The suffix array of ``words`` as far as needed, and the blocks that occur more than once.

    Blocks are ``(size, places, lo, hi)`` for sizes 2, 4, ... up to ``longest``:
    where they start and the interval of the suffix array with their occurrences.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.flatnonzero(np.diff(words[order], prepend=words[order[0]] - 1))
    group = np.repeat(new, np.diff(new, append=n))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group, -1
    open_ = np.arange(n)
    blocks, size = [], 1
    while 2 * size <= longest:
        # Only suffixes that still share their first words are sorted further.
        sizes = np.diff(np.flatnonzero(np.diff(group, prepend=-1)), append=len(group))
        open_ = open_[np.repeat(sizes > 1, sizes)]
        if not len(open_):
            break
        places = order[open_]
        keys = rank[places] * (n + 1) + rank[np.minimum(places + size, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        places, keys = places[by_key], keys[by_key]
        order[open_] = places
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        group = np.repeat(open_[starts], sizes)
        rank[places] = group
        size *= 2
        aligned = (places % size == 0) & np.repeat(sizes > 1, sizes)
        lo = group[aligned]
        blocks.append((size, places[aligned], lo, lo + np.repeat(sizes, sizes)[aligned]))
    return order, blocks


def candidates(words: np.ndarray, longest: int) -> np.ndarray:
    """Distinct ``period, place`` pairs from the nearest occurrences of each block, for periods from 2 on."""
    order, blocks = sorted_blocks(words, longest)
    if not blocks:
        return np.empty((0, 2), np.int64)
    size = np.concatenate([np.full(len(p), s) for s, p, _, _ in blocks])
    place, lo, hi = (np.concatenate([b[i] for b in blocks]) for i in (1, 2, 3))
    tree, found = WaveletTree(order), []
    before = tree.smaller(lo, hi, place)
    for rank in (before - 1, before + 1):
        inside = np.flatnonzero((rank >= 0) & (rank < hi - lo))
        other = tree.at_rank(lo[inside], hi[inside], rank[inside])
        away = np.abs(other - place[inside])
        near = (away <= size[inside]) & (2 * away > size[inside])
        found.append(np.stack([away[near], np.minimum(other, place[inside])[near]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _same(words: np.ndarray, at: int, period: int, step: int) -> int:
    """From ``at`` on, how many words in the direction of ``step`` equal the ones ``period`` later."""
    count, width = 0, 16
    while True:
        lo, hi = (at + count, at + count + width) if step > 0 else (at - count - width + 1, at - count + 1)
        lo, hi = max(lo, 0), min(hi, len(words) - period)
        if lo >= hi:
            return count
        unequal = np.flatnonzero((words[lo:hi] != words[lo + period:hi + period])[::step])
        if len(unequal):
            return count + int(unequal[0])
        count, width = count + hi - lo, 4 * width


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in numbered words, by start and then period.

    No run is expected to be longer than ``longest`` words.
    """
    if len(words) < LEAST_WORDS:
        return []
    edges = np.flatnonzero(np.diff(words, prepend=words[0] - 1, append=words[-1] - 1))
    length = np.diff(edges)
    found = {(int(s), int(s + n)): 1 for s, n in zip(edges[:-1], length, strict=True) if n >= LEAST_WORDS}
    last_period = last_end = 0
    for period, place in candidates(words, 2 * (longest or len(words)) // LEAST_PERIODS).tolist():
        if period == last_period and place < last_end - period:
            continue
        end = place + _same(words, place, period, 1) + period
        start = place - _same(words, place - 1, period, -1)
        last_period, last_end = period, end
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.setdefault((start, end), period)  # shorter periods come first
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that any run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def runs_of_texts(texts: list[bytes]) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Per text its runs and the collapsed text. Different texts are searched together, copies once."""
    split = {t: t.split() for t in texts}
    numbers: dict[bytes, int] = {}
    parts, starts, at = [], [], 0
    for i, words in enumerate(split.values()):
        # A number of its own ends each text, so that no run goes on into the next.
        parts += (np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)), [-1 - i])
        starts.append(at)
        at += len(words) + 1
    runs: list[list] = [[] for _ in split]
    if at > len(split):
        for start, length, period in find_runs(np.concatenate(parts), max(map(len, split.values()))):
            owner = int(np.searchsorted(starts, start, "right")) - 1
            runs[owner].append((start - starts[owner], length, period))
    done = {t: (own, _collapse(words, own)) for (t, words), own in zip(split.items(), runs, strict=True)}
    return [done[t] for t in texts]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed``.

    ``runs`` are ``start, length, period`` in words, by start and then period;
    every run of at least four periods and six words is listed. ``collapsed`` is
    the text's words, each run reduced to its first period, joined by one space.
    Words are what ASCII white space separates. Null, empty and blank texts have
    no runs and collapse to an empty text; repeated rows each get a row; no
    documents give none. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column), whole_text(text_column).cast("binary").alias("text"))
    schema = rows.select(id_column, F.lit(None).cast(RUN).alias("runs"), F.lit("").alias("collapsed")).schema
    run = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])

    def search(batches):
        for batch in batches:
            lo, size = 0, 0
            lengths = pa.compute.binary_length(batch.column(1)).to_pylist()
            for hi, length in enumerate(lengths, 1):
                size += length
                if size < 6 * BATCH_WORDS and hi < len(lengths):
                    continue
                part = batch.slice(lo, hi - lo)
                found = runs_of_texts(part.column(1).to_pylist())
                values = [dict(zip(("start", "length", "period"), r, strict=True)) for own, _ in found for r in own]
                ends = np.cumsum([0, *(len(own) for own, _ in found)])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, run)),
                    pa.array([text for _, text in found], pa.binary()).cast(pa.string())], names=schema.names)
                lo, size = hi, 0

    return rows.mapInArrow(search, schema)
