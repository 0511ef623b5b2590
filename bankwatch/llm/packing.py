"""Packing tokenised documents into training sequences by the sum-of-squares rule.

A piece goes where it leaves the open sequences' remaining room most evenly
spread: among all amounts of room that fit it, it takes the one after which the
squared numbers of open sequences per amount of room add up to the least. A new
sequence is opened only if the piece fits in none.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bankwatch.llm.common import whole_text

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of so many characters is left to the file's own tokenizer.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")
# Documents packed together by one task; more of them leave fewer sequences half empty.
DOCUMENTS_PER_TASK = 20_000


def byte_tokenizer(path: str):
    """A function from a text to the token ids of a byte-level BPE file.

    The ids are those of the file's own tokenizer, whose added tokens, such as
    ``<|endoftext|>``, also count where a text spells them out. The vocabulary
    is read from the file; tiktoken, several times faster at the same merges,
    applies it, except to texts with very long white space, which it cannot split.
    """
    # Printable Latin-1 characters stand for their own byte, the next characters for the other bytes.
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in letters]
    byte_of = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(others)}
    source = Tokenizer.from_file(path)
    added = {t.content: i for i, t in source.get_added_tokens_decoder().items()}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in source.get_vocab().items() if token not in added}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return source.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def cut_documents(docs: DataFrame, tokenizer_path: str, length: int, end_id: int,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: id, ``piece, start, length, ids_crc32, ids``.

    A document's tokens are its text's and ``end_id``. Only longer ones are
    cut; then the first piece takes the remainder and the others are full.
    """
    rows = docs.select(F.col(id_column), whole_text(text_column).alias("text"))
    schema = T.StructType([rows.schema[0], *(T.StructField(n, T.LongType()) for n in ("piece", "start", "length", "ids_crc32")),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    full = 4 * length

    def run(batches):
        encode = byte_tokenizer(tokenizer_path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                owner, piece, start, ids = [], [], [], []
                for i, text in enumerate(part.column(1)):
                    tokens = np.array([*encode(text.as_py()), end_id], "<u4").tobytes()
                    cuts = [0, *range(len(tokens) % full or full, len(tokens), full)]
                    owner += [i] * len(cuts)
                    piece += range(len(cuts))
                    start += (c // 4 for c in cuts)
                    ids += (tokens[a:b] for a, b in zip(cuts, [*cuts[1:], len(tokens)], strict=True))
                sizes = np.array([len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owner, pa.int32())), pa.array(piece, pa.int64()), pa.array(start, pa.int64()),
                    pa.array(sizes, pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                             pa.array(np.frombuffer(b"".join(ids), "<i4")))], names=schema.names)

    return rows.mapInArrow(run, schema)


class SumOfSquares:
    """Open sequences by remaining room, and the rule that picks one for a piece."""

    def __init__(self, length: int):
        self.length, self.made = length, 0
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = np.zeros(length + 1, np.int64)

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` tokens."""
        count, length = self.count, self.length
        rooms = np.flatnonzero(count[size:length]) + size
        room = length
        if len(rooms):
            left = count[rooms - size]
            change = 2 * (left - count[rooms] + 1)
            if rooms[0] == size:  # a full sequence has no room and no longer counts
                change[0] = 1 - 2 * count[size]
            room = int(rooms[np.argmin(change)])
        if room == length:
            sequence, self.made = self.made, self.made + 1
        else:
            sequence = self.open[room].pop()
            count[room] -= 1
        if room > size:
            self.open[room - size].append(sequence)
            count[room - size] += 1
        return sequence, length - room


def pack_pieces(pieces: DataFrame, length: int, documents: int, id_column: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no gaps, no sequence over ``length``.

    Tasks pack their own share as a stream, longest pieces first, and keep only
    the open sequences in memory. ``documents`` sets the number of tasks.
    """
    tasks = max(1, math.ceil(documents / DOCUMENTS_PER_TASK))
    order = [F.desc("length"), id_column, "piece", "ids_crc32"]
    dealt = (pieces.repartition(tasks, F.xxhash64(id_column, "piece", "ids_crc32")).sortWithinPartitions(*order)
             .withColumn("_task", F.spark_partition_id()))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    names, columns = schema.names, pieces.columns

    def run(batches):
        packer = SumOfSquares(length)
        for batch in batches:
            if batch.num_rows:
                task = batch.column("_task")[0].as_py() << 40
                placed = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64)
                kept = [batch.column(n) for n in columns]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(placed[:, 0] + task), pa.array(placed[:, 1])], names=names)

    return dealt.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2,
                   with_ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Columns: id, ``piece, start, length, ids_crc32``, ``ids`` if wanted,
    ``sequence_id, offset``. Null and empty texts are just ``end_id``; repeated
    rows are packed each for itself; no documents give no rows. Other columns
    are ignored.
    """
    pieces = cut_documents(docs, tokenizer_path, length, end_id, id_column, text_column)
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), length, docs.count(), id_column)
