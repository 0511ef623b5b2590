"""Personal data in texts: patterns, and a conditional random field that adds to them.

Four patterns with fixed rules find e-mail addresses, IP addresses, payment
cards and phone numbers. A linear-chain conditional random field over word
shapes (which kinds of characters a word has, and how many digits and dots)
learns from a small table of labelled lines how such data looks in other forms
and in its surroundings, and adds spans that the patterns miss, if they can be
what the field takes them for. It is decoded by Viterbi for all lines of a batch
at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from ipaddress import ip_address

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import whole_text
from bankwatch.llm.personal_data_lines import LINES, labelled_lines

KINDS = ["email", "ip", "card", "phone"]
# Characters decoded together.
BATCH_CHARS = 2_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str):
    """From each @ back to where its name starts: long runs of name characters cost no more than once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points, by start and then kind; per kind leftmost and without overlaps."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


# Kinds of characters: white space, letter, digit, then the ones that shapes tell apart.
_SPACE, _LETTER, _DIGIT, _DOT = 0, 1, 2, 4
_MARKS = "@.+-:("
_OTHER = 3 + len(_MARKS)
_CHARACTER = np.full(129, _OTHER, np.uint8)
_CHARACTER[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = _SPACE
_CHARACTER[[*range(65, 91), *range(97, 123), 128]] = _LETTER
_CHARACTER[48:58] = _DIGIT
for _place, _mark in enumerate(_MARKS):
    _CHARACTER[ord(_mark)] = 3 + _place
_OCCURS = [k for k in range(1, _OTHER) if k not in (_DIGIT, _DOT)]
_DIGIT_STEPS = np.array([0, 1, 2, 3, 4, 4, 4, 5, 5, 5, 5, 5, 6, 6, 6, 6, 6, 6, 6, 6, 7])
# Digits, dots, and which other kinds occur; the last is a line's edge.
SHAPES = 8 * 4 * 2 ** len(_OCCURS) + 1


@dataclass
class Words:
    """The words of many texts: where they lie, their shapes, and the lines they form."""

    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    first: np.ndarray
    length: np.ndarray


def words_of(text: str) -> Words:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _CHARACTER[np.minimum(points, 128)]
    inside = np.concatenate([[False], kind != _SPACE, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return Words(start, end, start, start, start)
    count = {k: np.add.reduceat((kind == k).astype(np.int32), start) for k in range(1, _OTHER)}
    shape = _DIGIT_STEPS[np.minimum(count[_DIGIT], 20)] * 4 + np.minimum(count[_DOT], 3)
    for k in _OCCURS:
        shape = shape * 2 + (count[k] > 0)
    line = np.cumsum(points == 10)[start]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    return Words(start, end, shape, first, np.diff(first, append=len(start)))


@dataclass
class ShapeField:
    """Weights of the field: for a word's own shape, the one before, the one after, and label pairs."""

    shapes: np.ndarray  # 3 x SHAPES x labels
    pairs: np.ndarray  # labels x labels


def _around(words: Words) -> np.ndarray:
    """The shapes of each word, the one before and the one after, within its line."""
    before, after = np.roll(words.shape, 1), np.roll(words.shape, -1)
    before[words.first] = SHAPES - 1
    after[words.first + words.length - 1] = SHAPES - 1
    return np.stack([words.shape, before, after])


def _steps(words: Words):
    """The lines' words side by side: for each step the words of all lines that are long enough."""
    order = np.argsort(-words.length, kind="stable")
    first, length = words.first[order], -words.length[order]
    for step in range(-length[0] if len(length) else 0):
        yield first[:np.searchsorted(length, -step)] + step


def decode(words: Words, field: ShapeField) -> np.ndarray:
    """The likeliest labels of all words, line by line (Viterbi)."""
    around, labels = _around(words), np.zeros(len(words.shape), np.int8)
    score = sum(field.shapes[i][around[i]] for i in range(3))
    back = np.zeros(score.shape, np.int8)
    steps = list(_steps(words))
    for now in steps[1:]:
        ways = score[now - 1][:, :, None] + field.pairs
        back[now] = ways.argmax(1)
        score[now] += ways.max(1)
    last = words.first + words.length - 1
    labels[last] = score[last].argmax(1)
    for now in steps[:0:-1]:
        labels[now - 1] = back[now, labels[now]]
    return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + np.squeeze(top, axis)


def train_field(words: Words, labels: np.ndarray, rounds: int = 80, ridge: float = 0.02) -> ShapeField:
    """Maximum likelihood by forward-backward sums and gradient steps scaled per weight (Adagrad)."""
    kinds, around = len(KINDS) + 1, _around(words)
    field = ShapeField(np.zeros((3, SHAPES, kinds)), np.zeros((kinds, kinds)))
    if not len(labels):
        return field
    seen = [np.full(field.shapes.shape, 1e-6), np.full(field.pairs.shape, 1e-6)]
    steps, truth = list(_steps(words)), np.eye(kinds)[labels]
    for _ in range(rounds):
        own = sum(field.shapes[i][around[i]] for i in range(3))
        ahead, behind = own.copy(), np.zeros_like(own)
        for now in steps[1:]:
            ahead[now] += _log_sum(ahead[now - 1][:, :, None] + field.pairs, 1)
        for now in steps[:0:-1]:
            behind[now - 1] = _log_sum((own[now] + behind[now])[:, None, :] + field.pairs, 2)
        total = np.repeat(_log_sum((ahead + behind)[words.first], 1), words.length)
        off = truth - np.exp(ahead + behind - total[:, None])
        slope = np.zeros_like(field.shapes)
        for i in range(3):
            np.add.at(slope[i], around[i], off)
        later = np.setdiff1d(np.arange(len(labels)), words.first)
        both = np.exp(ahead[later - 1][:, :, None] + field.pairs + (own + behind)[later][:, None, :] - total[later][:, None, None])
        pairs = truth[later - 1].T @ truth[later] - both.sum(0)
        for weight, step, past in ((field.shapes, slope, seen[0]), (field.pairs, pairs, seen[1])):
            step -= ridge * weight
            past += step ** 2
            weight += 0.5 * step / np.sqrt(past)
    return field


def learn_field(labelled: list[tuple[str, list[tuple[int, int, int]]]]) -> ShapeField:
    """A field from lines with their spans ``(start, kind, end)``; a word is labelled by the span it meets."""
    text = "\n".join(line for line, _ in labelled)
    words, labels, at = words_of(text), None, 0
    labels = np.zeros(len(words.start), np.int64)
    for line, spans in labelled:
        for start, kind, end in spans:
            labels[np.searchsorted(words.end, at + start, "right"):np.searchsorted(words.start, at + end)] = kind + 1
        at += len(line) + 1
    return train_field(words, labels)


def default_field() -> ShapeField:
    """The field that the library's own labelled lines give."""
    return learn_field(labelled_lines(LINES, KINDS))


def _possible(kind: int, text: str) -> bool:
    """Whether the text can be such data at all."""
    digits = re.sub(r"[^0-9]", "", text)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    if KINDS[kind] == "phone":
        return 7 <= len(digits) <= 15 and not re.search(r"[^\W\d_]", text)
    if KINDS[kind] == "ip":
        try:
            return bool(ip_address(text))
        except ValueError:
            return False
    return re.search(r"\w(@|\(at\))\w", text) is not None


def _added(text: str, words: Words, labels: np.ndarray, offsets: np.ndarray):
    """``(text number, start, kind, end)`` of the field's spans: neighbouring words of one label."""
    hit = np.flatnonzero(labels)
    if not len(hit):
        return
    starts_line = np.zeros(len(labels), bool)
    starts_line[words.first] = True
    new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (labels[hit] != labels[hit - 1]) | starts_line[hit])
    for lo, hi in zip(new, [*new[1:], len(hit)], strict=True):
        start, end = int(words.start[hit[lo]]), int(words.end[hit[hi - 1]])
        if core := re.search(r"[+(]?[^\W_](?:.*[^\W_])?", text[start:end], re.S):
            owner = int(np.searchsorted(offsets, start, "right")) - 1
            kind = int(labels[hit[lo]]) - 1
            if _possible(kind, core[0]):
                start, end = start + core.start() - int(offsets[owner]), start + core.end() - int(offsets[owner])
                yield owner, start, kind, end


def all_spans(texts: list[str], field: ShapeField) -> list[list[tuple[int, int, int, bool]]]:
    """Per text ``(start, kind, end, by a pattern)``; the field adds only what overlaps no pattern's span."""
    found = [[(*span, True) for span in pattern_spans(t)] for t in texts]
    joined = "\n".join(texts)
    words = words_of(joined)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    for owner, start, kind, end in _added(joined, words, decode(words, field), offsets):
        if all(end <= s or e <= start for s, _, e, by_pattern in found[owner] if by_pattern):
            found[owner].append((start, kind, end, False))
    return [sorted(spans) for spans in found]


def find_personal_data(docs: DataFrame, field: ShapeField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``kind, start, end, by_pattern``.

    Places are in code points, the end exclusive, in order of start and then
    kind. The whole text counts; null and empty texts have no spans. Repeated
    rows each get a row; no documents give none. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column), whole_text(text_column).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
    schema = rows.select(id_column, F.lit(None).cast(
        "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>").alias("spans")).schema

    def run(batches):
        for batch in batches:
            texts, out, lo = batch.column(1).to_pylist(), [], 0
            while lo < len(texts):
                hi, size = lo + 1, len(texts[lo])
                while hi < len(texts) and size + len(texts[hi]) <= BATCH_CHARS:
                    size, hi = size + len(texts[hi]), hi + 1
                out += [[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for s, k, e, p in spans]
                        for spans in all_spans(texts[lo:hi], field)]
                lo = hi
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(span))], names=[id_column, "spans"])

    return rows.mapInArrow(run, schema)
