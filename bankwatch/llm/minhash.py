"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every shingle of a text is hashed once. The hash's upper bits name one of
``BINS`` bins, the rest is its value, and each bin keeps its smallest. An empty
bin takes over the value of a full one, tried in an order that is random for
each bin but the same for all texts (optimal densification). The lowest bits of
all bins make up the fingerprint. The share of equal bins, corrected for chance
matches of so few bits, estimates the texts' Jaccard similarity.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.llm.common import SPACES, frozen, row_key, small_side, whole_text

BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8
WORDS_PER_SHINGLE = 5

_VALUE_BITS = 63 - BIN_BITS
_EMPTY = (1 << _VALUE_BITS) - 1
# Full bins that an empty one tries before it looks at all full ones.
_TRIES = 12


def _shingle_hashes(words: Column) -> Column:
    """63-bit hashes of all shingles; a shorter text is one shingle, a wordless one has none."""
    inside = F.transform(
        F.sequence(F.lit(0), F.size(words) - WORDS_PER_SHINGLE),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + k) for k in range(WORDS_PER_SHINGLE)]), 1))
    whole = F.array(F.shiftrightunsigned(F.xxhash64(F.array_join(words, " ")), 1))
    return F.when(F.size(words) >= WORDS_PER_SHINGLE, inside).when(F.size(words) > 0, whole).otherwise(
        F.array().cast("array<bigint>"))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row.

    A plain column could be copied into the functions applied to each array
    element and be computed again there; a generated one cannot.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_codes(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """``docs`` with the ``KEPT_BITS`` lowest bits of each bin, as an array of numbers.

    A wordless text has an empty array.
    """
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    # A largest value in every bin makes the smallest of each bin exist.
    fillers = F.lit([(b << _VALUE_BITS) | _EMPTY for b in range(BINS)])
    step = _once(docs, "_words", words)
    step = _once(step, "_hashes", F.sort_array(F.concat(_shingle_hashes(F.col("_words")), fillers)))
    firsts = F.filter(F.col("_hashes"), lambda h, i: (i == 0) | (
        F.shiftright(h, _VALUE_BITS) != F.shiftright(F.get(F.col("_hashes"), i - 1), _VALUE_BITS)))
    step = _once(step, "_bins", F.transform(firsts, lambda h: F.nullif(h.bitwiseAND(F.lit(_EMPTY)), F.lit(_EMPTY))))
    step = _once(step, "_full", F.filter(
        F.transform(F.col("_bins"), lambda v, b: F.struct(b.alias("bin"), v.alias("value"))), lambda x: x["value"].isNotNull()))
    draw = random.Random(BINS)
    orders = [F.lit([draw.randrange(BINS) for _ in range(BINS)]) for _ in range(_TRIES)]

    def first_full(bin_number: Column) -> Column:
        """The value of the full bin that comes first in an order of the empty bin's own."""
        return F.array_min(F.transform(F.col("_full"), lambda x: F.struct(
            F.xxhash64(bin_number, x["bin"]).alias("order"), x["value"].alias("value"))))["value"]

    full = F.transform(F.col("_bins"), lambda v, b: F.coalesce(
        v, *[F.get(F.col("_bins"), F.get(o, b)) for o in orders], first_full(b)))
    codes = F.when(F.size("_words") > 0, F.transform(full, lambda v: v.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))).otherwise(
        F.array().cast("array<bigint>"))
    return step.withColumn(name, codes).drop("_words", "_hashes", "_bins", "_full")


def packed(codes: Column) -> Column:
    """The fingerprint as text: two hex digits for each bin, none for a wordless text."""
    return F.lower(F.array_join(F.transform(codes, lambda v: F.lpad(F.hex(v), 2, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their codes, 0 to 1; two wordless texts are alike."""
    chance = 1 / (1 << KEPT_BITS)
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / BINS
    return (F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).when((F.size(left) == 0) | (F.size(right) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def _with_next(rows: DataFrame) -> DataFrame:
    """``rows`` with the key and codes of the next row in order of key; after the last comes the first."""
    order = [F.col(f"key.{c}") for c in ("no_id", "id", "text", "text2")]
    ranged = frozen(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    after = F.struct("key", "codes")
    # One row per partition of the sort.
    lows = ranged.groupBy("_range").agg(F.min_by(after, "key").alias("_low"))
    around = Window.orderBy("_range")
    everything = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lows = lows.select("_range", F.coalesce(F.lead("_low").over(around), F.first("_low").over(everything)).alias("_after"))
    inside = Window.partitionBy("_range").orderBy("key")
    following = F.coalesce(F.lead(after).over(inside), F.col("_after"))
    return ranged.join(F.broadcast(lows), "_range").select(
        *rows.columns, following["key"].alias("next_key"), following["codes"].alias("next_codes"))


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_chars``, ``codes`` and ``fingerprint``.

    Equal texts have equal fingerprints. Null texts count as empty and, like
    blank ones, have an empty fingerprint. Repeated rows each get a row; no
    documents give none. Other columns are ignored.
    """
    text = whole_text(text_column)
    rows = with_codes(docs.select(F.col(id_column), text.alias("_text")), F.col("_text"), "codes")
    return rows.select(id_column, F.length("_text").cast("long").alias("n_chars"), "codes", packed(F.col("codes")).alias("fingerprint"))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the fingerprints react to an edit: each document against half of it, and against the next.

    The edited text has the last half of its code points replaced by as many
    from the start of the next document in order of id (after the last, the
    first). Rows without an id come last; rows with the same id are in an order
    that depends on their texts only. Columns: id, ``n_chars``, ``edited_text``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.
    Repeated rows each get a row; no documents give none.
    """
    texts = docs.select(row_key(id_column, text_column).alias("key"), whole_text(text_column).alias("_text"))
    coded = with_codes(texts, F.col("_text"), "codes").select(
        "key", F.length("_text").cast("long").alias("n_chars"), F.col("codes").cast("array<smallint>").alias("codes"))
    # Written before the sort, which would otherwise compute the codes twice.
    marked = frozen(_with_next(frozen(coded)))
    repeated = frozen(marked.groupBy("key").count().where("count > 1").select("key"))
    if not repeated.isEmpty():
        some = small_side(repeated)
        texts = texts.join(some, "key", "left_anti").unionByName(texts.join(some, "key", "left_semi").dropDuplicates(["key"]))
    # A text is looked up twice by its key, in one exchange: as the next document, which sends as much
    # of its start as the edit needs, and as the document itself.
    starts = texts.join(marked.withColumnsRenamed({"key": "_owner", "next_key": "key"}), "key").select(
        F.col("_owner").alias("key"), "n_chars", "codes", "next_codes",
        F.substring("_text", F.lit(1), F.floor(F.col("n_chars") / 2).cast("int")).alias("_start"))
    own = F.substring("_text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 2)).cast("int"))
    edited = texts.join(starts, "key").select(
        F.col("key.id").alias(id_column), "n_chars", "codes", "next_codes", F.concat(own, "_start").alias("edited_text"))
    return with_codes(edited, F.col("edited_text"), "edited_codes").select(
        id_column, "n_chars", "edited_text", packed(F.col("codes")).alias("fingerprint"),
        packed(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"))
