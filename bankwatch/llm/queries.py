"""The corpus operations applied to the stored tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm import (
    exact_dedup,
    html_text,
    manifest,
    minhash,
    mixing,
    packing,
    periodic,
    personal_data,
    repeats,
    shards,
    simhash,
)

# Weights that repeat over the sources in order of name.
SOURCE_WEIGHTS = [5, 2, 1]
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARDS = 24
# What a document's record in the manifest holds, in order.
RECORD = ["doc_id", "source", "lang", "n_chars", "text"]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out():
    """Documents whose labels are kept for judging the toxicity scores."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of which, up to white space."""
    return exact_dedup.find_exact_copies(_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.find_near_copies(_table(spark, tables, "documents"), words_per_shingle=3, distance=2)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a weighted mix of one and a half times the corpus takes."""
    mixed = mixing.mix_sources(_table(spark, tables, "documents"), SOURCE_WEIGHTS, share=1.5, passes=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    texts = html_text.extract_main_text(_table(spark, tables, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold personal data: counts and a digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables, "documents"), personal_data.default_field()).withColumn("_base", F.filter("spans", lambda s: s["by_pattern"]))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(F.col("_base")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack_documents(_table(spark, tables, "documents"), tokenizer_path(), SEQUENCE_TOKENS,
                                  END_OF_DOCUMENT, with_ids=False)


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay when half a text is replaced."""
    found = minhash.compare_with_edits(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Contiguous shards of nearly equal bytes."""
    dealt = shards.assign_shards(_table(spark, tables, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is passages that the corpus holds more than once, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest run of repeating words, and digests of all runs and of the text without them."""
    found = periodic.collapse_runs(docs)
    longest = F.reverse(F.array_sort(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("_top", F.get(longest, F.lit(0)))
    period = -F.col("_top.shorter")
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_top.before")).alias("start"),
        F.col("_top.length").alias("length"), period.alias("period"),
        F.expr("1000 * _top.length div -_top.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_proofs(docs: DataFrame, n_chars_now: str = "n_chars") -> DataFrame:
    """Every document's proof in the manifest, checked against the length that ``n_chars_now`` gives today."""
    then = manifest.record_hash([F.col(c) for c in RECORD])
    now = manifest.record_hash([F.col(n_chars_now if c == "n_chars" else c) for c in RECORD])
    return manifest.prove_documents(docs, then, now)
