"""The text operators applied to stored tables: each job takes ``(spark, root)``.

``root`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` as ``<name>.parquet``.  Jobs return ids, counts and digests;
the operators themselves return texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capwise.llm import (
    decontamination, exact_copies, hard_negatives, host_rules, jaccard, packing, phrase_dedup, quality_model, repeats, secrets, url_rules, whitening)
from capwise.llm.url_rules import Rule

URL_RULES = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
             Rule("com/fr/", "allow"), Rule("com/de/", "block")]
#: Names that link farms and shops for pills, bets and loans go by; whole labels or path parts.
URL_BLOCKED = [f"**{edge}{name}{end}**" for name in ("spam-farm", "cheap-pills", "online-casino", "payday-loans")
               for edge in "./" for end in "./"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(read(spark, root, "documents"), tokenizer_path()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def repeated_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without word windows that occur earlier in the corpus."""
    return phrase_dedup.without_repeats(read(spark, root, "documents")).drop("kept_text")


def repeated_substrings_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur anywhere else."""
    return repeats.without_repeats(read(spark, root, "documents")).drop("kept")


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return decontamination.contamination(docs, read(spark, root, "benchmark")).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url may be crawled, and the rule that says so."""
    return url_rules.judge(read(spark, root, "pages"), URL_RULES, URL_BLOCKED)


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.near_duplicates(read(spark, root, "documents"), words=3, percent=90)


def host_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules and come from a host that does."""
    return host_rules.judge(read(spark, root, "documents")).select(
        "row.doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", "base_failed", "kept")


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return secrets.find(read(spark, root, "documents").select("doc_id", "text")).select(
        "row.doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS), F.sha2(secrets.listed("base"), 256).alias("base_sha256"),
        secrets.listed("spans").alias("spans"))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document; a fifth of the ids is held out of the training."""
    held_out = lambda id: F.pmod(F.crc32(F.col(id).cast("string")), F.lit(5)) == 0
    docs = read(spark, root, "documents")
    machine = quality_model.fit(docs, read(spark, root, "labels").where(~held_out("doc_id")))
    return quality_model.score(docs, machine).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which of them stays: the one with the largest id."""
    return exact_copies.mark_copies(read(spark, root, "documents"), largest=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh label is wrong on purpose, as noise that mining must bear."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(read(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's coordinates on the four leading components, scaled to unit variance."""
    return whitening.whiten(read(spark, root, "embeddings"))
