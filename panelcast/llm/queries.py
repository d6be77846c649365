"""Jobs that apply the operators to whole tables.

Each takes ``(spark, source_dir)``, reads ``<source_dir>/<table>.parquet`` and
returns one row per document or conversation. Texts are summed up in hashes, so
results stay small; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontaminate import find_benchmark_passages
from panelcast.llm.divergence import audit_sources
from panelcast.llm.jaccard_join import group_similar
from panelcast.llm.line_dedup import drop_repeated_lines
from panelcast.llm.lm_scoring import score_documents
from panelcast.llm.mixing import repetitions
from panelcast.llm.online_packing import pack_as_they_come
from panelcast.llm.packing import pack_token_ids
from panelcast.llm.pii import KINDS, find_personal_data
from panelcast.llm.quality import passes, rule_ledger
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.whitening import fit_whitening, identity_error, usable, whiten


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def find_leaked_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or slightly edited."""
    return find_benchmark_passages(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def dedup_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 20-word windows that start earlier."""
    out = remove_repeated_passages(read(spark, source_dir, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    out = group_similar(read(spark, source_dir, "documents"), width=3, percent=90)
    return out.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id", "n_links")


def score_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each document is predicted by the words, pairs and triples of all the others."""
    return score_documents(read(spark, source_dir, "documents"))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements of every document and the verdict of the current policy."""
    ledger = rule_ledger(read(spark, source_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")


def dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without lines that three or more documents share."""
    out = drop_repeated_lines(read(spark, source_dir, "documents"), min_docs=3, min_chars=20, keep="last")
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_to_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    out = repetitions(read(spark, source_dir, "documents"), share=1.5, weights=(3, 1, 2), most=2.0)
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_private_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    out = find_personal_data(read(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    counts = [count(kind) for kind in KINDS[:4]]
    return out.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                      listed(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents in rows of 2,048.

    The rank file of the vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    return pack_token_ids(read(spark, source_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, on a scale of 1,024 steps.

    Rows whose vector is missing or holds anything but finite numbers are left out.
    ``deviation`` is the squared distance from the mean times ``n`` squared, exact, or null
    where it exceeds 64 bits.
    """
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")).cast("double") + 100_000)
    vectors = read(spark, source_dir, "embeddings").filter(usable(F.col("embedding"))).select(
        "vec_id", steps.alias("steps"))
    fitted = fit_whitening(vectors, "steps", components=8)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums])
    gaps = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(fitted.n), x.cast("long")), s))
    squares = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return whiten(vectors, "steps", fitted).select(
        "vec_id", squares.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, "steps", fitted)).alias("identity_error"))


def pack_online(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 1,024 token ids.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    pieces = pack_as_they_come(read(spark, source_dir, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def compare_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return audit_sources(read(spark, source_dir, "documents"), min_docs=10, top=10)
