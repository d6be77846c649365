"""Make packed training rows from raw documents.

``run`` applies the stages in turn. Each stage works on all that the one before kept;
its result is written as Parquet to the shared work folder and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.decontaminate import find_benchmark_passages
from panelcast.llm.jaccard_join import group_similar
from panelcast.llm.mixing import mix_sources
from panelcast.llm.packing import pack_token_ids
from panelcast.llm.quality import keep_passing
from panelcast.operators.relational import sized_broadcast
from panelcast.session import checkpoint, job_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(sized_broadcast(checkpoint(ids)), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no rule of the current policy rejects."""
    return keep_passing(docs, "v1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its
    five-word runs."""
    groups = group_similar(docs, width=5, percent=80)
    return _without(docs, groups.filter("component_id < doc_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select("doc_id").distinct())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated until each source has its share."""
    return mix_sources(docs)


def pack_rows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows of 2,048 token ids; TOKENIZER_DIR names the vocabulary's folder."""
    return pack_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID / binary output", pack_rows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = job_dir(spark, f"corpus-stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
