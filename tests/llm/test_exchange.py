"""Blocks of documents that travel together."""

from pyspark.sql import functions as F

import panelcast.llm.exchange as exchange


def test_long_neighbours_are_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_KEYS", 4000)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id").between(1000, 1039), F.repeat(F.lit("word "), 2000)).otherwise("a short text").alias("text"))
    blocks, n = exchange.in_blocks(docs, "doc_id", "text")
    sizes = blocks.groupBy("_block").agg(F.sum(F.octet_length("text")).alias("size"), F.min("doc_id").alias("low"),
                                         F.max("doc_id").alias("high")).orderBy("low").collect()
    mean = sum(r["size"] for r in sizes) / n
    assert n > 20 and max(r["size"] for r in sizes) < 2 * mean
    assert all(a["high"] < b["low"] for a, b in zip(sizes, sizes[1:]))
    assert [r["_block"] for r in sizes] == sorted(r["_block"] for r in sizes)


def test_rows_without_id_form_their_own_block(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_KEYS", 4)
    docs = spark.createDataFrame([(None, "no id here"), (1, None), (2, ""), (3, "one two three " * 40), (3, "again")],
                                 "doc_id long, text string")
    blocks, _ = exchange.in_blocks(docs, "doc_id", "text")
    rows = {(r["doc_id"], r["text"]): r["_block"] for r in blocks.collect()}
    assert len(rows) == 5
    assert [key for key, block in rows.items() if block is None] == [(None, "no id here")]
