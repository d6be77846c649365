"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import WORD
from panelcast.operators.relational import row_numbers, sized_broadcast
from panelcast.session import checkpoint

#: Steps in which a source's share of extra copies can be set.
STEPS = 1024


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all sizes. No target exceeds ``most`` times its source's size; what
    that frees goes to the other sources by weight, until none is above.
    """
    ranked = row_numbers(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "_rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = checkpoint(ranked.select("source", "source_size", weight.alias("_weight"),
                                      (F.col("source_size") * most).alias("_most")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        before = level
        over = F.col("_most") <= F.col("_weight") * level
        full, free = ranked.agg(F.sum(F.when(over, F.col("_most"))),
                                F.sum(F.when(~over, F.col("_weight")))).first()
        if free:
            level = max(level, (share * total - (full or 0)) / free)
    return ranked.select("source", "source_size", F.least("_most", F.col("_weight") * level).alias("target"))


def _counted(docs: DataFrame, share: float, weights: Sequence[float], most: float, seed: int,
             id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its size, its source's and its copies."""
    sized = docs.select(
        F.struct("*").alias("doc"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.floor(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30)) / ((1 << 30) // STEPS)).alias("draw"))
    by_draw = checkpoint(sized.groupBy("source", "draw").agg(F.sum("size").alias("size")))
    targets = source_targets(by_draw.groupBy("source").agg(F.sum("size").alias("source_size")),
                             share, weights, most)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = targets.withColumn("whole", F.floor(rate)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")).withColumnRenamed("source", "of")
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    near = F.min(F.struct(F.abs(F.col("so_far") - F.col("extra")).alias("off"), (F.col("draw") + 1).alias("cut")))
    cuts = (by_draw.withColumn("so_far", so_far)
            .join(sized_broadcast(targets), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", "source_size", "target", "whole", "extra").agg(near.alias("near")))
    cut = F.when(F.col("extra") <= F.col("near.off"), 0).otherwise(F.col("near.cut"))
    cuts = checkpoint(cuts.select("of", "source_size", "target", "whole", cut.alias("cut")))
    return sized.join(sized_broadcast(cuts), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target",
        (F.col("whole") + (F.col("draw") < F.col("cut")).cast("long")).alias("copies"))


def repetitions(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                most: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    A source's repetition rate is its target (see :func:`source_targets`) over its size
    in words. Each document is taken ``floor(rate)`` times, and once more when its hash,
    a number between 0 and 1 drawn from ``seed`` and the id, is below the rate's
    fraction. That threshold is then moved to the step at which the source's words come
    nearest to its target, which matters where a few long documents make up a source.

    Returns ``id_col``, ``size``, ``source_size``, ``target`` and ``copies``. Null and
    empty texts have size 0; a source without words has target 0. Runs agree. Rows with
    equal ids are taken equally often. Other columns are left out.
    """
    return _counted(docs.select(*dict.fromkeys((id_col, text_col, source_col))), share, weights, most, seed,
                    id_col, text_col, source_col).select(
        F.col(f"doc.{id_col}").alias(id_col), "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                most: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`repetitions` says."""
    counted = _counted(docs, share, weights, most, seed, id_col, text_col, source_col)
    return counted.filter("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
