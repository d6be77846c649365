"""Random draws of exact size that depend on keys and a seed, not on the order of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.relational import null_safe_join, sized_broadcast
from panelcast.session import checkpoint

#: Leading bits of a row's hash by which rows are counted first.
BITS = 12


def draw(rows: DataFrame, groups: Sequence[str], quota: str, keys: Sequence[str], seed: int, out: str = "drawn") -> DataFrame:
    """Add ``out``: true for exactly ``quota`` rows of each group, drawn at random.

    ``quota`` names a column that is equal within a group; ``keys`` identify a row in it.
    A row is drawn when its hash lies below its group's threshold. Counting rows by the
    first bits of the hash tells where that is, so only the rows that share those bits with
    the threshold are sorted, one in thousands. The thresholds then go to all rows, which
    stay where they are.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *groups, *keys)).withColumn(
        "_slot", F.shiftrightunsigned("_hash", 64 - BITS))
    slots = hashed.groupBy(*groups, quota, "_slot").agg(F.count("*").alias("_n"))
    below = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_slot"))
    edges = (slots.withColumn("_left", F.col(quota) - below + F.col("_n")).filter("_left > 0")
             .groupBy(*groups).agg(F.max(F.struct("_slot", "_left")).alias("_edge")))
    edges = checkpoint(edges.select(*groups, F.col("_edge._slot").alias("_last"), "_edge._left"))
    place = F.struct("_hash", *keys)
    on_edge = null_safe_left(hashed, sized_broadcast(edges), groups).filter("_slot = _last").withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*groups).orderBy("_hash", *keys)))
    ends = checkpoint(on_edge.filter("_rank <= _left").groupBy(*groups, "_last").agg(F.max(place).alias("_end")))
    drawn = (F.col("_slot") < F.col("_last")) | ((F.col("_slot") == F.col("_last")) & (place <= F.col("_end")))
    return null_safe_left(hashed, sized_broadcast(ends), groups).select(
        *rows.columns, F.coalesce(drawn, F.lit(False)).alias(out))


def null_safe_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join in which null keys are equal; ``right`` has each key once."""
    key = F.struct(*keys).alias("_key")
    others = [c for c in right.columns if c not in keys]
    return left.withColumn("_key", key).join(right.select(key, *others), "_key", "left").drop("_key")


def stratified_splits(rows: DataFrame, keys: Sequence[str], label: str, n_splits: int = 5, test_share: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """``split``, ``keys``, ``label``, ``role`` and ``copies`` for each row and split.

    Every class puts the same share of its rows, rounded, into the test role. ``copies`` says
    how often a row counts: test rows once, train rows so often that all classes weigh as
    much as the largest. Which rows get one copy more is drawn at random.
    """
    group = ["split", label]
    sizes = rows.groupBy(label).agg(F.count("*").alias("_n"))
    n_test = F.floor(test_share * F.col("_n") + 0.5)
    sizes = sizes.select(label, n_test.alias("_n_test"), (F.col("_n") - n_test).alias("_m"))
    sizes = checkpoint(sizes.withColumn("_most", F.max("_m").over(Window.partitionBy(F.lit(0)))))
    every = null_safe_join(rows.select(*keys, label), sized_broadcast(sizes), [label]).withColumn(
        "split", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    parted = draw(every, group, "_n_test", keys, seed, "_test")
    train = parted.filter("NOT _test").withColumn("_extra", F.col("_most") % F.col("_m"))
    train = draw(train, group, "_extra", keys, seed + 1, "_more").withColumn(
        "copies", F.floor(F.col("_most") / F.col("_m")) + F.col("_more").cast("long"))
    test = parted.filter("_test").withColumn("copies", F.lit(1).cast("long"))
    columns = ["split", *keys, label]
    return test.select(*columns, F.lit("test").alias("role"), "copies").union(
        train.select(*columns, F.lit("train").alias("role"), "copies"))
