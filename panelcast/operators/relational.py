"""Relational building blocks: size-checked broadcasts, first row per key,
distributed row numbering and surrogate keys, and interval joins.

Nothing here sorts a whole table in one task: row numbers come from range
partitions plus per-partition offsets, and "first row per key" is a
partially-aggregated ``min`` of a struct.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.session import materialize

# Largest number of rows a lookup side may hold to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows), so a
    side that grows with the data falls back to a shuffle join instead of
    overflowing executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row (broadcast equi-join on a constant)."""
    k = "_one"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), [k]).drop(k)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` treating NULL as a value of its own."""
    if not keys:
        return attach_scalars(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  last: bool = False) -> DataFrame:
    """Keep, for each key, the row that comes first (``last=True``: last) in ``order``.

    ``order`` must break every tie for the result to be deterministic; NULLs in
    an order column sort first. Done as a grouped ``min`` (or ``max``) of a
    struct, which aggregates partially before the shuffle and never collects
    a group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    # a column that orders the rows is packed once, not again among the rest
    packed = {o if isinstance(o, str) else f"_o{i}": F.col(o) if isinstance(o, str) else o for i, o in enumerate(order)}
    packed |= {c: F.col(c) for c in rest if c not in packed}
    pick = F.max if last else F.min
    out = df.groupBy(*keys).agg(pick(F.struct(*[c.alias(name) for name, c in packed.items()])).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])


def row_numbers(df: DataFrame, order: Sequence[str], name: str,
                groups: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based row number in ``order`` within each group.

    Rows are range-partitioned on ``(groups, order)`` and sorted inside each
    partition; a row's number is its position in its partition plus the rows
    of its group in earlier partitions. The partitioned rows are stored
    so a recomputation after executor loss numbers them the same way.
    ``order`` should be unique within a group for a deterministic result.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [*groups, *order]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged.withColumn("_pid", F.shiftright("_mid", _POS_BITS))
                         .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))))
    blocks = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_pos").alias("_pos0"))
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    blocks = blocks.withColumn("_off", F.coalesce(
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = null_safe_join(ranged, sized_broadcast(blocks.select("_pid", *groups, "_off", "_pos0")),
                         ["_pid", *groups])
    return out.withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_pos0") + 1)
                          .cast("long")).drop("_mid", "_pid", "_pos", "_off", "_pos0")


def dense_keys(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Key table: each distinct ``keys`` value and its 1-based dense rank in key order."""
    return row_numbers(df.select(*keys).distinct(), list(keys), name)


def interval_days(intervals: DataFrame, start: str, end: str, day: str = "day") -> DataFrame:
    """One row per day of each interval, both ends included; reversed or
    incomplete intervals give no day."""
    ok = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    return (intervals.filter(ok)
            .withColumn(day, F.explode(F.sequence(F.col(start), F.col(end)))))


def assign_interval(df: DataFrame, date: str, intervals: DataFrame, label: str,
                    start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Left interval join: attach ``label`` of every interval holding ``date``.

    Intervals are exploded to days and joined on equality, so the range join
    becomes a hash join against a calendar-sized table. A row no interval
    covers keeps one row with a NULL label; overlapping intervals multiply it.
    """
    days = (interval_days(intervals.select(label, start, end), start, end, "_day")
            .select(F.col("_day").alias(date), label))
    return df.join(sized_broadcast(days), [date], "left")
