"""How many intervals cover another one, counted without forming pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomgraph.session import stage


def _blocks(value: Column, bits: int, taken: int) -> Column:
    """Blocks ``(level, number)`` at the levels where ``value`` has the bit ``taken``.

    A block at level l spans 2**l numbers.  Every x below y lies in exactly one block that is even
    at a level where y has a one, next to the odd block that holds y.
    """
    levels = F.sequence(F.lit(0), F.lit(bits - 1))
    number = lambda level: F.call_function("shiftright", value, level)
    chosen = F.filter(levels, lambda level: number(level) % 2 == taken)
    return F.transform(chosen, lambda level: F.struct(level.alias("level"), (number(level) - taken).alias("number")))


def count_covering(intervals: DataFrame, points: DataFrame, bits: int = 23) -> DataFrame:
    """``points`` with ``n``: the number of ``intervals`` with ``low <= first`` and ``high >= last``.

    ``intervals`` has ``low, high`` and ``points`` has ``first, last``, all integers from 0 to below
    2**bits - 1.  The intervals with a low end up to ``first`` fall into at most ``bits`` blocks, and in
    each block those with a high end from ``last`` on are a running total.  Both sides are reduced to
    distinct values per block before, so a task holds at most 2**bits values, however many intervals
    there are and however long they are.
    """
    held = (intervals.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n"))
            .select(F.explode(_blocks(F.col("low"), bits, 0)).alias("block"), F.col("high").alias("at"), "n")
            .groupBy("block", "at").agg(F.sum("n").alias("n")))
    asked = stage(points.select("first", "last").distinct()
                  .select("first", "last", F.explode(_blocks(F.col("first") + 1, bits, 1)).alias("block")), "asked")
    # Of equal ends, the intervals come first.
    order = Window.partitionBy("block").orderBy(F.desc("at"), F.desc("n"))
    both = held.unionByName(asked.select("block", F.col("last").alias("at"), F.lit(0).cast("long").alias("n")).distinct())
    totals = both.withColumn("total", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))).filter("n = 0")
    counts = (asked.join(totals.select("block", F.col("at").alias("last"), "total"), ["block", "last"])
              .groupBy("first", "last").agg(F.sum("total").alias("n")))
    return points.join(counts, ["first", "last"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
