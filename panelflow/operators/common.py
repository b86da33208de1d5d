"""Small building blocks shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.session import cut_lineage

# Rows produced from one counted row are generated in chunks of this size, so that a
# group holding a large share of the table is spread over many tasks.
_CHUNK = 4096
#: Rows that one task should sort at a time.
ROWS_PER_TASK = 2_000_000
#: Economies that are looked up by name; more of them are joined.
LISTED_ECONOMIES = 1000


def parts_for(stored: DataFrame) -> int:
    """Into how many parts to deal a stored table's rows, so that what a task sorts stays the same as the table grows."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, math.ceil(stored.count() / ROWS_PER_TASK))


def few_economies(rows: DataFrame) -> list[str] | None:
    """The economies of the rows, or None if they are more than ``LISTED_ECONOMIES``."""
    names = [r[0] for r in rows.select("economy").distinct().limit(LISTED_ECONOMIES + 1).collect()]
    return names if len(names) <= LISTED_ECONOMIES else None


def of_economies(rows: DataFrame, economies: DataFrame) -> DataFrame:
    """The rows of the economies that ``economies`` has.

    A few are named in the filter, which then reaches the scan: it skips most of a file sorted by economy, and only
    their rows are shuffled on the way."""
    names = few_economies(economies)
    if names is not None:
        return rows.filter(F.col("economy").isin(names))
    return rows.join(economies.select("economy").distinct(), "economy", "left_semi")


def expand_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    The copies are produced in two steps: first one row per chunk of at most 4096 copies,
    which is repartitioned, then the copies of each chunk. A single row with a huge count
    therefore never expands inside one task.
    """
    n = F.col(count_col)
    chunks = df.filter(n >= 1).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / _CHUNK).cast("long")))
    )
    chunks = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col])
    size = F.least(F.lit(_CHUNK).cast("long"), n - F.col("_chunk") * _CHUNK)
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_chunk", "_copy", count_col
    )


def in_order(rows: DataFrame, order: Sequence[str | Column], name: str = "ordered", parts: int | None = None) -> DataFrame:
    """Add ``position``, counted from 1 over all rows in the given order.

    The rows are sorted into a written table whose parts follow each other, and each part counts on from
    where the one before it ends. So no task sees more than its part, however large a group of the order is; large
    tables need more ``parts`` (see ``parts_for``). Equal rows are numbered in any order.
    """
    spark = rows.sparkSession
    parts = parts or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = cut_lineage(placed.withColumn("_at", F.monotonically_increasing_id()), name)
    part, before, starts = F.shiftright("_at", 33), 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((row["part"], before))
        before += row["count"]
    known = spark.createDataFrame(starts, "_part bigint, _before bigint")
    position = F.col("_at").bitwiseAND((1 << 33) - 1) + F.col("_before") + 1
    return placed.join(F.broadcast(known), part == F.col("_part")).withColumn("position", position).drop(
        "_at", "_part", "_before"
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, tie: str, parts: int | None = None) -> DataFrame:
    """The exact median of each group: keys and ``median``, the mean of the middle two for even numbers.

    The rows are put in order once, by key and value; equal values by ``tie``, so that no task gets all copies of
    a frequent one. The middle rows are then found by their position, which every row has for itself. ``parts`` is as in
    ``in_order``.
    """
    placed = in_order(rows.select(*keys, value, tie), [*keys, value, tie], "values-in-order", parts)
    first, n = F.col("_first"), F.col("_n")
    middle = F.array_distinct(F.array(first + F.floor((n - 1) / 2), first + F.floor(n / 2)))
    groups = placed.groupBy(*keys).agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"))
    wanted = groups.select(F.explode(middle).alias("position"))
    return placed.join(wanted, "position").groupBy(*keys).agg(F.avg(value).alias("median"))
