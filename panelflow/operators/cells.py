"""From delivered download rows to one current value per indicator cell.

A cell is (indicator, economy, year). Downloads repeat pages, revise values and arrive
late; the current value of a cell is that of its latest fetch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions import annual_year, nan_to_null
from panelflow.operators.common import ROWS_PER_TASK, expand_counts

CELL = ("indicator", "economy", "year")
RAW_COLUMNS = ("batch_id", "indicator", "economy", "period", "value", "obs_status", "fetched_at")
CURRENT_COLUMNS = ("indicator", "economy", "year", "value", "fetched_at", "batch_id")
#: An economy with more rows than this is reduced to its cells before its rows are brought together.
CROWDED_ROWS = 500_000


def annual_rows(obs: DataFrame) -> DataFrame:
    """Typed annual observations: one row per delivered row whose period is a year.

    Repeated rows are kept as delivered; NaN becomes null; codes pass unchanged.
    Columns: batch_id, indicator, economy, year, value, fetched_at.
    """
    year = annual_year("period")
    return obs.filter(year.isNotNull()).select(
        "batch_id",
        "indicator",
        "economy",
        year.alias("year"),
        nan_to_null("value").alias("value"),
        "fetched_at",
    )


def non_annual_rows(obs: DataFrame) -> DataFrame:
    """Delivered rows that are not annual (quarters and other labels), with reason 'period'.

    Together with ``annual_rows`` this accounts for every input row.
    """
    return obs.filter(annual_year("period").isNull()).withColumn("reason", F.lit("period"))


def winner(value: Column) -> Column:
    """Ordering of competing rows for one cell: latest fetch, then larger batch, then a
    non-null value over null, then the greater value."""
    return F.struct(
        F.col("fetched_at").alias("fetched_at"),
        F.col("batch_id").alias("batch_id"),
        value.isNotNull().alias("has_value"),
        value.alias("value"),
    )


@dataclass(frozen=True)
class Spread:
    """How to deal rows to tasks by economy: the number of parts, and the economies with too many rows for one task."""

    parts: int
    crowded: tuple[str, ...] = ()


def spread_of(annual: DataFrame) -> Spread:
    """Count the rows of each economy to see how to deal them out.

    The crowded economies are few: each has over ``CROWDED_ROWS`` rows, as a world aggregate that comes with every batch."""
    crowded = F.when(F.col("count") > CROWDED_ROWS, F.col("economy"))
    found = annual.groupBy("economy").count().agg(F.sum("count").alias("rows"), F.collect_set(crowded).alias("crowded")).first()
    parts = max(annual.sparkSession.sparkContext.defaultParallelism, math.ceil((found["rows"] or 0) / ROWS_PER_TASK))
    return Spread(parts, tuple(sorted(found["crowded"])))


def _latest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("economy", "indicator", "year").agg(F.max(winner(F.col("value"))).alias("w"))
    return best.select(*CELL, "w.value", "w.fetched_at", "w.batch_id")


def by_economy(annual: DataFrame, spread: Spread | None, *more: str) -> DataFrame:
    """The rows dealt to tasks by economy, with the columns of current cells and ``more``.

    Most cells are delivered once or twice, so reducing them before the shuffle would sort every row for nothing.
    Only the rows of crowded economies are reduced first: to the latest of each cell and value of ``more``."""
    rows = annual.select(*CURRENT_COLUMNS, *more)
    if spread is None:
        return rows.repartition("economy")
    if spread.crowded:
        many = F.coalesce(F.col("economy").isin(list(spread.crowded)), F.lit(False))
        best = rows.filter(many).groupBy(*CELL, *more).agg(F.max(winner(F.col("value"))).alias("w"))
        best = best.select(*CELL, "w.value", "w.fetched_at", "w.batch_id", *more)
        rows = rows.filter(~many).unionByName(best)
    return rows.repartition(spread.parts, "economy")


def current_cells(annual: DataFrame, spread: Spread | None = None) -> DataFrame:
    """Reduce annual rows to the current value of each cell, the latest fetch winning.

    The rows are shuffled once, by economy, and reduced where they arrive; the cells stay partitioned by economy and
    sorted by economy, indicator and year. The result does not depend on row order or on how often a row
    repeats. ``spread`` (see ``spread_of``) keeps large tables and crowded economies from filling a task."""
    return _latest(by_economy(annual, spread))


def known_since(annual: DataFrame, moments: Mapping[str, datetime | None], known_at: str) -> tuple[DataFrame, dict[str, int]]:
    """Replace the time in ``known_at`` by ``since``, the first of the moments at which a row counts.

    A row counts from its time on, at that very moment too; None is after all rows. Rows that count at no moment are
    left out. Also returns the place of each moment: a row counts at those whose place is ``since`` or later."""
    times = sorted({m for m in moments.values() if m is not None})
    places = {name: len(times) if m is None else times.index(m) for name, m in moments.items()}
    since = F.lit(len(times) if None in moments.values() else None).cast("int")
    for place in reversed(range(len(times))):
        since = F.when(F.col(known_at) <= F.lit(times[place]), F.lit(place)).otherwise(since)
    rows = annual.select(*CURRENT_COLUMNS, since.alias("since"))
    return rows.filter(F.col("since").isNotNull()), places


def cells_at(rows: DataFrame, places: Mapping[str, int], spread: Spread | None = None) -> DataFrame:
    """Each cell's current state at several moments (see ``known_since``), from one pass over the rows.

    Columns: indicator, economy, year and one struct per moment with value, fetched_at and batch_id, null where the
    cell had no row yet. Partitioned by economy."""
    row = winner(F.col("value"))
    return by_economy(rows, spread, "since").groupBy("economy", "indicator", "year").agg(*[
        F.max(F.when(F.col("since") <= place, row)).alias(name) for name, place in places.items()
    ])


def _row_counts(obs: DataFrame) -> DataFrame:
    """Count exact copies of delivered rows (null equals null and NaN equals NaN)."""
    return obs.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def duplicate_fetch_report(obs: DataFrame) -> DataFrame:
    """Per download batch with repeated rows: rows, distinct rows and repeated rows."""
    per_batch = _row_counts(obs).groupBy("batch_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_batch.filter(F.col("rows") > F.col("distinct_rows")).select(
        "batch_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )


def quarantine(obs: DataFrame) -> DataFrame:
    """Delivered rows no job can use, with the first reason that applies.

    'period' for a non-annual period, 'nan' for a NaN value, 'duplicate' for each extra
    copy of an exact repeated row (k identical rows list k - 1). Copies are counted with a
    partial aggregation and re-expanded in chunks, so a heavily repeated row does not land
    in one task.
    """
    counted = _row_counts(obs)
    year = annual_year("period")
    reason = (
        F.when(year.isNull(), F.lit("period"))
        .when(F.isnan("value"), F.lit("nan"))
        .otherwise(F.lit("duplicate"))
    )
    listed = F.when(F.col("reason") == "duplicate", F.col("n") - 1).otherwise(F.col("n"))
    flagged = counted.withColumn("reason", reason).withColumn("n", listed)
    out = expand_counts(flagged, "n")
    return out.select("batch_id", "indicator", "economy", "period", "value", "fetched_at", "reason")


def revision_summary(annual: DataFrame) -> DataFrame:
    """How much downloaded values were revised between fetches, per indicator and year.

    A cell is revised when its non-null rows hold two distinct values (min != max).
    Its change is |latest - earliest| / |earliest|, with earliest and latest the non-null
    values of the first and the last fetch (ties: larger batch, then greater value).
    """
    v = F.col("value")
    known = F.when(v.isNotNull(), F.lit(True))
    first_key = F.struct(
        (-F.unix_micros("fetched_at")).alias("t"), F.col("batch_id").alias("b"), v.alias("value")
    )
    last_key = F.struct(F.col("fetched_at").alias("t"), F.col("batch_id").alias("b"), v.alias("value"))
    per_cell = annual.groupBy(*CELL).agg(
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.max(F.when(known, first_key)).alias("first"),
        F.max(F.when(known, last_key)).alias("last"),
    )
    revised = F.col("lo") != F.col("hi")
    change = F.try_divide(F.abs(F.col("last.value") - F.col("first.value")), F.abs(F.col("first.value")))
    return per_cell.groupBy("indicator", "year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(revised, F.lit(1))).alias("revised"),
        F.max(F.when(revised, change)).alias("max_rel_change"),
    )


def approx_distinct_economies(annual: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct economies with a non-null value, per indicator and year.

    A HyperLogLog++ sketch per group is merged across partitions, so no economy list is
    ever shuffled. With rsd 0.01 the estimate stays well inside 5% of the exact count.
    """
    known = annual.filter(F.col("value").isNotNull())
    return known.groupBy("indicator", "year").agg(
        F.approx_count_distinct("economy", rsd).cast("long").alias("economies")
    )
