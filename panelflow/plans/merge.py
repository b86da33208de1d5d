"""A stored current-cell table that download batches are merged into.

The rule that picks the current value of a cell gives the same result in any order and however
often a row repeats. So a merge only adds: it reduces the incoming annual rows to current cells
and writes them as one more part under ``<root>/cells``, and reading reduces all parts by the same rule.
No stored cell is replaced in place. A published list names the valid parts, so a merge that stops halfway
changes nothing, and doing it again loses nothing.

Parts of similar size are folded into one once there are several, as in a log-structured merge tree: a cell is
rewritten only when its part grows to the next size, which is as often as the logarithm of the number of batches.

Each part is sorted by economy, so looking up the cells of some economies skips most of each file.

The ids of merged batches are added to ``<root>/merged`` after each merge, so a restart resumes with
the batches not yet merged.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.operators import cells as cell_ops
from panelflow.operators.common import of_economies
from panelflow.sources import results
from panelflow.sources.versions import Versions

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("economy", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
#: So many parts of one size are folded into one. Each size is up to this many times the one below.
FOLD = 8


def batch_ranges(obs: DataFrame, rounds: int) -> list[Column]:
    """Conditions that deal the rows to up to ``rounds`` consecutive ranges of batch ids.

    Every row meets exactly one; rows without a batch id go with the first range."""
    low, high = obs.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        return [F.lit(True)]
    size = (high - low) // max(1, rounds) + 1
    ranges = [F.col("batch_id").between(at, min(at + size - 1, high)) for at in range(low, high + 1, size)]
    return [ranges[0] | F.col("batch_id").isNull(), *ranges[1:]]


@dataclass(frozen=True)
class Merge:
    """One merge: the part that it added, and the valid parts before it."""

    part: str
    before: tuple[str, ...]


class CellStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.cells_path = f"{root}/cells"
        self.log_path = f"{root}/merged"
        self.versions = Versions(spark, self.cells_path)
        self.own_parts: set[str] = set()

    def merged_batches(self) -> DataFrame:
        """Ids of the batches merged so far: batch_id."""
        if not results.exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], "batch_id long")
        return self.spark.read.schema("batch_id long").parquet(self.log_path)

    def read(self) -> DataFrame:
        """The stored cells: indicator, economy, year, value, fetched_at, batch_id."""
        return self.cells(self.versions.latest().get("parts", {}))

    def cells(self, parts: Sequence[str], economies: DataFrame | None = None) -> DataFrame:
        """The current cells of the given parts, or only those of some ``economies``.

        A part holds each cell once, so a single one is only read."""
        rows = self._rows(parts)
        rows = rows if economies is None else of_economies(rows, economies)
        return rows if len(parts) == 1 else cell_ops.current_cells(rows)

    def merge(self, raw_rows: DataFrame) -> None:
        """Merge delivered rows, but for those of batches merged before."""
        fresh = raw_rows.join(self.merged_batches(), "batch_id", "left_anti")
        self.upsert(cell_ops.annual_rows(fresh))
        results.append_rows(fresh.select("batch_id").dropna().distinct(), self.log_path)

    def upsert(self, annual: DataFrame, epoch: int | None = None) -> Merge:
        """Merge annual rows into the store.

        ``epoch`` numbers the micro-batches of a stream. One that the store has seen is not merged again; the
        merge that it made is returned, as long as it was the latest."""
        state = self.versions.latest()
        if epoch is not None and state.get("epoch", -1) >= epoch:
            return Merge(state["last"], tuple(p for p in state["parts"] if p != state["last"]))
        parts = self._folded(state.get("parts", {}))
        part, rows = self._add(cell_ops.current_cells(annual, cell_ops.spread_of(annual)))
        self.versions.publish({
            "parts": {**parts, part: rows}, "last": part, "epoch": state.get("epoch", -1) if epoch is None else epoch,
        })
        for old in self.own_parts - {*parts, part}:
            results.remove(self.spark, f"{self.cells_path}/{old}")
        self.own_parts &= {*parts, part}
        return Merge(part, tuple(parts))

    def changes(self, merge: Merge) -> DataFrame:
        """What a merge did to each cell that it brought: indicator, economy, year, ``known`` (the cell was stored
        before), ``old_value`` and ``value`` (the current one after the merge, which may be the old one).

        Only the stored cells of the economies in the merge are read."""
        new = self.brought(merge)
        keys = list(cell_ops.CELL)
        old = self.cells(merge.before, new).select(*keys, cell_ops.winner(F.col("value")).alias("_old"))
        both = new.select(*keys, cell_ops.winner(F.col("value")).alias("_new")).join(old, keys, "left")
        wins = F.col("_old").isNull() | (F.col("_new") > F.col("_old"))
        return both.select(
            *keys,
            F.col("_old").isNotNull().alias("known"),
            F.col("_old.value").alias("old_value"),
            F.when(wins, F.col("_new.value")).otherwise(F.col("_old.value")).alias("value"),
        )

    def brought(self, merge: Merge) -> DataFrame:
        """The current cells of the merged rows alone."""
        return self._rows([merge.part])

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], CELLS_SCHEMA)
        return self.spark.read.schema(CELLS_SCHEMA).parquet(*[f"{self.cells_path}/{p}" for p in parts])

    def _add(self, current: DataFrame) -> tuple[str, int]:
        """Write cells as a new part; returns its name and number of cells."""
        part = uuid.uuid4().hex
        current.sortWithinPartitions("economy", "indicator", "year").write.parquet(f"{self.cells_path}/{part}")
        self.own_parts.add(part)
        return part, self._rows([part]).count()

    def _folded(self, parts: dict[str, int]) -> dict[str, int]:
        """The parts, each ``FOLD`` or more of one size replaced by one that holds their cells."""
        sizes: dict[int, list[str]] = {}
        for part, rows in parts.items():
            sizes.setdefault(int(math.log(max(rows, 1), FOLD)), []).append(part)
        for size in sorted(sizes):
            if len(sizes[size]) >= FOLD:
                part, rows = self._add(self.cells(sizes[size]))
                parts = {p: n for p, n in parts.items() if p not in sizes[size]} | {part: rows}
        return parts
