"""The inputs of one run, read once and shared by the job's steps."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import config
from panelflow.operators import cells as cells_ops
from panelflow.operators import extract, series
from panelflow.session import cut_lineage
from panelflow.sources import tables as src


class Tables:
    """Scans and derived inputs over one folder of tables.

    Scans are lazy. The only values brought to the Spark driver are small and bounded: the year
    axis of each indicator, the year columns of the export and the versions of the region
    sets; they decide which years and versions can run.
    """

    def __init__(
        self, spark: SparkSession, root: str, current: DataFrame | None = None, overrides: DataFrame | None = None
    ):
        """``current`` replaces the current cells computed from the downloads, for jobs that keep a stored
        current-cell table or look at an earlier state; ``overrides`` replaces the manual figures."""
        self.spark = spark
        self.root = root
        self.current = current
        self._axes: dict[str, list[int]] = {}
        self._spreads: dict[tuple | None, cells_ops.Spread] = {}
        if overrides is not None:
            self.overrides = overrides

    # -- raw scans -----------------------------------------------------------------
    @cached_property
    def obs(self) -> DataFrame:
        return src.read_indicator_obs(self.spark, self.root)

    @cached_property
    def _bop(self) -> tuple[DataFrame, dict[str, int]]:
        return src.read_bop_extract(self.spark, self.root)

    @property
    def bop_wide(self) -> DataFrame:
        return self._bop[0]

    @property
    def bop_year_columns(self) -> dict[str, int]:
        return self._bop[1]

    @property
    def bop_years(self) -> list[int]:
        return sorted(self._bop[1].values())

    @cached_property
    def donor_groups(self) -> DataFrame:
        return src.read_donor_groups(self.spark, self.root)

    @cached_property
    def region_maps(self) -> DataFrame:
        return src.read_region_maps(self.spark, self.root)

    @cached_property
    def region_sets(self) -> DataFrame:
        return src.read_region_sets(self.spark, self.root)

    @cached_property
    def overrides(self) -> DataFrame:
        return src.read_overrides(self.spark, self.root)

    @cached_property
    def run_requests(self) -> DataFrame:
        return src.read_run_requests(self.spark, self.root)

    def at(
        self, wanted: Mapping[str, tuple[datetime | None, int]], annual: DataFrame, known_at: str = "fetched_at"
    ) -> dict[str, Tables]:
        """The inputs of the accounts as they stood at several moments, each for the accounts of one year.

        ``annual`` rows of the run's indicators with a later time in ``known_at`` and manual figures entered later are
        left out. None stands for now. Hand-kept sheets and the export are the same in all. The downloads are shuffled
        once for all moments, and of each series only its figure of the year is kept."""
        rows, places = cells_ops.known_since(annual, {name: moment for name, (moment, _) in wanted.items()}, known_at)
        years = rows.groupBy("indicator", "year").agg(F.min("since").alias("since")).collect()
        out = {}
        for name, (moment, year) in wanted.items():
            entered = None if moment is None else self.overrides.filter(F.col("entered_at") <= F.lit(moment))
            axes = {i: sorted(r["year"] for r in years if r["indicator"] == i and r["since"] <= places[name]) for i in config.RUN_INDICATORS}
            out[name] = _TablesOfYear(self.spark, self.root, axes, entered)
            out[name].__dict__["_bop"] = self._bop
        runs = {name: int(year) for name, (_, year) in wanted.items() if int(year) in out[name].run_years}
        if runs:
            axes = self.spark.createDataFrame(
                [(i, *[out[name].axis_for(i) for name in runs]) for i in config.RUN_INDICATORS],
                ", ".join(["indicator string", *[f"{name} array<int>" for name in runs]]))
            cells = cells_ops.cells_at(rows, {name: places[name] for name in runs}, cells_ops.spread_of(rows))
            values = {name: (year, F.col(f"{name}.value"), F.col(name).isNotNull()) for name, year in runs.items()}
            figures = cut_lineage(series.fill_one_year(cells, ["economy", "indicator"], axes, values), "figures-at-moments")
            for name, year in runs.items():
                out[name].figures = figures.filter(F.col(name).isNotNull()).select(
                    "indicator", "economy", F.lit(year).alias("year"), F.col(f"{name}.value").alias("value"))
        return out

    # -- derived -------------------------------------------------------------------
    def annual(self, indicators=None) -> DataFrame:
        a = cells_ops.annual_rows(self.obs)
        if indicators is not None:
            a = a.filter(F.col("indicator").isin(list(indicators)))
        return a

    def cells(self, indicators=None) -> DataFrame:
        """Current cells (latest fetch wins), optionally for some indicators only; the
        indicator filter reaches the Parquet scan."""
        if self.current is not None:
            c = self.current.select(*cells_ops.CURRENT_COLUMNS)
            return c if indicators is None else c.filter(F.col("indicator").isin(list(indicators)))
        annual = self.annual(indicators)
        which = None if indicators is None else tuple(sorted(indicators))
        if which not in self._spreads:
            self._spreads[which] = cells_ops.spread_of(annual)
        return cells_ops.current_cells(annual, self._spreads[which])

    def axis_scan(self, indicators=None) -> DataFrame:
        """indicator -> sorted years of its current cells (null cells included), computed
        from the download rows (two columns are read, of the given indicators only)."""
        source = self.cells(indicators) if self.current is not None else self.annual(indicators)
        return series.axis_of(source.select("indicator", "year"))

    @cached_property
    def axis_years(self) -> dict[str, list[int]]:
        """Year axis of every indicator, on the Spark driver (indicators x years, bounded)."""
        return series.collect_axis(self.axis_scan())

    def axis(self, indicators=None) -> DataFrame:
        """The collected axes as a small local table, so plans do not scan for them again."""
        known = self.axis_years if indicators is None else self._axes_of(indicators)
        items = sorted((indicator, years) for indicator, years in known.items() if years)
        return self.spark.createDataFrame(items, "indicator string, axis array<int>")

    def panel(self, indicators=None, gap_kind: bool = False, years=None) -> DataFrame:
        """Gap-filled panel of current cells: indicator, economy, year, value.

        Partitioned by economy, so later per-economy joins and the pivot by economy and
        year need no further shuffle of the panel. ``years`` limits the rows produced
        (interpolation still uses the full axis).
        """
        if years is not None and len(set(years)) == 1 and not gap_kind:
            (year,) = {int(y) for y in years}
            wanted = {"filled": (year, F.col("value"), F.lit(True))}
            axes = self.axis(indicators).withColumnRenamed("axis", "filled")
            filled = series.fill_one_year(self.cells(indicators), ["economy", "indicator"], axes, wanted)
            return filled.filter(F.col("filled").isNotNull()).select(
                "indicator", "economy", F.lit(year).alias("year"), "filled.value")
        filled = series.interpolate(
            self.cells(indicators), ["economy", "indicator"], self.axis(indicators), gap_kind=gap_kind, only_years=years
        )
        return filled.select("indicator", "economy", *filled.columns[2:])

    def know_axes(self, axes: dict[str, list[int]]) -> None:
        """Use these year axes instead of looking for them, for jobs that hold only some economies' cells."""
        self._axes.update(axes)

    def _axes_of(self, indicators) -> dict[str, list[int]]:
        """Axes of some indicators; those not seen yet are scanned for together."""
        missing = [i for i in dict.fromkeys(indicators) if i not in self._axes]
        if missing:
            found = series.collect_axis(self.axis_scan(missing))
            self._axes.update({i: found.get(i, []) for i in missing})
        return {i: self._axes[i] for i in indicators}

    def axis_for(self, indicator: str) -> list[int]:
        return self._axes_of([indicator])[indicator]

    @cached_property
    def run_years(self) -> list[int]:
        """Years on the axis of every indicator the accounts use and a year column of the
        balance-of-payments export."""
        years = set(self.bop_years)
        for axis in self._axes_of(config.RUN_INDICATORS).values():
            years &= set(axis)
        return sorted(years)

    @cached_property
    def versions(self) -> list[str]:
        """Mapping versions that have region set rows."""
        return sorted(r[0] for r in self.region_sets.select("version").distinct().collect())

    def check_version(self, version: str) -> None:
        if version not in self.versions:
            raise ValueError(f"version {version!r} has no region set rows")

    def check_run_year(self, year: int) -> None:
        if int(year) not in self.run_years:
            raise ValueError(f"year {year} is not a run year")

    # -- balance-of-payments -------------------------------------------------------------
    @cached_property
    def _bop_parts(self) -> int:
        """Into how many parts the export's long rows go, from its row count, which its files' footers tell."""
        rows = self.bop_wide.count() * len(self.bop_years)
        return max(self.spark.sparkContext.defaultParallelism, math.ceil(rows / cells_ops.ROWS_PER_TASK))

    def bop_long(self) -> DataFrame:
        return extract.bop_wide_to_long(self.bop_wide, self.bop_year_columns, self._bop_parts)

    def bop_filled(self) -> DataFrame:
        return extract.bop_interpolate_all(self.bop_long(), self.bop_years)

    @cached_property
    def group_count(self) -> int:
        """Number of distinct peer-group labels; decides whether group ratios broadcast."""
        return self.donor_groups.select("grp").distinct().count()


class _TablesOfYear(Tables):
    """The inputs of one year's accounts, whose gap-filled figures are known."""

    figures: DataFrame

    def __init__(self, spark: SparkSession, root: str, axes: dict[str, list[int]], overrides: DataFrame | None):
        super().__init__(spark, root, overrides=overrides)
        self.know_axes(axes)

    def panel(self, indicators=None, gap_kind: bool = False, years=None) -> DataFrame:
        if gap_kind:
            raise ValueError("the kinds of gaps are not kept")
        kept = self.figures if indicators is None else self.figures.filter(F.col("indicator").isin(list(indicators)))
        return kept if years is None else kept.filter(F.col("year").isin(list(years)))
