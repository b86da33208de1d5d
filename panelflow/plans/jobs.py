"""Jobs over a folder of input tables, one function per job.

Every function takes a SparkSession and the folder holding the tables
(``indicator_obs``, ``bop_extract``, ``donor_groups``, ``region_maps``, ``region_sets``,
``overrides``, ``run_requests``), plus keyword parameters with the defaults shown, and
returns a DataFrame. Jobs that write tables put them under the folder ``out`` (by default
a new folder inside the session's shared checkpoint folder).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow import config
from panelflow.operators import balance as bal_ops
from panelflow.operators import cells as cell_ops
from panelflow.operators import checks as check_ops
from panelflow.operators import extract as bop_ops
from panelflow.operators import impute as imp_ops
from panelflow.operators import overrides as ovr_ops
from panelflow.operators import rollup as roll_ops
from panelflow.operators import sensitivity
from panelflow.operators import series as ser_ops
from panelflow.operators.common import parts_for
from panelflow.plans.accounts import FLOW_COLUMNS, PAIRS, SHEET_COLUMNS, Accounts, flows_by_side, flows_long, materialize
from panelflow.plans.tables import Tables
from panelflow.session import broadcast_if_small, cut_lineage, scratch_path
from panelflow.sources import delimited

DEFAULT_YEAR = 2019
DEFAULT_VERSION = "v12"
DEFAULT_INDICATOR = config.GDP
DEFAULT_FROM_YEAR = 2015
DEFAULT_YEARS = config.SUGGESTED_YEARS
DEFAULT_CUTOFF = datetime(2026, 7, 15, tzinfo=timezone.utc)
CELL = ["indicator", "economy", "year"]
#: A group of economies is dealt to more tasks when it may have more members than this.
ECONOMIES_PER_BUCKET = 20_000
#: Series whose gap filling one task tests.
SERIES_PER_TASK = 100_000


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


# ---------------------------------------------------------------------------------------
# Download rows and current cells
# ---------------------------------------------------------------------------------------
def scan_indicators(spark: SparkSession, sf_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """Every delivered annual row, typed: batch_id, indicator, economy, year, value,
    fetched_at. Non-annual rows go to the quarantine side output, written to
    ``quarantine_out`` (by default a new folder under the shared checkpoint folder) with
    their original columns and reason 'period'."""
    t = Tables(spark, sf_dir)
    target = _out(spark, quarantine_out, "quarantine")
    cell_ops.non_annual_rows(t.obs).write.mode("overwrite").parquet(target)
    return cell_ops.annual_rows(t.obs)


def obs_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current value of every indicator cell, latest fetch winning."""
    return Tables(spark, sf_dir).cells()


def obs_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered rows no job can use, with reason 'period', 'nan' or 'duplicate'."""
    return cell_ops.quarantine(Tables(spark, sf_dir).obs)


def duplicate_fetch_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches with exactly repeated rows: rows, distinct rows, repeated rows."""
    return cell_ops.duplicate_fetch_report(Tables(spark, sf_dir).obs)


def revision_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per indicator and year: cells, revised cells and the largest relative revision."""
    return cell_ops.revision_summary(Tables(spark, sf_dir).annual())


def approx_distinct_economies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct economies with a value, per indicator and year, over all fetches."""
    return cell_ops.approx_distinct_economies(Tables(spark, sf_dir).annual())


def obs_merge(spark: SparkSession, sf_dir: str, rounds: int = 4, out: str | None = None) -> DataFrame:
    """Merge all download batches, a few at a time, into a stored current-cell table.

    See ``panelflow.plans.merge`` for the stored table; the result equals ``obs_current``.
    """
    from panelflow.plans import merge

    t = Tables(spark, sf_dir)
    root = _out(spark, out, "cells")
    store = merge.CellStore(spark, root)
    for some in merge.batch_ranges(t.obs, rounds):
        store.merge(t.obs.filter(some))
    return store.read()


# ---------------------------------------------------------------------------------------
# Gap-filled panel
# ---------------------------------------------------------------------------------------
def interpolate_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every indicator series of every economy, gap-filled along the indicator's axis."""
    return Tables(spark, sf_dir).panel()


def indicator_years(
    spark: SparkSession, sf_dir: str, indicator: str = DEFAULT_INDICATOR, years=DEFAULT_YEARS
) -> DataFrame:
    """One indicator at listed years, gap-filled on its full history; economies null in
    every listed year are dropped. A year off the indicator's axis raises ValueError."""
    t = Tables(spark, sf_dir)
    wanted = ser_ops.check_years_on_axis(years, t.axis_for(indicator), indicator)
    panel = t.panel([indicator], years=wanted)
    return ser_ops.drop_empty_series(panel, ["indicator", "economy"]).select(*CELL, "value")


def indicator_since(
    spark: SparkSession, sf_dir: str, indicator: str = DEFAULT_INDICATOR, from_year: int = DEFAULT_FROM_YEAR
) -> DataFrame:
    """One indicator for every axis year from ``from_year`` on; empty economies dropped."""
    t = Tables(spark, sf_dir)
    panel = t.panel([indicator], years=[y for y in t.axis_for(indicator) if y >= int(from_year)])
    return ser_ops.drop_empty_series(panel, ["indicator", "economy"]).select(*CELL, "value")


def drop_empty_series(spark: SparkSession, sf_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    """Every indicator at listed years, without series that are null in all of them."""
    t = Tables(spark, sf_dir)
    panel = t.panel(years=years)
    return ser_ops.drop_empty_series(panel, ["indicator", "economy"]).select(*CELL, "value")


def indicator_wide(spark: SparkSession, sf_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """One gap-filled indicator with a column per suggested run year (y2004 ... y2023)."""
    long = indicator_years(spark, sf_dir, indicator, config.SUGGESTED_YEARS)
    return ser_ops.long_to_wide(long, ["economy"], list(config.SUGGESTED_YEARS))


def coverage_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per indicator and axis year: series, reported cells and filled cells."""
    panel = Tables(spark, sf_dir).panel(gap_kind=True)
    return panel.groupBy("indicator", "year").agg(
        F.count(F.lit(1)).alias("series"),
        F.count(F.when(F.col("gap") == "known", F.lit(1))).alias("reported"),
        F.count("value").alias("filled"),
    )


def gap_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per indicator: cells, known, leading, interior and trailing gaps, empty series."""
    panel = Tables(spark, sf_dir).panel(gap_kind=True)
    gap = F.col("gap")
    return panel.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.count(F.when(gap == k, F.lit(1))).alias(k) for k in ("known", "leading", "interior", "trailing")],
        F.count_distinct(F.when(F.col("empty_series"), F.col("economy"))).alias("empty_series"),
    )


def fill_backtest(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """How wrong gap filling is by length of gap: known values are hidden and estimated as gaps are filled.

    One row per indicator, ``kind`` ('interpolated' between two values, or 'carried' forward from an earlier one)
    and ``steps`` (the distance on the year axis between the two values, or over which one was carried):
    ``tested`` values and the ``median_error``, relative to the hidden value. The median comes from a mergeable
    sketch, whose rank is off by at most 1 in ``accuracy``. Economies without a peer group, the aggregates, are left out.

    Each task gets series of one indicator, so it keeps few sketches and need not sort its tests by group."""
    t = Tables(spark, sf_dir)
    known = t.cells().filter(F.col("value").isNotNull()).join(imp_ops.peer_groups(t.donor_groups), "economy", "left_semi")
    points = cut_lineage(ser_ops.series_points(known, t.axis()), "known-series")
    indicators = sorted(t.axis_years)
    shares = 1 + (spark.sparkContext.defaultParallelism + points.count() // SERIES_PER_TASK) // max(1, len(indicators))
    place = F.array_position(F.array(*[F.lit(i) for i in indicators]).cast("array<string>"), F.col("indicator")) - 1
    task = place * shares + F.pmod(F.xxhash64("economy"), F.lit(shares))
    errors = ser_ops.hidden_value_errors(points.repartitionById(max(1, len(indicators)) * shares, task.cast("int")))
    return errors.groupBy("indicator", "kind", "steps").agg(
        F.count(F.lit(1)).alias("tested"), F.percentile_approx("error", 0.5, accuracy).alias("median_error")
    )


def _effective_overrides(t: Tables) -> DataFrame:
    return broadcast_if_small(ovr_ops.effective_overrides(t.overrides), 100_000)


def apply_overrides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gap-filled panel with manual figures replacing or adding cells."""
    t = Tables(spark, sf_dir)
    return ovr_ops.apply_overrides(t.panel(), ovr_ops.effective_overrides(t.overrides)).select(*CELL, "value", "source")


def override_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each manual figure changed: the value it replaced or that it added a cell."""
    t = Tables(spark, sf_dir)
    return ovr_ops.override_audit(t.overrides, _effective_overrides(t), t.panel())


def fill_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Origin of every value: override, reported, interpolated, carried or missing."""
    t = Tables(spark, sf_dir)
    cells = ovr_ops.apply_overrides(t.panel(gap_kind=True), ovr_ops.effective_overrides(t.overrides))
    gap = F.col("gap")
    origin = (
        F.when(F.col("source") == "override", F.lit("override"))
        .when(gap == "known", F.lit("reported"))
        .when(gap == "interior", F.lit("interpolated"))
        .when(gap == "trailing", F.lit("carried"))
        .otherwise(F.lit("missing"))
    )
    return cells.select(*CELL, "value", origin.alias("origin"))


# ---------------------------------------------------------------------------------------
# Balance-of-payments export
# ---------------------------------------------------------------------------------------
def bop_wide_to_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The wide export as one typed row per series and year column, in millions."""
    return Tables(spark, sf_dir).bop_long()


def bop_export_to_long(spark: SparkSession, path: str) -> DataFrame:
    """The balance-of-payments export as downloaded, delimited text files under ``path``, as one typed row per
    series and year column, in millions. See ``panelflow.sources.delimited`` for the files."""
    wide, years = delimited.read_bop_export(spark, path)
    return bop_ops.bop_wide_to_long(wide, years)


def bop_interpolate_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every series of the export gap-filled along its year columns, in units."""
    return Tables(spark, sf_dir).bop_filled()


def bop_side_extract(
    spark: SparkSession,
    sf_dir: str,
    item: str = config.COMPENSATION_ITEM,
    side: str = config.SIDE_PAID,
    years=(DEFAULT_YEAR,),
    currency: str = config.BOP_CURRENCY,
    freq: str = config.BOP_FREQ,
) -> DataFrame:
    """One item and side at listed years, gap-filled first, in units: economy, year, value."""
    t = Tables(spark, sf_dir)
    bop_ops.check_one_series(t.bop_wide, item, [side], currency, freq)
    return bop_ops.bop_side_extract(t.bop_filled(), t.bop_years, item, side, years, currency, freq)


def bop_duplicate_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Economies with several distinct series for one item and side."""
    return bop_ops.bop_duplicate_series(Tables(spark, sf_dir).bop_wide)


# ---------------------------------------------------------------------------------------
# Imputation
# ---------------------------------------------------------------------------------------
def _weights_and_gdp(t: Tables) -> DataFrame:
    """economy, year, weight (population), value (GDP) from the gap-filled panel, for the
    years on the GDP axis."""
    panel = t.panel([config.POPULATION, config.GDP]).filter(F.col("year").isin(t.axis_for(config.GDP)))
    return panel.groupBy("economy", "year").agg(
        F.max(F.when(F.col("indicator") == config.POPULATION, F.col("value"))).alias("weight"),
        F.max(F.when(F.col("indicator") == config.GDP, F.col("value"))).alias("value"),
    )


def _aligned(t: Tables) -> DataFrame:
    return imp_ops.align(_weights_and_gdp(t), imp_ops.peer_groups(t.donor_groups))


def align_to_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The imputation population of GDP by population, per year on the GDP axis."""
    return _aligned(Tables(spark, sf_dir)).select("year", "economy", "grp", "weight", "value")


def _value_ratios(t: Tables) -> DataFrame:
    r = imp_ops.group_ratios(_aligned(t), {"value": ["value"]})
    return r.select(
        "year",
        "grp",
        "members",
        F.col("donors_value").alias("donors"),
        "sum_value",
        F.col("sum_weight_value").alias("sum_weight"),
        F.col("ratio_value").alias("ratio"),
    )


def group_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each peer group's ratio of GDP to population over its donors, per year."""
    return _value_ratios(Tables(spark, sf_dir))


def ratio_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """GDP of every population economy and year, gaps filled by population x group ratio."""
    t = Tables(spark, sf_dir)
    aligned = _aligned(t)
    ratios = imp_ops.group_ratios(aligned, {"value": ["value"]})
    filled = imp_ops.apply_ratios(aligned, ratios, ["value"])
    return filled.select("year", "economy", "value", F.col("imputed_value").alias("imputed"))


def _gdp_rows(acc: Accounts) -> DataFrame:
    return acc.gdp_filled.select("economy", "year", "pop", "gdp", F.col("imputed_gdp").alias("imputed"))


def gdp_fill(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Filled GDP of one year: interpolated, overridden, then imputed by population."""
    t = Tables(spark, sf_dir)
    ser_ops.check_years_on_axis([year], set(t.axis_for(config.GDP)) & set(t.axis_for(config.POPULATION)), "GDP and population")
    return _gdp_rows(materialize(Accounts(t, [year], with_flows=False)))


def gdp_fill_all_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filled GDP and population for every year on the axes of both."""
    t = Tables(spark, sf_dir)
    years = sorted(set(t.axis_for(config.GDP)) & set(t.axis_for(config.POPULATION)))
    return _gdp_rows(materialize(Accounts(t, years, with_flows=False)))


def manual_figures_due(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What to enter by hand: for every run year, the grouped economies that have no GDP even after imputation.

    ``missing`` says whether the population is unknown or, if it is known, the GDP; ``before_*`` and ``after_*`` give
    the nearest known figure of it on either side, manual ones included. Columns: year, economy, missing,
    before_year, before_value, after_year, after_value.

    The figures are dealt to as many tasks as their number needs, since each task sorts its series twice."""
    t = Tables(spark, sf_dir)
    weights = {"population": config.POPULATION, "gdp": config.GDP}
    cells = ovr_ops.apply_overrides(t.panel(list(weights.values())), ovr_ops.effective_overrides(t.overrides))
    known = cells.filter(F.col("value").isNotNull() & F.col("indicator").isin(list(weights.values())))
    known = cut_lineage(known.select(*CELL, "value"), "known-weights")
    parts = parts_for(known)
    filled = materialize(Accounts(t, t.run_years, with_flows=False)).gdp_filled.filter(F.col("gdp").isNotNull())
    years = F.array(*[F.lit(y) for y in t.run_years]).cast("array<int>")
    due = imp_ops.peer_groups(t.donor_groups).select("economy", F.explode(years).alias("year"))
    due = due.repartition(parts, "economy", "year").join(filled.select("economy", "year"), ["economy", "year"], "left_anti")
    people = known.filter(F.col("indicator") == config.POPULATION).select("economy", "year", F.lit("gdp").alias("missing"))
    due = due.join(people, ["economy", "year"], "left").fillna("population", ["missing"])
    names = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    rows = known.select(*CELL, F.struct("year", "value").alias("_known")).unionByName(
        due.select(names[F.col("missing")].alias("indicator"), "economy", "year", "missing"), allowMissingColumns=True).repartition(parts, "indicator", "economy")
    series = Window.partitionBy("indicator", "economy")
    before, after = (
        F.last("_known", ignorenulls=True).over(series.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for order in (F.asc("year"), F.desc("year"))
    )
    found = rows.select("year", "economy", "missing", before.alias("_b"), after.alias("_a")).filter(F.col("missing").isNotNull())
    return found.select(
        "year", "economy", "missing", F.col("_b.year").alias("before_year"), F.col("_b.value").alias("before_value"),
        F.col("_a.year").alias("after_year"), F.col("_a.value").alias("after_value"))


def source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the downloads and the balance-of-payments export report for the same cross-border income, in dollars.

    Only reported figures, for the export's years. The export splits primary income and remittances in two items;
    a sum needs both, and an item with several series for one economy and side counts as unknown. ``difference`` is
    downloaded minus extract, ``rel_difference`` its size by the larger figure; null where only one source reports."""
    t = Tables(spark, sf_dir)
    sides = {config.SIDE_PAID: "paid", config.SIDE_REC: "rec"}
    codes = [(code, flow, side) for flow in config.EXPORT_ITEMS for side, code in zip(("paid", "rec"), config.INDICATOR_FLOWS[flow])]
    names = F.broadcast(spark.createDataFrame(codes, "indicator string, flow string, side string"))
    keys = ["flow", "side", "economy", "year"]
    cells = t.cells([c[0] for c in codes]).filter(F.col("value").isNotNull() & F.col("year").isin(t.bop_years))
    downloaded = cells.join(names, "indicator").select(*keys, F.col("value").alias("downloaded"))
    long = t.bop_long().filter(
        (F.col("currency") == config.BOP_CURRENCY) & (F.col("freq") == config.BOP_FREQ) & F.col("side").isin(list(sides)))

    def item(name):
        own = F.col("indicator") == name
        one = F.min(F.when(own, F.col("series_code"))) == F.max(F.when(own, F.col("series_code")))
        return F.when(one, F.max(F.when(own, F.col("value"))))

    sums = long.groupBy("economy", "side", "year").agg(*[
        ((item(a) + item(b)) * config.MILLION).alias(flow) for flow, (a, b) in config.EXPORT_ITEMS.items()])
    side = F.create_map(*[F.lit(x) for pair in sides.items() for x in pair])[F.col("side")]
    extract = roll_ops.stack(sums.withColumn("side", side), ["side", "economy", "year"], [(f, f) for f in config.EXPORT_ITEMS], "flow", "extract")
    both = downloaded.join(extract.filter(F.col("extract").isNotNull()), keys, "full")
    difference = F.col("downloaded") - F.col("extract")
    larger = F.greatest(F.abs("downloaded"), F.abs("extract"))
    return both.select(*keys, "downloaded", "extract", difference.alias("difference"),
                       F.when(difference == 0, F.lit(0.0)).otherwise(F.try_divide(F.abs(difference), larger)).alias("rel_difference"))


def _run_accounts(spark: SparkSession, sf_dir: str, year: int) -> Accounts:
    t = Tables(spark, sf_dir)
    t.check_run_year(year)
    return materialize(Accounts(t, [year]))


def ratio_impute_paired(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Paid and received side of every flow, jointly imputed: flow, economy, weight, paid, rec."""
    acc = _run_accounts(spark, sf_dir, year)
    return flows_long(acc.imputed.withColumnRenamed("gdp", "weight"), ["economy", "weight"]).select(
        "flow", "economy", "weight", "paid", "rec"
    )


def donor_coverage(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per flow and group: members, donors (both sides), paid only, received only, neither."""
    acc = _run_accounts(spark, sf_dir, year)
    long = flows_long(acc.flow_population, ["economy", "grp"])
    p, r = F.col("paid").isNotNull(), F.col("rec").isNotNull()
    out = long.groupBy("flow", "grp").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(p & r, F.lit(1))).alias("donors"),
        F.count(F.when(p & ~r, F.lit(1))).alias("paid_only"),
        F.count(F.when(~p & r, F.lit(1))).alias("rec_only"),
        F.count(F.when(~p & ~r, F.lit(1))).alias("neither"),
    )
    return out.withColumn("no_ratio", F.col("donors") == 0)


def dropped_economies(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Economies with flow data that drop out for lack of group, population or GDP."""
    acc = _run_accounts(spark, sf_dir, year)
    gdp = acc.gdp_filled.select("economy", "year", F.col("gdp").alias("_gdp_filled"), F.lit(True).alias("_in_pop"))
    base = acc.economy_year.join(acc.groups, "economy", "left").join(gdp, ["economy", "year"], "left")
    reason = (
        F.when(F.col("grp").isNull(), F.lit("no_group"))
        .when(F.col("pop").isNull(), F.lit("no_population"))
        .when(F.col("_gdp_filled").isNull(), F.lit("no_gdp"))
    )
    long = flows_long(base.withColumn("reason", reason), ["economy", "reason"])
    has_data = F.col("paid").isNotNull() | F.col("rec").isNotNull()
    return long.filter(has_data & F.col("reason").isNotNull()).select("flow", "economy", "reason", "paid", "rec")


def impute_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the imputed flows can be trusted: every donor is hidden in turn and estimated from its peers.

    For each run year, flow, side and group with an estimate: ``tested`` donors, ``abs_error`` (sum of the absolute
    errors, in dollars), ``error_share`` (that sum by the sum of the absolute known values; null when it is 0)
    and ``median_error`` (exact median of the relative errors, known values of 0 left out)."""
    t = Tables(spark, sf_dir)
    acc = Accounts(t, t.run_years)
    acc.__dict__["economy_year"] = cut_lineage(acc.economy_year, "economy-years")
    long = flows_long(acc.flow_population.withColumnRenamed("gdp", "weight"), ["year", "grp", "economy", "weight"])
    donors = cut_lineage(long.filter(F.col("paid").isNotNull() & F.col("rec").isNotNull()), "donors")
    buckets = 1 + t.donor_groups.count() // ECONOMIES_PER_BUCKET
    found = imp_ops.backtest(donors, ["paid", "rec"], ["year", "flow"], buckets=buckets)
    return found.select("year", "flow", "side", "grp", "tested", "abs_error", "error_share", "median_error")


def approx_ratio_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of donors' GDP per person, per year
    and group (a mergeable quantile sketch per group, never a sorted list).

    Donors without a positive population have no ratio; a group of such donors alone has 0 donors and nulls."""
    donors = _aligned(Tables(spark, sf_dir)).filter(F.col("value").isNotNull())
    ratio = F.when(F.col("weight") > 0, F.col("value") / F.col("weight"))
    q = F.percentile_approx(ratio, [0.1, 0.5, 0.9], accuracy)
    out = donors.groupBy("year", "grp").agg(F.count(ratio).alias("donors"), q.alias("_q"))
    return out.select("year", "grp", "donors", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q10", "q50", "q90"))])


# ---------------------------------------------------------------------------------------
# Balancing and clipping
# ---------------------------------------------------------------------------------------
def _imbalance(acc: Accounts) -> DataFrame:
    structs = [
        F.struct(
            F.lit(f).alias("flow"),
            F.col(f"total_paid_{f}").alias("total_paid"),
            F.col(f"total_rec_{f}").alias("total_rec"),
            F.col(f"scale_{f}").alias("scale"),
        )
        for f in config.FLOWS
    ]
    return acc.totals.select("year", F.inline(F.array(*structs))).select("flow", "year", "total_paid", "total_rec", "scale")


def flow_imbalance(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """World paid and received totals of every flow after imputation, and their scale."""
    return _imbalance(_run_accounts(spark, sf_dir, year))


def imbalance_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The imbalance of every flow for every run year."""
    t = Tables(spark, sf_dir)
    return _imbalance(materialize(Accounts(t, t.run_years)))


def balance_flows(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Both sides of every flow rescaled to the midpoint of the world totals."""
    acc = _run_accounts(spark, sf_dir, year)
    return flows_long(acc.balanced, ["economy"]).select("flow", "economy", "paid", "rec")


def impute_and_balance(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Imputed, balanced and clipped flows per economy: what is rolled up."""
    acc = _run_accounts(spark, sf_dir, year)
    return flows_long(acc.final, ["economy"]).select("flow", "economy", "paid", "rec")


def clip_report(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per flow: how many values clipping set to 0, the amounts removed, the final totals."""
    acc = _run_accounts(spark, sf_dir, year)
    long = flows_long(acc.balanced, ["economy", "year"])
    aggs = []
    for side in ("paid", "rec"):
        v = F.col(side)
        aggs += [
            F.count(F.when(v < 0, F.lit(1))).alias(f"clipped_{side}"),
            F.coalesce(F.sum(F.when(v < 0, -v)), F.lit(0.0)).alias(f"removed_{side}"),
            F.coalesce(F.sum(F.when(v < 0, F.lit(0.0)).otherwise(v)), F.lit(0.0)).alias(f"final_{side}"),
        ]
    flows = spark.createDataFrame([(f, int(year)) for f in config.FLOWS], "flow string, year int")
    out = F.broadcast(flows).join(long.groupBy("flow", "year").agg(*aggs), ["flow", "year"], "left").fillna(0)
    return out.select(
        "flow", "year", "clipped_paid", "clipped_rec", "removed_paid", "removed_rec", "final_paid", "final_rec"
    )


def balance_until_equal(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, tolerance: float = 1e-12, max_rounds: int = 50
) -> DataFrame:
    """Repeat balancing and clipping until no value moves by more than ``tolerance``
    (relative), at most ``max_rounds`` rounds. Each round's flows are checkpointed to the
    shared folder, so the plan never grows with the number of rounds."""
    acc = _run_accounts(spark, sf_dir, year)
    cur = cut_lineage(acc.imputed.select("economy", "year", *FLOW_COLUMNS))
    for _ in range(max_rounds):
        totals = bal_ops.flow_totals(cur, PAIRS)
        nxt = cut_lineage(bal_ops.clip(bal_ops.balance(cur, totals, PAIRS), FLOW_COLUMNS))
        moved = None
        for c in FLOW_COLUMNS:
            old, new = F.col(f"o.{c}"), F.col(f"n.{c}")
            rel = F.when(old.eqNullSafe(new), F.lit(0.0)).otherwise(
                F.coalesce(F.try_divide(F.abs(new - old), F.abs(old)), F.lit(float("inf")))
            )
            moved = rel if moved is None else F.greatest(moved, rel)
        worst = cur.alias("o").join(nxt.alias("n"), ["economy", "year"]).agg(F.max(moved)).first()[0]
        cur = nxt
        if worst is None or worst <= tolerance:
            break
    return flows_long(cur, ["economy"]).select("flow", "economy", "paid", "rec")


def top_contributors(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """Per flow and side, the k economies with the largest final values and their share
    of the world total. The rank filter becomes a per-partition group limit before the
    shuffle, so only k rows per partition and group move."""
    acc = _run_accounts(spark, sf_dir, year)
    long = flows_by_side(acc.final, ["economy"]).filter(F.col("value").isNotNull())
    totals = long.groupBy("flow", "side").agg(F.sum("value").alias("_total"))
    w = Window.partitionBy("flow", "side").orderBy(F.desc("value"), F.asc("economy"))
    top = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(F.broadcast(totals), ["flow", "side"]).select(
        "flow", "side", "rank", "economy", "value", F.try_divide(F.col("value"), F.col("_total")).alias("share")
    )


def flow_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final economy flows of every run year, with imputed and clipped flags."""
    t = Tables(spark, sf_dir)
    acc = materialize(Accounts(t, t.run_years))
    long = flows_by_side(acc.final, ["year", "economy"], extra=("imputed", "clipped"))
    return long.select("year", "flow", "economy", "side", "value", "imputed", "clipped")


# ---------------------------------------------------------------------------------------
# Regional roll-ups
# ---------------------------------------------------------------------------------------
def region_rollup(
    spark: SparkSession,
    sf_dir: str,
    indicator: str = DEFAULT_INDICATOR,
    year: int = DEFAULT_YEAR,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """One gap-filled indicator at one year summed into a version's regions, in millions."""
    t = Tables(spark, sf_dir)
    t.check_version(version)
    ser_ops.check_years_on_axis([year], t.axis_for(indicator), indicator)
    values = t.panel([indicator], years=[year])
    r = roll_ops.rollup(values, t.region_maps, t.region_sets, ["value"], [version], ["year"], [(int(year),)])
    return r.select("version", "ord", "region", "value")


def region_indicator_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every indicator, axis year and version rolled up into regions (millions)."""
    t = Tables(spark, sf_dir)
    keys = ["indicator", "year"]
    slices = t.axis().select("indicator", F.explode("axis").alias("year"))
    slices = slices.withColumn("version", F.explode(F.array(*[F.lit(v) for v in t.versions])))
    listed = slices.join(broadcast_if_small(roll_ops.set_rows(t.region_sets), 100_000), "version")
    sums = roll_ops.region_sums(t.panel(), roll_ops.mapping_rows(t.region_maps, t.versions), ["value"], keys)
    r = roll_ops.conform(sums, listed, ["value"], keys)
    return r.select("indicator", "year", "version", "ord", "region", "value")


def _pair_accounts(spark: SparkSession, sf_dir: str, year: int, version: str) -> Accounts:
    t = Tables(spark, sf_dir)
    t.check_version(version)
    t.check_run_year(year)
    return materialize(Accounts(t, [year]))


def derive_difference(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Investment income per region: primary income minus compensation, both sides."""
    acc = _pair_accounts(spark, sf_dir, year, version)
    r = acc.rolled([version])
    return r.select(
        "version",
        "ord",
        "region",
        "pi_paid",
        "comp_paid",
        "pi_rec",
        "comp_rec",
        (F.col("pi_paid") - F.col("comp_paid")).alias("inv_paid"),
        (F.col("pi_rec") - F.col("comp_rec")).alias("inv_rec"),
    )


def negative_investment(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Regions and sides whose derived investment income is negative."""
    d = derive_difference(spark, sf_dir, year, version)
    sides = F.array(
        *[
            F.struct(
                F.lit(s).alias("side"),
                F.col(f"pi_{s}").alias("pi"),
                F.col(f"comp_{s}").alias("comp"),
                F.col(f"inv_{s}").alias("inv"),
            )
            for s in ("paid", "rec")
        ]
    )
    return d.select("version", "region", F.inline(sides)).filter(F.col("inv") < 0)


def accounts_wide(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION
) -> DataFrame:
    """A run laid out like the workbook: one row per region, the six sheets as columns."""
    return _pair_accounts(spark, sf_dir, year, version).sheets_wide([version])


def rollup_conservation(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Per flow and side: economy total, the parts lost to unmapped economies and
    unlisted regions, the regional total and the gap between them (millions)."""
    acc = _pair_accounts(spark, sf_dir, year, version)
    t = acc.tables
    long = flows_by_side(acc.final, ["economy"]).filter(F.col("value").isNotNull())
    maps = roll_ops.mapping_rows(t.region_maps, [version])
    listed = roll_ops.set_rows(t.region_sets, [version]).select("region")
    m = config.MILLION
    econ = long.groupBy("flow", "side").agg((F.sum("value") / m).alias("economy_total"))
    unmapped = (
        long.join(maps.select("economy").distinct(), "economy", "left_anti")
        .groupBy("flow", "side")
        .agg((F.sum("value") / m).alias("unmapped"))
    )
    unlisted = (
        long.join(maps, "economy")
        .join(listed, "region", "left_anti")
        .groupBy("flow", "side")
        .agg((F.sum("value") / m).alias("unlisted"))
    )
    rolled = acc.rolled([version])
    region_total = flows_by_side(rolled, ["region"]).groupBy("flow", "side").agg(F.sum("value").alias("region_total"))
    keys = [(f, s) for f in config.FLOWS for s in ("paid", "rec")]
    frame = spark.createDataFrame(keys, "flow string, side string")
    out = (
        frame.join(econ, ["flow", "side"], "left")
        .join(unmapped, ["flow", "side"], "left")
        .join(unlisted, ["flow", "side"], "left")
        .join(region_total, ["flow", "side"], "left")
    )
    zero = F.lit(0.0)
    cols = {c: F.coalesce(F.col(c), zero) for c in ("economy_total", "unmapped", "unlisted", "region_total")}
    return out.select(
        "flow",
        "side",
        *[v.alias(c) for c, v in cols.items()],
        (cols["economy_total"] - cols["region_total"]).alias("gap"),
    )


def imputed_share(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Per region and sheet, the part of the published value resting on imputed figures."""
    acc = _pair_accounts(spark, sf_dir, year, version)
    sheets = {"RemPaid": "rem_paid", "RemRec": "rem_rec", "AidPaid": "aid_paid", "AidRec": "aid_rec"}
    values = acc.final.select(
        "economy",
        "year",
        *sheets.values(),
        *[F.when(F.col(f"imputed_{c}"), F.col(c)).alias(f"imp_{c}") for c in sheets.values()],
    )
    cols = [*sheets.values(), *[f"imp_{c}" for c in sheets.values()]]
    r = acc.rolled([version], values=values, columns=cols)
    arr = F.array(
        *[
            F.struct(F.lit(s).alias("sheet"), F.col(c).alias("total"), F.col(f"imp_{c}").alias("imputed"))
            for s, c in sheets.items()
        ]
    )
    long = r.select("region", F.inline(arr))
    return long.select("sheet", "region", "total", "imputed", F.try_divide(F.col("imputed"), F.col("total")).alias("share"))


def accounts_trace(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Every regional figure of a run split into what each economy contributes to it.

    One row per sheet, listed region, flow and economy mapped to it with a final value: ``imputed``,
    ``source_value`` (dollars, before balancing), ``final_value`` (dollars, balanced and clipped) and
    ``contribution`` (millions; an economy mapped twice contributes twice, compensation counts against investment
    income). The contributions add up to the sheets of ``flow_accounts``."""
    acc = _pair_accounts(spark, sf_dir, year, version)
    t = acc.tables
    sources = {f"source_{c}": F.col(c) for c in FLOW_COLUMNS}
    acc.__dict__["imputed"] = acc.imputed.withColumns(sources)
    flows = flows_by_side(acc.final, ["year", "economy"], extra=("imputed", "source")).filter(F.col("value").isNotNull())
    homes = roll_ops.mapping_rows(t.region_maps, [version]).groupBy("version", "economy", "region").agg(
        F.count(F.lit(1)).alias("_times"))
    homes = homes.join(roll_ops.set_rows(t.region_sets, [version]), ["version", "region"], "left_semi")
    uses = [
        (flow, side, sheet, -1.0 if i else 1.0)
        for sheet, columns in SHEET_COLUMNS.items() for i, column in enumerate(columns) for flow, side in [column.split("_")]
    ]
    sheets = F.broadcast(spark.createDataFrame(uses, "flow string, side string, sheet string, _sign double"))
    return flows.join(homes, "economy").join(sheets, ["flow", "side"]).select(
        "version", "year", "sheet", "region", "flow", "economy", "imputed", F.col("source").alias("source_value"),
        F.col("value").alias("final_value"), (F.col("value") * F.col("_times") / config.MILLION * F.col("_sign")).alias("contribution")
    )


def accounts_revision(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """How one run's regional accounts changed since ``cutoff``.

    ``new_value`` is what ``flow_accounts`` gives now, ``old_value`` what it gave when later downloads and manual
    figures were missing, ``change`` their difference, all in millions. If the year could not run then,
    ``old_value`` and ``change`` are null."""
    t = Tables(spark, sf_dir)
    t.check_version(version)
    now, then = t.at({"now": (None, year), "then": (cutoff, year)}, t.annual(config.RUN_INDICATORS)).values()
    now.check_run_year(year)
    keys = ["version", "year", "sheet", "ord", "region"]
    new = materialize(Accounts(now, [year])).sheets([version]).withColumnRenamed("value", "new_value")
    if int(year) not in then.run_years:
        return new.select(*keys, F.lit(None).cast("double").alias("old_value"), "new_value", F.lit(None).cast("double").alias("change"))
    old = materialize(Accounts(then, [year])).sheets([version]).withColumnRenamed("value", "old_value")
    return new.join(old, keys).select(*keys, "old_value", "new_value", (F.col("new_value") - F.col("old_value")).alias("change"))


def accounts_sensitivity(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION
) -> DataFrame:
    """How far the regional accounts would move without each economy's own report of a flow.

    One row per flow and economy that reports a side of it: ``moved_paid`` and ``moved_rec`` are the absolute changes
    of all regions, in millions, if the economy were imputed from its peers instead. The figures with the
    largest ones are worth verifying before publishing."""
    acc = _pair_accounts(spark, sf_dir, year, version)
    t = acc.tables
    reports = flows_long(acc.flow_population.withColumnRenamed("gdp", "weight"), ["economy", "grp", "weight"])
    buckets = 1 + t.donor_groups.count() // ECONOMIES_PER_BUCKET
    return sensitivity.without_each(
        reports, roll_ops.mapping_rows(t.region_maps, [version]), roll_ops.set_rows(t.region_sets, [version]), buckets)


def version_totals(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's world total of every sheet under every mapping version."""
    acc = _run_accounts(spark, sf_dir, year)
    sheets = acc.sheets(acc.tables.versions)
    return sheets.groupBy("version", "sheet").agg(
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("regions"),
        F.count(F.when(F.col("value") == 0, F.lit(1))).alias("empty"),
    )


# ---------------------------------------------------------------------------------------
# Checks of the hand-kept sheets and the requests
# ---------------------------------------------------------------------------------------
def mapping_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mapping rows that would silently change or lose totals."""
    t = Tables(spark, sf_dir)
    return check_ops.mapping_validation(t.region_maps, t.region_sets)


def mapping_proposal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A region for every economy that a version's mapping misses, from where its neighbours in other versions went."""
    t = Tables(spark, sf_dir)
    return check_ops.propose_regions(t.region_maps, t.region_sets, t.versions)


def region_set_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listed regions nobody maps to, and mapped regions missing from the set."""
    t = Tables(spark, sf_dir)
    return check_ops.region_set_check(t.region_maps, t.region_sets)


def request_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of every run request: ok, repeat, unknown_version or year_off_axis."""
    t = Tables(spark, sf_dir)
    return check_ops.request_validation(t.run_requests, t.versions, t.run_years)


def group_label_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Peer-group labels that differ only by case or surrounding white space."""
    return check_ops.group_label_variants(Tables(spark, sf_dir).donor_groups)


def version_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each economy's regions in every mapping version, side by side."""
    return check_ops.version_crosswalk(Tables(spark, sf_dir).region_maps, config.SUGGESTED_VERSIONS)


def region_bridge(spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Shares that carry regional data from one mapping version's regions to another's, weighted by filled GDP."""
    t = Tables(spark, sf_dir)
    return roll_ops.bridge(gdp_fill(spark, sf_dir, year), t.region_maps, t.region_sets, t.versions)
