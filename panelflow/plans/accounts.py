"""The regional income-flow accounts.

For each requested year the job takes population and GDP, fills GDP by peer-group
ratios to population, then, for four cross-border flows (compensation of employees,
primary income, remittances and aid), imputes missing paid and received values by
peer-group ratios to filled GDP, balances world payments against receipts, clips
negative values and sums the economies into a mapping version's regions. Investment
income is primary income minus compensation, derived after the roll-up.

All years and versions of a run go through one plan. Economy-level steps work on one
wide row per (economy, year) holding every measure, so one aggregation computes all
group ratios and one computes all world totals; the panel is partitioned by economy
from the interpolation onward, so the per-economy joins reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow import config
from panelflow.operators import balance as bal
from panelflow.operators import extract, impute
from panelflow.operators import overrides as ovr_ops
from panelflow.operators import rollup as roll
from panelflow.plans.tables import Tables

# Wide column of each measure.
PAIRS = {f: (f"{f}_paid", f"{f}_rec") for f in config.FLOWS}
FLOW_COLUMNS = [c for pair in PAIRS.values() for c in pair]
INDICATOR_COLUMNS = {config.POPULATION: "pop", config.GDP: "gdp"}
for _flow, (_paid, _rec) in config.INDICATOR_FLOWS.items():
    INDICATOR_COLUMNS[_paid] = f"{_flow}_paid"
    INDICATOR_COLUMNS[_rec] = f"{_flow}_rec"
BOP_SIDE_COLUMNS = {config.SIDE_PAID: "comp_paid", config.SIDE_REC: "comp_rec"}

# Sheet -> how it is computed from rolled-up columns.
SHEET_COLUMNS = {
    "RemPaid": ("rem_paid",),
    "RemRec": ("rem_rec",),
    "InvPaid": ("pi_paid", "comp_paid"),
    "InvRec": ("pi_rec", "comp_rec"),
    "AidPaid": ("aid_paid",),
    "AidRec": ("aid_rec",),
}

# Group ratios are broadcast when (groups x years) stays below this many rows.
_RATIO_BROADCAST_ROWS = 200_000


def sheet_value(name: str):
    cols = SHEET_COLUMNS[name]
    return F.col(cols[0]) if len(cols) == 1 else F.col(cols[0]) - F.col(cols[1])


@dataclass
class Accounts:
    """Every intermediate of a run over ``years``; attributes are lazy DataFrames."""

    tables: Tables
    years: Sequence[int]
    with_flows: bool = True

    def __post_init__(self):
        self.years = sorted(set(int(y) for y in self.years))

    # -- inputs ----------------------------------------------------------------------
    @cached_property
    def economy_year(self) -> DataFrame:
        """One row per (economy, year) with pop, gdp (overrides applied) and, with flows,
        every paid and received value before imputation (compensation in units from the
        export, the others from the gap-filled downloads)."""
        t = self.tables
        codes = [config.POPULATION, config.GDP]
        if self.with_flows:
            codes += [c for pair in config.INDICATOR_FLOWS.values() for c in pair]
        panel = t.panel(codes, years=self.years)
        parts = [panel.select("indicator", "economy", "year", "value", F.lit(False).alias("_ovr"))]

        eff = ovr_ops.effective_overrides(t.overrides).filter(
            F.col("indicator").isin([config.POPULATION, config.GDP]) & F.col("year").isin(self.years)
        )
        parts.append(
            eff.select("indicator", "economy", "year", "value", F.lit(True).alias("_ovr")).repartition("economy")
        )
        if self.with_flows:
            extract.check_one_series(
                t.bop_wide, config.COMPENSATION_ITEM, (config.SIDE_PAID, config.SIDE_REC), config.BOP_CURRENCY, config.BOP_FREQ
            )
            comp = extract.bop_sides_extract(
                t.bop_filled(),
                t.bop_years,
                config.COMPENSATION_ITEM,
                list(BOP_SIDE_COLUMNS),
                self.years,
                config.BOP_CURRENCY,
                config.BOP_FREQ,
            )
            side_col = F.create_map(*[x for kv in BOP_SIDE_COLUMNS.items() for x in map(F.lit, kv)])
            parts.append(
                comp.select(
                    side_col[F.col("side")].alias("indicator"), "economy", "year", "value", F.lit(False).alias("_ovr")
                )
            )
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)

        ind, val, is_ovr = F.col("indicator"), F.col("value"), F.col("_ovr")
        aggs = []
        columns = dict(INDICATOR_COLUMNS) if self.with_flows else {config.POPULATION: "pop", config.GDP: "gdp"}
        if self.with_flows:
            columns.update({c: c for c in BOP_SIDE_COLUMNS.values()})
        for code, name in columns.items():
            data = F.max(F.when((ind == code) & ~is_ovr, val))
            if code in (config.POPULATION, config.GDP):
                data = F.coalesce(F.max(F.when((ind == code) & is_ovr, val)), data)
            aggs.append(data.alias(name))
        return rows.groupBy("economy", "year").agg(*aggs)

    @cached_property
    def broadcast_ratios(self) -> bool:
        return self.tables.group_count * max(1, len(self.years)) <= _RATIO_BROADCAST_ROWS

    @cached_property
    def groups(self) -> DataFrame:
        return impute.peer_groups(self.tables.donor_groups)

    # -- GDP -------------------------------------------------------------------------
    @cached_property
    def gdp_population(self) -> DataFrame:
        """Economies with population and a group, per year, with their GDP or a gap."""
        return impute.align(self.economy_year, self.groups, weight="pop")

    @cached_property
    def gdp_ratios(self) -> DataFrame:
        return impute.group_ratios(self.gdp_population, {"gdp": ["gdp"]}, weight="pop")

    @cached_property
    def gdp_filled(self) -> DataFrame:
        """gdp known or population x the group's GDP per person; ``imputed_gdp`` flags it."""
        return impute.apply_ratios(
            self.gdp_population, self.gdp_ratios, ["gdp"], weight="pop", broadcast_ratios=self.broadcast_ratios
        )

    # -- flows -----------------------------------------------------------------------
    @cached_property
    def flow_population(self) -> DataFrame:
        """Economies with filled GDP and a group: the population of every flow."""
        return self.gdp_filled.filter(F.col("gdp").isNotNull())

    @cached_property
    def flow_ratios(self) -> DataFrame:
        return impute.group_ratios(self.flow_population, {f: list(p) for f, p in PAIRS.items()}, weight="gdp")

    @cached_property
    def imputed(self) -> DataFrame:
        """Paired imputation of every flow; ``imputed_<flow>_<side>`` flag filled sides."""
        return impute.apply_ratios(
            self.flow_population,
            self.flow_ratios,
            FLOW_COLUMNS,
            weight="gdp",
            broadcast_ratios=self.broadcast_ratios,
        )

    @cached_property
    def totals(self) -> DataFrame:
        """Per year: world paid and received totals and the scale of every flow."""
        years = self.tables.spark.createDataFrame([(y,) for y in self.years], "year int")
        found = years.join(bal.flow_totals(self.imputed, PAIRS), "year", "left")
        return found.fillna(0.0, [c for c in found.columns if c.startswith("total_")])

    @cached_property
    def balanced(self) -> DataFrame:
        return bal.balance(self.imputed, self.totals, PAIRS)

    @cached_property
    def final(self) -> DataFrame:
        """Balanced and clipped flows; ``clipped_<col>`` flags values that were negative."""
        flags = [F.coalesce(F.col(c) < 0, F.lit(False)).alias(f"clipped_{c}") for c in FLOW_COLUMNS]
        return bal.clip(self.balanced.select("*", *flags), FLOW_COLUMNS)

    # -- regions ---------------------------------------------------------------------
    def rolled(self, versions: Sequence[str], values: DataFrame | None = None, columns=None) -> DataFrame:
        """Rolled-up columns per version, year and set row (millions, 0 when empty)."""
        values = self.final if values is None else values
        columns = FLOW_COLUMNS if columns is None else columns
        return roll.rollup(
            values.select("economy", "year", *columns),
            self.tables.region_maps,
            self.tables.region_sets,
            columns,
            versions,
            ["year"],
            [(y,) for y in self.years],
        )

    def sheets_wide(self, versions: Sequence[str]) -> DataFrame:
        """One row per version, year and region with the six sheets as columns."""
        r = self.rolled(versions)
        return r.select("version", "year", "ord", "region", *[sheet_value(s).alias(s) for s in config.SHEETS])

    def sheets(self, versions: Sequence[str]) -> DataFrame:
        """The six sheets in long form: version, year, sheet, ord, region, value."""
        return sheets_of(self.rolled(versions))


def sheets_of(rolled: DataFrame) -> DataFrame:
    """The six sheets in long form, from rolled-up flows: version, year, sheet, ord, region, value."""
    sheets = F.array(*[F.struct(F.lit(s).alias("sheet"), sheet_value(s).alias("value")) for s in config.SHEETS])
    return rolled.select("version", "year", "ord", "region", F.inline(sheets)).select(
        "version", "year", "sheet", "ord", "region", "value"
    )


def flows_long(df: DataFrame, ids: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per id and flow with ``paid`` and ``rec`` (and extra per-side columns
    named ``<prefix>_<flow>_<side>``, returned as ``<prefix>_paid`` / ``<prefix>_rec``)."""
    structs = []
    for flow, (paid, rec) in PAIRS.items():
        fields = [F.lit(flow).alias("flow"), F.col(paid).alias("paid"), F.col(rec).alias("rec")]
        for e in extra:
            fields += [F.col(f"{e}_{paid}").alias(f"{e}_paid"), F.col(f"{e}_{rec}").alias(f"{e}_rec")]
        structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))


def flows_by_side(df: DataFrame, ids: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per id, flow and side ('paid' or 'rec') with ``value`` and extras."""
    structs = []
    for flow, pair in PAIRS.items():
        for side, col in zip(("paid", "rec"), pair):
            fields = [F.lit(flow).alias("flow"), F.lit(side).alias("side"), F.col(col).alias("value")]
            fields += [F.col(f"{e}_{col}").alias(e) for e in extra]
            structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))


def materialize(acc: Accounts) -> Accounts:
    """Cut the lineage twice: after the economy-year table and after paired imputation.

    Both are small next to the downloads (one row per economy and year). Every later
    step (group ratios, totals, balancing, roll-ups, side outputs) reads them from the
    shared checkpoint folder instead of replaying the scan and the interpolation."""
    from panelflow.session import cut_lineage

    acc.__dict__["economy_year"] = cut_lineage(acc.economy_year)
    if acc.with_flows:
        acc.__dict__["imputed"] = cut_lineage(acc.imputed)
    return acc
