"""One year's regional accounts as sums that new downloads update.

Everything between an economy's figures and a region's value is linear in a few sums per peer group and
region: group ratios divide donor sums, an imputed figure is a weight times a ratio, world totals add figures and
imputed figures, and clipping only asks for signs, which are kept apart. So the accounts follow from a small table
of sums. When a batch changes some economies, what they added before is taken out and what they add now is put in;
no other economy is read or filled again.

The sums are decimals, which add up exactly in any order, so taking an old figure out leaves no trace of it. They
hold figures of up to 10**22, to a millionth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import config
from panelflow.operators import cells as cell_ops
from panelflow.operators import impute, series
from panelflow.operators import rollup as roll
from panelflow.operators.common import of_economies
from panelflow.plans.accounts import FLOW_COLUMNS, INDICATOR_COLUMNS, PAIRS, Accounts, sheets_of
from panelflow.plans.merge import CELLS_SCHEMA, CellStore
from panelflow.plans.tables import Tables
from panelflow.session import cut_lineage
from panelflow.sources import results
from panelflow.sources.versions import Versions

#: What the sums are kept by. ``region`` is null for the world, where each economy counts once; ``has_gdp`` tells
#: weights in GDP from weights in persons, which the group's GDP per person turns into GDP.
KEYS = ["region", "grp", "flow", "side", "has_gdp"]
#: Known figures and weights of unknown ones, by sign; figures and weights of donors.
SUMS = ["known_up", "known_down", "missing_up", "missing_down", "donor_value", "donor_weight"]
_FIGURE, _SUM = "decimal(28,6)", "decimal(38,6)"


def _signed(value: Column, name: str) -> list[Column]:
    return [F.greatest(value, F.lit(0.0)).alias(f"{name}_up"), F.least(value, F.lit(0.0)).alias(f"{name}_down")]


def contributions(economies: DataFrame) -> DataFrame:
    """Add the economies' figures up to ``KEYS`` and ``SUMS``.

    ``economies`` has one row per economy: grp, regions (one entry per mapping row), pop, gdp and every flow."""
    zero = F.lit(0.0)
    weight = F.coalesce("gdp", "pop")
    has_gdp = F.col("gdp").isNotNull()
    gdp = [
        F.lit("gdp").alias("flow"), F.lit("gdp").alias("side"), *[zero.alias(c) for c in SUMS[:4]],
        F.coalesce("gdp", zero).alias("donor_value"), F.when(has_gdp, F.col("pop")).otherwise(zero).alias("donor_weight"),
    ]
    parts = [F.struct(*gdp)]
    for flow, pair in PAIRS.items():
        donor = F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull()
        for side, column in zip(("paid", "rec"), pair):
            value = F.col(column)
            parts.append(F.struct(
                F.lit(flow).alias("flow"), F.lit(side).alias("side"),
                *_signed(F.coalesce(value, zero), "known"), *_signed(F.when(value.isNull(), weight).otherwise(zero), "missing"),
                F.when(donor, value).otherwise(zero).alias("donor_value"),
                F.when(donor, weight).otherwise(zero).alias("donor_weight"),
            ))
    places = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("regions", F.array().cast("array<string>")))
    population = economies.filter(F.col("grp").isNotNull() & F.col("pop").isNotNull())
    rows = population.select("grp", has_gdp.alias("has_gdp"), F.explode(places).alias("region"), F.array(*parts).alias("_p"))
    long = rows.select("grp", "has_gdp", "region", F.inline("_p"))
    return long.groupBy(*KEYS).agg(*[F.sum(F.col(c).cast(_FIGURE)).cast(_SUM).alias(c) for c in SUMS])


def updated(sums: DataFrame, out: DataFrame, new: DataFrame) -> DataFrame:
    """``sums`` without the contributions ``out`` and with ``new``."""
    less = out.select(*KEYS, *[(-F.col(c)).cast(_SUM).alias(c) for c in SUMS])
    both = sums.select(*KEYS, *SUMS).unionByName(less).unionByName(new)
    return both.groupBy(*KEYS).agg(*[F.sum(c).cast(_SUM).alias(c) for c in SUMS])


def region_flows(sums: DataFrame) -> DataFrame:
    """Balanced and clipped flows of each region, in dollars: region and a column per flow and side."""
    s = sums.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in SUMS])
    world = F.col("region").isNull()

    def scaled(up: str, down: str, by: Column) -> tuple[Column, Column]:
        """Both parts times a factor; a negative one swaps them."""
        return (F.when(by < 0, F.col(down) * by).otherwise(F.col(up) * by), F.when(by < 0, F.col(up) * by).otherwise(F.col(down) * by))

    per_person = s.filter(world & (F.col("flow") == "gdp")).groupBy("grp").agg(
        F.try_divide(F.sum("donor_value"), F.sum("donor_weight")).alias("_per_person"))
    flows = s.filter(F.col("flow") != "gdp").join(per_person, "grp", "left")
    # Without GDP per person, economies without GDP have no weight and drop out.
    gdp = F.when(F.col("has_gdp"), F.lit(1.0)).otherwise(F.col("_per_person"))
    up, down = scaled("missing_up", "missing_down", gdp)
    flows = flows.filter(gdp.isNotNull()).withColumns(
        {"missing_up": up, "missing_down": down, "donor_weight": F.col("donor_weight") * gdp})
    group = ["grp", "flow", "side"]
    ratios = flows.filter(world).groupBy(*group).agg(F.try_divide(F.sum("donor_value"), F.sum("donor_weight")).alias("_ratio"))
    up, down = scaled("missing_up", "missing_down", F.coalesce("_ratio", F.lit(0.0)))
    filled = flows.join(ratios, group, "left").select(
        "region", "flow", "side", (F.col("known_up") + up).alias("up"), (F.col("known_down") + down).alias("down"))
    places = filled.groupBy("region", "flow", "side").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))

    total = {side: F.sum(F.when(F.col("side") == side, F.col("up") + F.col("down"))) for side in ("paid", "rec")}
    totals = places.filter(world).groupBy("flow").agg(*[F.coalesce(v, F.lit(0.0)).alias(f"_{k}") for k, v in total.items()])
    own = F.when(F.col("side") == "paid", F.col("_paid")).otherwise(F.col("_rec"))
    factor = F.try_divide((F.col("_paid") + F.col("_rec")) / 2, own)
    value = F.when(factor < 0, F.col("down") * factor).otherwise(F.col("up") * factor)
    final = places.filter(~world).join(F.broadcast(totals), "flow").select("region", "flow", "side", value.alias("value"))
    columns = [
        F.sum(F.when((F.col("flow") == flow) & (F.col("side") == side), F.col("value"))).alias(column)
        for flow, pair in PAIRS.items() for side, column in zip(("paid", "rec"), pair)
    ]
    return final.groupBy("region").agg(*columns)


class RunningAccounts:
    """The accounts of one year and version over a store of current cells, kept up to date under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str, year: int, version: str):
        self.spark, self.folder, self.root, self.year, self.version = spark, folder, root, int(year), version
        self.store = CellStore(spark, root)
        self.versions = Versions(spark, f"{root}/sums")
        self.fixed = cut_lineage(self._fixed().sortWithinPartitions("economy"), "fixed-figures")

    def _tables(self, current: DataFrame) -> Tables:
        return Tables(self.spark, self.folder, current=current)

    def _fixed(self) -> DataFrame:
        """What no download changes: group, regions, manual figures and the export's flows of each economy."""
        t = self._tables(self.spark.createDataFrame([], CELLS_SCHEMA))
        homes = roll.mapping_rows(t.region_maps, [self.version]).groupBy("economy").agg(F.collect_list("region").alias("regions"))
        groups = impute.peer_groups(t.donor_groups)
        own = Accounts(t, [self.year]).economy_year.drop("year")
        return groups.join(own, "economy", "left").join(homes, "economy", "left")

    def _economies(self, cells: DataFrame, fixed: DataFrame, axes: dict[str, list[int]]) -> DataFrame:
        """Each economy's figures of the year, its downloaded series filled along the given axes."""
        t = self._tables(cells)
        t.know_axes(axes)
        panel = t.panel(list(INDICATOR_COLUMNS), years=[self.year])
        wide = panel.groupBy("economy").agg(*[
            F.max(F.when(F.col("indicator") == code, F.col("value"))).alias(f"_{name}") for code, name in INDICATOR_COLUMNS.items()])
        filled = {name: F.coalesce(name, f"_{name}") for name in INDICATOR_COLUMNS.values()}
        return fixed.join(wide, "economy", "left").withColumns(filled).select("grp", "regions", "pop", "gdp", *FLOW_COLUMNS)

    def update(self, annual: DataFrame, epoch: int) -> None:
        """Merge a micro-batch and bring the pair's result up to date; doing it again changes nothing.

        A batch that adds a year to an indicator moves the places of all its values, so it renews all sums."""
        state = self.versions.latest()
        if state.get("epoch", -1) >= epoch:
            return
        merge = self.store.upsert(annual, epoch)
        new = self.store.brought(merge)
        old_axes = state.get("axes", {})
        axes = {i: sorted({*old_axes.get(i, []), *years}) for i, years in series.collect_axis(series.axis_of(new)).items()}
        axes = {**old_axes, **axes}
        state = {"epoch": epoch, "axes": axes, "sums": state.get("sums")}
        known = self._tables(new)
        known.know_axes({i: axes.get(i, []) for i in config.RUN_INDICATORS})
        if self.year in known.run_years:
            every = [*merge.before, merge.part]
            used = all(axes[i] == old_axes.get(i) for i in config.RUN_INDICATORS)
            if state["sums"] and used:
                fixed = cut_lineage(of_economies(self.fixed, new), "touched-economies")
                was, now = (contributions(self._economies(self.store.cells(parts, new), fixed, a))
                            for parts, a in ((merge.before, old_axes), (every, axes)))
                sums = updated(self.spark.read.parquet(state["sums"]), was, now)
            else:
                sums = contributions(self._economies(self.store.cells(every), self.fixed, axes))
            state["sums"] = f"{self.root}/sums/{epoch:012d}"
            sums.write.mode("overwrite").parquet(state["sums"])
            results.write_partitions(self.sheets(self.spark.read.parquet(state["sums"])), f"{self.root}/sheets")
        self.versions.publish(state)

    def sheets(self, sums: DataFrame) -> DataFrame:
        """The six sheets: version, year, sheet, ord, region, value."""
        flows = region_flows(sums).withColumns({"version": F.lit(self.version), "year": F.lit(self.year)})
        t = self._tables(self.spark.createDataFrame([], CELLS_SCHEMA))
        listed = roll.expand_sets(roll.set_rows(t.region_sets, [self.version]), ["year"], [(self.year,)])
        return sheets_of(roll.conform(flows, listed, FLOW_COLUMNS))
