"""How far the regional totals of a flow rest on the reports of single economies.

Leaving an economy's report out changes its group's ratio, with it the estimates of the group's gaps, and through
the world totals the balance of every value. All of this follows from sums per group and region, so no flow is
computed again: each economy only needs the sums of the others in its group, and one row per region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.config import MILLION
from panelflow.operators.impute import sums_of_others
from panelflow.session import broadcast_if_small, cut_lineage

SIDES = ("paid", "rec")
_BROADCAST_ROWS = 1_000_000


def _above(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0))


def _below(x: Column) -> Column:
    return F.least(x, F.lit(0.0))


def _factors(paid: Column, rec: Column) -> tuple[Column, Column]:
    """What both sides are multiplied by, so that they meet halfway."""
    middle = (paid + rec) / 2
    return F.try_divide(middle, paid), F.try_divide(middle, rec)


def _clipped(factor: Column, above: Column, below: Column) -> Column:
    """Sum of balanced values after clipping, from the sums of the positive and of the negative ones."""
    return F.coalesce(F.when(factor >= 0, factor * above).otherwise(factor * below), F.lit(0.0))


def _sum(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0.0))


def without_each(reports: DataFrame, homes: DataFrame, regions: DataFrame, buckets: int = 1) -> DataFrame:
    """How far each region's total moves when one economy's report is left out, summed over all regions.

    ``reports`` has one row per flow and economy: ``grp``, ``weight``, and ``paid`` and ``rec`` before imputation.
    ``homes`` has the mapping rows (economy, region), where repeats count again, and ``regions`` the listed regions.
    Columns: flow, economy, grp, moved_paid, moved_rec (millions), for each economy with a known side.
    ``buckets`` is as in ``sums_of_others``.
    """
    donor = F.col("paid").isNotNull() & F.col("rec").isNotNull()
    used = {f"donor_{c}": F.when(donor, F.col(c)) for c in ("weight", *SIDES)}
    reports = cut_lineage(reports.select("flow", "economy", "grp", "weight", *SIDES).withColumns(used), "reports")

    # The run as it is: ratios and totals of each group, and the factors of each flow.
    gaps = [_sum(F.when(F.col(s).isNull(), F.col("weight"))).alias(f"gap_{s}") for s in SIDES]
    groups = reports.groupBy("flow", "grp").agg(*[F.sum(c).alias(c) for c in (*used, *SIDES)], *gaps)
    groups = groups.withColumns({f"ratio_{s}": F.try_divide(f"donor_{s}", "donor_weight") for s in SIDES})
    estimated = {s: F.coalesce(F.col(f"ratio_{s}") * F.col(f"gap_{s}"), F.lit(0.0)) for s in SIDES}
    groups = groups.select("flow", "grp", *[f"{c}_{s}" for s in SIDES for c in ("gap", "ratio")], *[
        (F.coalesce(s, F.lit(0.0)) + estimated[s]).alias(f"total_{s}") for s in SIDES])
    groups = cut_lineage(sums_of_others(groups, ["flow"], [f"total_{s}" for s in SIDES], "grp"), "group-totals")
    factors = groups.groupBy("flow").agg(*[F.sum(f"total_{s}").alias(s) for s in SIDES])
    factors = factors.select("flow", *[f.alias(f"factor_{s}") for s, f in zip(SIDES, _factors(F.col("paid"), F.col("rec")))])

    # The run without each economy's report.
    left = sums_of_others(reports, ["flow", "grp"], [*used, *SIDES], "economy", buckets).filter(
        F.col("paid").isNotNull() | F.col("rec").isNotNull())
    left = left.join(broadcast_if_small(groups, _BROADCAST_ROWS), ["flow", "grp"])
    left = left.withColumns({
        f"new_{s}": F.when(donor, F.try_divide(f"rest_donor_{s}", "rest_donor_weight")).otherwise(F.col(f"ratio_{s}"))
        for s in SIDES})
    totals = []
    for s in SIDES:
        weights = F.col(f"gap_{s}") + F.when(F.col(s).isNotNull(), F.col("weight")).otherwise(0.0)
        totals.append(F.col(f"rest_total_{s}") + F.col(f"rest_{s}") + F.coalesce(F.col(f"new_{s}") * weights, F.lit(0.0)))
    left = left.join(F.broadcast(factors), "flow")
    by_side = F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(s).alias("known"), F.col(f"ratio_{s}").alias("ratio"), F.col(f"new_{s}").alias("new_ratio"),
                 F.col(f"factor_{s}").alias("factor"), f.alias("new_factor"))
        for s, f in zip(SIDES, _factors(*totals))])
    left = left.select("flow", "economy", "grp", "weight", F.inline(by_side))

    # Positive and negative parts of each region's sum, and of the weights that its estimates rest on.
    ratios = groups.select("flow", "grp", *[f"ratio_{s}" for s in SIDES])
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("known"), F.col(f"ratio_{s}").alias("ratio")) for s in SIDES])
    value = F.coalesce("known", F.col("weight") * F.col("ratio"))
    gap = F.when(F.col("known").isNull(), F.col("weight"))
    listed = homes.select("economy", "region").join(regions.select("region").distinct(), "region", "left_semi")
    in_regions = (
        reports.join(broadcast_if_small(ratios, _BROADCAST_ROWS), ["flow", "grp"])
        .select("flow", "economy", "grp", "weight", F.inline(sides)).join(listed, "economy")
        .groupBy("flow", "side", "grp", "region")
        .agg(_sum(_above(value)).alias("above"), _sum(_below(value)).alias("below"),
             _sum(_above(gap)).alias("gap_above"), _sum(_below(gap)).alias("gap_below"))
    )
    in_regions = cut_lineage(in_regions, "region-sums")
    sums = in_regions.groupBy("flow", "side", "region").agg(F.sum("above").alias("above"), F.sum("below").alias("below"))
    gap_weights = in_regions.filter("gap_above != 0 or gap_below != 0").drop("above", "below")
    times = listed.groupBy("economy", "region").agg(F.count(F.lit(1)).alias("times"))

    def estimates(ratio: str, sign: str, other: str) -> Column:
        """Sum of the group's estimates of one sign: a negative ratio turns the signs of the weights around."""
        r = F.col(ratio)
        return F.coalesce(F.when(r >= 0, r * F.col(f"gap_{sign}")).otherwise(r * F.col(f"gap_{other}")), F.lit(0.0))

    # Only a known value is replaced; an economy without one is among the group's gaps.
    replaced = F.coalesce(F.col("new_ratio") * F.col("weight"), F.lit(0.0))
    changed = {}
    for sign, other, part in (("above", "below", _above), ("below", "above", _below)):
        own = F.when(F.col("known").isNotNull(), F.col("times") * (part(replaced) - part(F.col("known"))))
        changed[sign] = F.col(sign) + (estimates("new_ratio", sign, other) - estimates("ratio", sign, other)) + F.coalesce(own, F.lit(0.0))
    moved = F.abs(_clipped(F.col("new_factor"), changed["above"], changed["below"]) - _clipped(F.col("factor"), F.col("above"), F.col("below")))
    spread = (
        left.join(broadcast_if_small(sums, _BROADCAST_ROWS), ["flow", "side"], "left")
        .join(broadcast_if_small(gap_weights, _BROADCAST_ROWS), ["flow", "side", "grp", "region"], "left")
        .join(times, ["economy", "region"], "left")
    )
    return spread.groupBy("flow", "economy", "grp").agg(*[
        (_sum(F.when(F.col("side") == s, moved)) / MILLION).alias(f"moved_{s}") for s in SIDES])
