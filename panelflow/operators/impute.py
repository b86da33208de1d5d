"""Peer-group ratio imputation.

A gap in a measure is filled with the economy's own weight times its peer group's ratio
of measure to weight, computed over the group's donors. The ratio is a ratio of sums
(sum of donor measures / sum of donor weights), not a mean of ratios. A group without
donors leaves its gaps empty; there is no fallback to a wider group.

The operators are written for several measures at once ("measure sets"): a set is a list
of columns that must all be known for an economy to be a donor, such as the paid and the
received side of one flow. One pass then imputes every flow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.operators.common import exact_medians, parts_for
from panelflow.session import cut_lineage


def peer_groups(donor_groups: DataFrame) -> DataFrame:
    """Economies with a group. Labels compare exactly; case and spaces make new groups."""
    return donor_groups.filter(F.col("grp").isNotNull()).select("economy", "grp")


def align(
    weights: DataFrame,
    groups: DataFrame,
    measures: DataFrame | None = None,
    keys: Sequence[str] = ("year",),
    weight: str = "weight",
) -> DataFrame:
    """The imputation population: economies with a non-null weight and a group.

    An economy without weight is dropped even when its measures are known; one without a
    group (an aggregate such as the world) is dropped too. Measures are attached by a left
    join, so an absent measure becomes a gap.
    """
    pop = weights.filter(F.col(weight).isNotNull()).join(groups, "economy")
    if measures is not None:
        pop = pop.join(measures, ["economy", *keys], "left")
    return pop


def donor_flag(measures: Sequence[str], weight: str = "weight"):
    cond = F.col(weight).isNotNull()
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return cond


def group_ratios(
    aligned: DataFrame,
    measure_sets: Mapping[str, Sequence[str]],
    keys: Sequence[str] = ("year",),
    weight: str = "weight",
) -> DataFrame:
    """Per key and group: members, and per measure set its donors, donor weight sum and,
    per measure, the donor sum and the ratio (null without donors or with zero weight).

    Columns: keys, grp, members, donors_<set>, sum_weight_<set>, sum_<m>, ratio_<m>.
    The aggregation is partial before the shuffle, so a group holding a large share of
    the economies does not load one task.
    """
    aggs = [F.count(F.lit(1)).alias("members")]
    for name, cols in measure_sets.items():
        donor = donor_flag(cols, weight)
        aggs.append(F.count(F.when(donor, F.lit(1))).alias(f"donors_{name}"))
        aggs.append(F.sum(F.when(donor, F.col(weight))).alias(f"sum_weight_{name}"))
        for c in cols:
            aggs.append(F.sum(F.when(donor, F.col(c))).alias(f"sum_{c}"))
    out = aligned.groupBy(*keys, "grp").agg(*aggs)
    ratios = []
    for name, cols in measure_sets.items():
        for c in cols:
            ratios.append(F.try_divide(F.col(f"sum_{c}"), F.col(f"sum_weight_{name}")).alias(f"ratio_{c}"))
    return out.select("*", *ratios)


def apply_ratios(
    aligned: DataFrame,
    ratios: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = ("year",),
    weight: str = "weight",
    broadcast_ratios: bool = False,
) -> DataFrame:
    """Fill each gap with weight x the group's ratio; known values (0 too) stay.

    Adds ``imputed_<m>``: true when the value came from the ratio. ``broadcast_ratios`` is
    set by callers that checked the number of groups.
    """
    cols = [*keys, "grp", *[f"ratio_{m}" for m in measures]]
    r = ratios.select(*cols)
    if broadcast_ratios:
        r = F.broadcast(r)
    joined = aligned.join(r, [*keys, "grp"], "left")
    filled = []
    for m in measures:
        estimate = F.col(weight) * F.col(f"ratio_{m}")
        filled.append(F.coalesce(F.col(m), estimate).alias(m))
        filled.append((F.col(m).isNull() & estimate.isNotNull()).alias(f"imputed_{m}"))
    others = [c for c in aligned.columns if c not in measures]
    return joined.select(*others, *filled)


def sums_of_others(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], row_key: str, buckets: int = 1, parts: int | None = None
) -> DataFrame:
    """Add ``rest_<c>``: the sum of each column over the other rows of the row's group, 0 without any.

    A row's own value is never subtracted from the group's sum, which would leave rounding errors as large as the
    largest member's. What comes before the row, after it and in the group's other buckets is added up instead.
    Each group is dealt to ``buckets`` by ``row_key``, which tells its rows apart, so no task gets a whole group.
    The buckets are dealt to ``parts`` tasks, if given.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(row_key), F.lit(buckets)))
    dealt = rows.repartition(parts, *keys, "_bucket") if parts else rows

    def others(df, group, order, names):
        sides = [
            Window.partitionBy(*group).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
            for o in (F.asc(order), F.desc(order))
        ]
        return [
            (F.coalesce(F.sum(c).over(sides[0]), F.lit(0.0)) + F.coalesce(F.sum(c).over(sides[1]), F.lit(0.0))).alias(out)
            for c, out in names.items()
        ]

    sums = rows.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(c) for c in columns])
    outside = sums.select(*keys, "_bucket", *others(sums, keys, "_bucket", {c: f"_out_{c}" for c in columns}))
    inside = dealt.select("*", *others(dealt, [*keys, "_bucket"], row_key, {c: f"_in_{c}" for c in columns}))
    both = inside.join(outside, [*keys, "_bucket"])
    kept = [c for c in rows.columns if c != "_bucket"]
    return both.select(*kept, *[(F.col(f"_in_{c}") + F.col(f"_out_{c}")).alias(f"rest_{c}") for c in columns])


def backtest(
    donors: DataFrame, sides: Sequence[str], keys: Sequence[str], weight: str = "weight", buckets: int = 1
) -> DataFrame:
    """How well each group's ratio predicts its own donors, each hidden in turn with all of its sides.

    ``donors``, a stored table, has one row per key, ``grp`` and ``economy`` with the weight and every side known. A donor's estimate
    is its weight times the ratio of its group's other donors; it has none without others or when their weights sum
    to 0. Columns: keys, side, grp, tested, abs_error, error_share, median_error (see ``impute_backtest`` in
    ``panelflow.plans.jobs``). Groups without an estimate have no row.
    """
    hidden = sums_of_others(donors, [*keys, "grp"], [weight, *sides], "economy", buckets, parts_for(donors))
    by_side = F.array(*[
        F.struct(
            F.lit(s).alias("side"),
            F.col(s).alias("known"),
            (F.col(weight) * F.try_divide(F.col(f"rest_{s}"), F.col(f"rest_{weight}"))).alias("estimate"),
        )
        for s in sides
    ])
    tests = hidden.select(*keys, "grp", "economy", F.inline(by_side)).filter(F.col("estimate").isNotNull())
    error, known = F.abs(F.col("estimate") - F.col("known")), F.abs("known")
    tests = cut_lineage(tests.withColumn("error", error).withColumn("share", F.try_divide("error", known)), "backtest")
    group = [*keys, "side", "grp"]
    sums = tests.groupBy(*group).agg(
        F.count(F.lit(1)).alias("tested"), F.sum("error").alias("abs_error"), F.sum(known).alias("_known")
    )
    medians = exact_medians(tests.filter(F.col("share").isNotNull()), group, "share", "economy", parts_for(tests))
    return sums.join(medians, group, "left").select(
        *group,
        "tested",
        "abs_error",
        F.try_divide("abs_error", "_known").alias("error_share"),
        F.col("median").alias("median_error"),
    )
