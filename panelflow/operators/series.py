"""Gap filling along a year axis, year selection and empty-series removal.

A panel is long: one row per series key and year. Interpolation is positional: the
distance between two years is the number of axis steps between them, not the number of
years, so an axis with holes (2010, 2011, 2020) puts 2011 halfway between its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def axis_of(cells: DataFrame, axis_keys: Sequence[str] = ("indicator",), year_col: str = "year") -> DataFrame:
    """The sorted set of years per axis key, as one ``axis array<int>`` per key.

    Its size is bounded by (number of axis keys) x (number of calendar years), whatever the
    number of economies or downloads, so it is safe to broadcast.
    """
    return cells.groupBy(*axis_keys).agg(F.array_sort(F.collect_set(F.col(year_col))).alias("axis"))


def collect_axis(axis: DataFrame, key: str = "indicator") -> dict[str, list[int]]:
    """Bring a (small, bounded) axis table to the Spark driver as key -> sorted years."""
    return {r[key]: list(r["axis"]) for r in axis.collect()}


def interpolate(
    cells: DataFrame,
    series_keys: Sequence[str],
    axis: DataFrame | Iterable[int],
    year_col: str = "year",
    value_col: str = "value",
    partition_by: Sequence[str] | None = None,
    gap_kind: bool = False,
    only_years: Iterable[int] | None = None,
) -> DataFrame:
    """Densify each series onto its axis and fill the gaps linearly.

    ``cells`` holds at most one row per series key and year (a null value is a gap).
    ``axis`` is either a table of axis keys and ``axis`` arrays (see ``axis_of``), joined by
    broadcast, or one list of years shared by all series.

    For a gap at axis position p with nearest known points (p0, v0) before and (p1, v1)
    after: ``(v1 - v0) / (p1 - p0) * (p - p0) + v0``. With no later point it takes v0
    however far back; with no earlier point it stays null. Known values, zero and
    negative ones included, are kept.

    Each series is sorted once, by year, inside its partition (not at all if the cells come sorted by
    ``series_keys`` and year), and each row looks back with a running frame and ahead to the next known value, so the
    work is linear in the series length. Missing years are generated from the cell that precedes them, so no
    skeleton of all series x years is joined in.

    With ``gap_kind`` the result carries ``gap`` ('known', 'leading', 'interior',
    'trailing') and ``empty_series`` (the series has no known value at all).

    ``only_years`` limits the output to those years. Interpolation still uses the whole
    axis; only the generated rows are restricted, before they are produced.
    """
    keys = list(series_keys)
    if partition_by:  # before the axis is attached, which the rows need not carry through the shuffle
        cells = cells.repartition(*partition_by)
    if isinstance(axis, DataFrame):
        axis_keys = [c for c in axis.columns if c != "axis"]
        df = cells.join(F.broadcast(axis), axis_keys)
    else:
        years = sorted(set(int(y) for y in axis))
        df = cells.withColumn("axis", F.array(*[F.lit(y) for y in years]).cast("array<int>"))
    df = df.withColumn("_pos", F.array_position("axis", F.col(year_col)).cast("int")).filter(F.col("_pos") > 0)

    asc = Window.partitionBy(*keys).orderBy(year_col)
    known = F.when(
        F.col(value_col).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value_col).alias("v"))
    )
    series = ", ".join(f"`{k}`" for k in keys)
    df = df.withColumn("_known", known).select(
        *keys,
        "axis",
        "_pos",
        F.col(value_col).alias("_v"),
        F.lag("_pos").over(asc).alias("_prev_pos"),
        F.lead("_pos").over(asc).alias("_next_pos"),
        F.last("_known", ignorenulls=True).over(asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_k0"),
        F.expr(f"lead(_known) IGNORE NULLS OVER (PARTITION BY {series} ORDER BY `{year_col}`)").alias("_k1"),
    )
    # The first cell of a series also emits the axis positions before it; every cell
    # emits the positions up to the next cell (or the end of the axis).
    start = F.when(F.col("_prev_pos").isNull(), F.lit(1)).otherwise(F.col("_pos"))
    end = F.coalesce(F.col("_next_pos") - 1, F.size("axis"))
    positions = F.sequence(start, end)
    if only_years is not None:
        wanted = F.array(*[F.lit(int(y)) for y in sorted(set(only_years))])
        positions = F.filter(positions, lambda p: F.array_contains(wanted, F.element_at(F.col("axis"), p)))
    df = df.withColumn("_q", F.explode(positions))

    q, pos, v = F.col("_q"), F.col("_pos"), F.col("_v")
    here, before = q == pos, q < pos
    k0, k1 = F.col("_k0"), F.col("_k1")
    p0, v0, p1, v1 = F.col("_k0.p"), F.col("_k0.v"), F.col("_k1.p"), F.col("_k1.v")
    line = (v1 - v0) / (p1 - p0) * (q - p0) + v0
    null = F.lit(None).cast("double")
    value = (
        F.when(here & v.isNotNull(), v)
        .when(before | k0.isNull(), null)
        .when(k1.isNull(), v0)
        .otherwise(line)
    )
    out = [*keys, F.element_at("axis", q).alias(year_col), value.alias(value_col)]
    if gap_kind:
        has_prev = ~before & k0.isNotNull()
        has_next = F.when(before, v.isNotNull() | k1.isNotNull()).otherwise(k1.isNotNull())
        kind = (
            F.when(here & v.isNotNull(), F.lit("known"))
            .when(~has_prev, F.lit("leading"))
            .when(~has_next, F.lit("trailing"))
            .otherwise(F.lit("interior"))
        )
        out += [kind.alias("gap"), (k0.isNull() & k1.isNull()).alias("empty_series")]
    return df.select(*out)


def fill_one_year(
    cells: DataFrame, series_keys: Sequence[str], axes: DataFrame, wanted: Mapping[str, tuple[int, Column, Column]],
    year_col: str = "year",
) -> DataFrame:
    """What ``interpolate`` gives for single years, from the nearest known values alone: no window, no sort.

    ``wanted`` names each result and gives its year, the column with the values and whether a cell belongs to it;
    ``axes`` has the axis keys and, under each result's name, its axis. Columns: series keys and a struct with ``value``
    per result, which is null if no cell of the series belongs to it or its axis lacks the year."""
    aggs, results, year = [], [], F.col(year_col)
    for name, (at, value, belongs) in wanted.items():
        before, after = (F.when(belongs & value.isNotNull() & side, year) for side in (year <= at, year > at))
        aggs += [
            F.max(before).alias(f"_{name}_y0"), F.max_by(value, before).alias(f"_{name}_v0"),
            F.min(after).alias(f"_{name}_y1"), F.min_by(value, after).alias(f"_{name}_v1"), F.max(belongs).alias(f"_{name}_any"),
        ]
        y0, v0, y1, v1 = (F.col(f"_{name}_{c}") for c in ("y0", "v0", "y1", "v1"))
        q, p0, p1 = (F.array_position(name, y).cast("int") for y in (F.lit(at), y0, y1))
        line = (v1 - v0) / (p1 - p0) * (q - p0) + v0
        filled = F.when((y0 == at) | y1.isNull(), v0).when(y0.isNotNull(), line)
        results.append(F.when(F.col(f"_{name}_any") & (q > 0), F.struct(filled.alias("value"))).alias(name))
    axis_keys = [c for c in axes.columns if c not in wanted]
    return cells.groupBy(*series_keys).agg(*aggs).join(F.broadcast(axes), axis_keys).select(*series_keys, *results)


def check_years_on_axis(years: Iterable[int], axis_years: Iterable[int], what: str) -> list[int]:
    """Distinct requested years in ascending order; ValueError if one is not on the axis."""
    wanted = sorted(set(int(y) for y in years))
    on_axis = set(axis_years)
    missing = [y for y in wanted if y not in on_axis]
    if missing:
        raise ValueError(f"years {missing} are not on the axis of {what}")
    return wanted


def drop_empty_series(panel: DataFrame, series_keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Drop a series only when all its rows are null; the rows of other series all stay.

    Counted with a window over the series keys, so a panel already partitioned by
    economy is not shuffled again.
    """
    w = Window.partitionBy(*series_keys)
    return panel.withColumn("_n", F.count(value_col).over(w)).filter(F.col("_n") > 0).drop("_n")


def long_to_wide(
    panel: DataFrame, keys: Sequence[str], years: Sequence[int], prefix: str = "y", value_col: str = "value"
) -> DataFrame:
    """One row per key with one column per year, in the given order (null when absent)."""
    aggs = [F.max(F.when(F.col("year") == y, F.col(value_col))).alias(f"{prefix}{y}") for y in years]
    return panel.groupBy(*keys).agg(*aggs)


def series_points(
    known: DataFrame, axis: DataFrame, series_keys: Sequence[str] = ("indicator", "economy"), year_col: str = "year",
    value_col: str = "value",
) -> DataFrame:
    """One row per series with its known values in order: series keys and ``points``, an array of axis position p and value v.

    ``known`` holds the non-null values, at most one per series key and year; ``axis`` is as in ``interpolate``."""
    axis_keys = [c for c in axis.columns if c != "axis"]
    place = F.array_position("axis", F.col(year_col)).cast("int")
    placed = known.join(F.broadcast(axis), axis_keys).select(*series_keys, F.struct(place.alias("p"), F.col(value_col).alias("v")).alias("_point"))
    return placed.groupBy(*series_keys).agg(F.array_sort(F.collect_list("_point")).alias("points"))


def hidden_value_errors(points: DataFrame, keys: Sequence[str] = ("indicator",)) -> DataFrame:
    """Estimate known values as if they were gaps, and tell how far off each estimate is.

    ``points`` is as ``series_points`` gives it. 'interpolated' hides each value between two others, which then estimate
    it; ``steps`` is the distance of those two. 'carried' lets every value stand for each later one of its series;
    ``steps`` is how far it was carried. Values of 0 are not tested, since their relative error is undefined.
    Columns: ``keys``, kind, steps, error.

    Rows multiply only within a series, which has at most one value per year of its axis."""
    p, v = F.col("_x.p"), F.col("_x.v")
    each = points.select(*keys, "points", F.posexplode("points").alias("_i", "_x")).filter(v != 0)

    def errors(rows, kind, steps, estimate):
        return rows.select(*keys, F.lit(kind).alias("kind"), steps.alias("steps"), (F.abs(estimate - v) / F.abs(v)).alias("error"))

    a, b = F.get("points", F.col("_i") - 1), F.get("points", F.col("_i") + 1)
    between = each.select(*keys, "_x", a.alias("_a"), b.alias("_b")).filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    steps = F.col("_b.p") - F.col("_a.p")
    line = (F.col("_b.v") - F.col("_a.v")) / steps * (p - F.col("_a.p")) + F.col("_a.v")
    earlier = each.select(*keys, "_x", F.explode(F.slice("points", F.lit(1), F.col("_i"))).alias("_e"))
    return errors(between, "interpolated", steps, line).unionByName(errors(earlier, "carried", p - F.col("_e.p"), F.col("_e.v")))
