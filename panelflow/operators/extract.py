"""The wide balance-of-payments export: unpivot, split series codes, pick one item and side.

Each row of the export is one series, ``economy.side.item.currency.freq``, with one column
per year in millions. Year columns are found by name, so columns can come in any order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.config import MILLION
from panelflow.functions import nan_to_null, split_part
from panelflow.operators.series import check_years_on_axis, interpolate

CODE_PARTS = ("economy", "side", "item", "currency", "freq")


def split_series_code(df: DataFrame, code_col: str = "series_code") -> DataFrame:
    """Add the five parts of the code; missing parts are null, parts after the fifth ignored."""
    return df.select("*", *[split_part(code_col, i + 1).alias(name) for i, name in enumerate(CODE_PARTS)])


def bop_wide_to_long(bop_wide: DataFrame, year_cols: Mapping[str, int], parts: int | None = None) -> DataFrame:
    """One typed row per distinct series row and year column, null values included.

    Exact duplicate rows of the export count once. Values stay in millions as stored. The wide rows are dealt to
    ``parts`` tasks by series code, and the long rows stay so.
    Columns: series_code, indicator, economy, side, item, currency, freq, year, value.
    """
    names = sorted(year_cols, key=year_cols.get)
    by_year = [F.col(f"`{name}`").alias(str(year_cols[name])) for name in names]
    wide = bop_wide.select("series_code", "indicator_name", *by_year)
    wide = wide.repartition(parts, "series_code") if parts else wide.repartition("series_code")
    cells = [F.struct(F.lit(year_cols[n]).alias("year"), F.col(f"`{year_cols[n]}`").alias("raw")) for n in names]
    long = wide.distinct().select("series_code", F.col("indicator_name").alias("indicator"), F.inline(F.array(*cells))).select(
        "series_code", "indicator", "year", nan_to_null("raw").alias("value"))
    return split_series_code(long).select(
        "series_code", "indicator", *CODE_PARTS, "year", "value"
    )


def bop_interpolate_all(bop_long: DataFrame, years: Iterable[int]) -> DataFrame:
    """Gap-fill every series along the year columns (positions are year ranks), in units.

    Columns: series_code, indicator, economy, side, currency, freq, year, value.
    """
    keys = ["series_code", "indicator"]  # the other columns are parts of the code
    filled = split_series_code(interpolate(bop_long.select(*keys, "year", "value"), keys, list(years)))
    return filled.select(*keys, "economy", "side", "currency", "freq", "year", (F.col("value") * MILLION).alias("value"))


def check_one_series(
    bop_wide: DataFrame, item: str, sides: Iterable[str], currency: str = "USD", freq: str = "A"
) -> None:
    """Raise ValueError if an economy has two series for one side of an item, whatever they hold.

    Only the code and name columns are read."""
    series = split_series_code(bop_wide.select("series_code", "indicator_name")).filter(
        (F.col("indicator_name") == item)
        & F.col("side").isin(list(sides))
        & (F.col("currency") == currency)
        & (F.col("freq") == freq)
    )
    twice = (
        series.groupBy("economy", "side")
        .agg(F.min("series_code").alias("one"), F.max("series_code").alias("other"))
        .filter("one <> other")
        .first()
    )
    if twice:
        raise ValueError(f"two series for one economy and side: {twice['one']} and {twice['other']}")


def bop_sides_extract(
    bop_filled: DataFrame,
    year_axis: Iterable[int],
    item: str,
    sides: Iterable[str],
    years: Iterable[int],
    currency: str = "USD",
    freq: str = "A",
) -> DataFrame:
    """One item and one or more sides for listed years, gap-filled on all year columns
    before any year is chosen, in units.

    Per side, economies null in every listed year are dropped. A listed year without a
    year column raises ValueError. Each economy must have one series per side, which
    ``check_one_series`` makes sure of. Columns: economy, side, year, value.
    """
    wanted = check_years_on_axis(years, year_axis, "the balance-of-payments export")
    kept = bop_filled.filter(
        (F.col("indicator") == item)
        & F.col("side").isin(list(sides))
        & (F.col("currency") == currency)
        & (F.col("freq") == freq)
        & F.col("year").isin(wanted)
    )
    per_series = Window.partitionBy("economy", "side")
    known = kept.withColumn("_known", F.count("value").over(per_series)).filter(F.col("_known") > 0)
    return known.select("economy", "side", "year", "value")


def bop_side_extract(
    bop_filled: DataFrame,
    year_axis: Iterable[int],
    item: str,
    side: str,
    years: Iterable[int],
    currency: str = "USD",
    freq: str = "A",
) -> DataFrame:
    """``bop_sides_extract`` for a single side. Columns: economy, year, value."""
    out = bop_sides_extract(bop_filled, year_axis, item, [side], years, currency, freq)
    return out.select("economy", "year", "value")


def bop_duplicate_series(bop_wide: DataFrame) -> DataFrame:
    """Economies with more than one distinct series for one item and side.

    Columns: indicator, economy, side, n_series, codes (sorted ascending).
    """
    rows = split_series_code(bop_wide.select("series_code", "indicator_name").distinct())
    grouped = rows.groupBy("indicator_name", "economy", "side").agg(
        F.count_distinct("series_code").alias("n_series"),
        F.array_sort(F.collect_set("series_code")).alias("codes"),
    )
    return grouped.filter(F.col("n_series") > 1).select(
        F.col("indicator_name").alias("indicator"), "economy", "side", "n_series", "codes"
    )
