"""Roll economy values up into a mapping version's ordered list of regions.

Every mapping row counts: an economy mapped twice counts twice, and repeated rows count
again. Rows with a null region and unmapped economies contribute nothing; mapped regions
missing from the version's set are dropped; listed regions with no data show 0. Values
are published in millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.config import MILLION


def mapping_rows(region_maps: DataFrame, versions: Sequence[str] | None = None) -> DataFrame:
    """Mapping rows with a region, all repeats kept: version, economy, region."""
    m = region_maps.filter(F.col("region").isNotNull())
    if versions is not None:
        m = m.filter(F.col("version").isin(list(versions)))
    return m.select("version", "economy", "region")


def set_rows(region_sets: DataFrame, versions: Sequence[str] | None = None) -> DataFrame:
    """Region set rows: version, ord, region (one row per region of a version)."""
    s = region_sets
    if versions is not None:
        s = s.filter(F.col("version").isin(list(versions)))
    return s.select("version", "ord", "region")


def expand_sets(sets: DataFrame, keys: Sequence[str], combos: Sequence[tuple]) -> DataFrame:
    """Repeat every set row for each key combination (for instance each year), so each
    output slice lists all regions of its version. The combinations are a short literal
    list, generated per row rather than joined."""
    arr = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(keys, combo)]) for combo in combos])
    return sets.withColumn("_k", F.explode(arr)).select("version", *[F.col(f"_k.{k}").alias(k) for k in keys], "ord", "region")


def region_sums(
    values: DataFrame, maps: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("year",)
) -> DataFrame:
    """Sum each column over every mapping row of each economy, per version, key and region.

    The join fans an economy out to its mapping rows; the sum is partial-aggregated before
    its shuffle, so the output is only (versions x keys x regions) rows.
    """
    joined = values.join(maps, "economy")
    return joined.groupBy("version", *keys, "region").agg(*[F.sum(c).alias(c) for c in columns])


def conform(
    sums: DataFrame, sets_expanded: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("year",)
) -> DataFrame:
    """One row per set row and key: the sum in millions, or 0 when nothing contributes."""
    joined = sets_expanded.join(sums, ["version", *keys, "region"], "left")
    vals = [F.coalesce(F.col(c) / MILLION, F.lit(0.0)).alias(c) for c in columns]
    return joined.select("version", *keys, "ord", "region", *vals)


def rollup(
    values: DataFrame,
    region_maps: DataFrame,
    region_sets: DataFrame,
    columns: Sequence[str],
    versions: Sequence[str],
    keys: Sequence[str],
    combos: Sequence[tuple],
) -> DataFrame:
    """``region_sums`` then ``conform`` for the given versions and key combinations."""
    maps = mapping_rows(region_maps, versions)
    sets = expand_sets(set_rows(region_sets, versions), keys, combos)
    return conform(region_sums(values, maps, columns, keys), sets, columns, keys)


def stack(df: DataFrame, ids: Sequence[str], columns: Sequence[tuple[str, str]], name: str, value: str = "value") -> DataFrame:
    """Long form of wide columns: one row per id and (label, column)."""
    arr = F.array(*[F.struct(F.lit(label).alias(name), F.col(c).cast("double").alias(value)) for label, c in columns])
    return df.select(*ids, F.inline(arr))


def bridge(gdp: DataFrame, region_maps: DataFrame, region_sets: DataFrame, versions: Sequence[str]) -> DataFrame:
    """How each region of a version divides among the regions of every other version, by GDP.

    ``gdp`` has one row per economy; economies without a figure are left out. An economy counts with
    its full GDP in each listed region it maps to, and under a null ``to_region`` where the other
    version lists none for it. ``share`` is null where the region's GDP sums to 0.
    Columns: from_version, to_version, from_region, to_region, economies, gdp, share.
    """
    listed = set_rows(region_sets, versions).select("version", "region")
    homes = mapping_rows(region_maps, versions).distinct().join(listed, ["version", "region"], "left_semi")
    start = homes.select("economy", F.col("version").alias("from_version"), F.col("region").alias("from_region"))
    start = start.join(gdp.filter(F.col("gdp").isNotNull()).select("economy", "gdp"), "economy")
    start = start.withColumn("to_version", F.explode(F.array(*[F.lit(v) for v in versions])))
    end = homes.select("economy", F.col("version").alias("to_version"), F.col("region").alias("to_region"))
    joined = start.filter("from_version != to_version").join(end, ["economy", "to_version"], "left")
    sums = joined.groupBy("from_version", "to_version", "from_region", "to_region").agg(
        F.count(F.lit(1)).alias("economies"), F.sum("gdp").alias("gdp")
    )
    total = F.sum("gdp").over(Window.partitionBy("from_version", "to_version", "from_region"))
    return sums.withColumn("share", F.col("gdp") / F.nullif(total, F.lit(0.0)))
