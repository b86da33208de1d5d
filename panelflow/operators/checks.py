"""Checks of the hand-kept mapping sheets, the run requests and the peer-group labels.

These list the rows that would silently change or lose totals, so they can be fixed
before a run. Codes compare exactly: case and white space matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mapping_validation(region_maps: DataFrame, region_sets: DataFrame) -> DataFrame:
    """Mapping rows that would change or lose totals in a roll-up.

    Issues per version: 'null_region' (row with a null region), 'not_in_set' (region
    absent from the version's set), 'repeated' (economy with more than one row; region
    null, count = its rows) and 'unknown_version' (version without set rows; once per
    economy). Columns: version, economy, issue, region, count.
    """
    maps = region_maps.select("version", "economy", "region")
    sets = region_sets.select("version", "region").distinct()
    known_versions = region_sets.select("version").distinct()
    null_region = maps.filter(F.col("region").isNull()).groupBy("version", "economy").agg(
        F.lit("null_region").alias("issue"), F.lit(None).cast("string").alias("region"), F.count(F.lit(1)).alias("count")
    )
    not_in_set = (
        maps.filter(F.col("region").isNotNull())
        .join(sets, ["version", "region"], "left_anti")
        .groupBy("version", "economy", "region")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("version", "economy", F.lit("not_in_set").alias("issue"), "region", "count")
    )
    per_economy = maps.groupBy("version", "economy").agg(F.count(F.lit(1)).alias("count"))
    repeated = per_economy.filter(F.col("count") > 1).select(
        "version", "economy", F.lit("repeated").alias("issue"), F.lit(None).cast("string").alias("region"), "count"
    )
    unknown = per_economy.join(known_versions, "version", "left_anti").select(
        "version", "economy", F.lit("unknown_version").alias("issue"), F.lit(None).cast("string").alias("region"), "count"
    )
    cols = ["version", "economy", "issue", "region", "count"]
    return null_region.select(*cols).unionByName(not_in_set).unionByName(repeated).unionByName(unknown)


def region_set_check(region_maps: DataFrame, region_sets: DataFrame) -> DataFrame:
    """Listed regions nobody maps to ('empty') and mapped regions missing from the set
    ('unlisted'). Columns: version, region, kind, ord, n_economies."""
    mapped = (
        region_maps.filter(F.col("region").isNotNull())
        .groupBy("version", "region")
        .agg(F.count_distinct("economy").alias("n_economies"))
    )
    sets = region_sets.select("version", "region", "ord")
    empty = sets.join(mapped, ["version", "region"], "left_anti").select(
        "version", "region", F.lit("empty").alias("kind"), "ord", F.lit(0).cast("long").alias("n_economies")
    )
    unlisted = mapped.join(sets, ["version", "region"], "left_anti").select(
        "version", "region", F.lit("unlisted").alias("kind"), F.lit(None).cast("int").alias("ord"), "n_economies"
    )
    return empty.unionByName(unlisted)


def request_validation(requests: DataFrame, versions: Sequence[str], run_years: Sequence[int]) -> DataFrame:
    """Status of each run request: 'unknown_version', 'year_off_axis', 'repeat' (an
    earlier request has the same year and version) or 'ok'. Exact text comparison.

    ``versions`` and ``run_years`` are the small lists of versions with set rows and
    of years every input covers. Columns: request_id, year, version, status.
    """
    earlier = Window.partitionBy("year", "version").orderBy("request_id")
    status = (
        F.when(~F.col("version").isin(list(versions)), F.lit("unknown_version"))
        .when(~F.col("year").isin([int(y) for y in run_years]), F.lit("year_off_axis"))
        .when(F.row_number().over(earlier) > 1, F.lit("repeat"))
        .otherwise(F.lit("ok"))
    )
    return requests.select("request_id", "year", "version", status.alias("status"))


def group_label_variants(donor_groups: DataFrame) -> DataFrame:
    """Group labels equal after trimming white space and lower-casing but written
    differently. Columns: canonical, label, economies (rows with that exact label)."""
    labels = donor_groups.filter(F.col("grp").isNotNull()).groupBy(F.col("grp").alias("label")).agg(
        F.count(F.lit(1)).alias("economies")
    )
    canonical = F.lower(F.regexp_replace("label", r"(?U)^\s+|\s+$", ""))
    labels = labels.withColumn("canonical", canonical)
    w = Window.partitionBy("canonical")
    return (
        labels.withColumn("_n", F.count(F.lit(1)).over(w))
        .filter(F.col("_n") > 1)
        .select("canonical", "label", "economies")
    )


def version_crosswalk(region_maps: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Each economy's sorted distinct regions in every listed version, side by side."""
    aggs = [
        F.array_sort(F.collect_set(F.when(F.col("version") == v, F.col("region")))).alias(v) for v in versions
    ]
    return region_maps.groupBy("economy").agg(*aggs)


def propose_regions(region_maps: DataFrame, region_sets: DataFrame, versions: Sequence[str]) -> DataFrame:
    """A region for every economy that a version's mapping leaves without a listed one.

    Economies that share a listed region with it in another version vote for the listed regions they have in this
    one, once for every such pair of regions. The region with most votes is proposed, ties going to the smallest
    code; without a vote it is null. Economies without a listed region in any version have no row.
    ``versions`` are those of ``region_sets``. Columns: version, economy, region, votes, share (of all votes cast).

    Votes are first counted per pair of regions, of which there are few, so economies are never paired up.
    """
    homes = region_maps.select("version", "economy", "region").distinct().join(
        region_sets.select("version", "region"), ["version", "region"], "left_semi"
    )
    here = homes.select("economy", F.col("version").alias("_other"), F.col("region").alias("_shared"))
    moves = here.join(homes, "economy").filter("version != _other").groupBy("_other", "_shared", "version", "region").agg(
        F.count(F.lit(1)).alias("votes")
    )
    every = F.array(*[F.lit(v) for v in versions]).cast("array<string>")
    missing = homes.groupBy("economy").agg(F.collect_set("version").alias("_mapped")).select(
        "economy", F.explode(F.array_except(every, "_mapped")).alias("version")
    )
    cast = (
        missing.join(here, "economy").join(moves, ["_other", "_shared", "version"])
        .groupBy("version", "economy", "region").agg(F.sum("votes").alias("votes"))
    )
    best = cast.groupBy("version", "economy").agg(
        F.min(F.struct((-F.col("votes")).alias("minus"), "region")).alias("_best"), F.sum("votes").alias("_all")
    )
    votes = F.coalesce(-F.col("_best.minus"), F.lit(0))
    return missing.join(best, ["version", "economy"], "left").select(
        "version", "economy", F.col("_best.region").alias("region"), votes.alias("votes"), (votes / F.col("_all")).alias("share")
    )
