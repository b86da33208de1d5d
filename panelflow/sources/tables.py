"""Scans of the raw input tables with declared schemas.

Every scan names its schema, so a changed export fails loudly instead of changing types.
Tables are read from ``<root>/<name>.parquet``; other formats can be passed to ``read_table``.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INDICATOR_OBS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("economy", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

DONOR_GROUPS = T.StructType(
    [
        T.StructField("economy", T.StringType()),
        T.StructField("grp", T.StringType()),
        T.StructField("longname", T.StringType()),
    ]
)

REGION_MAPS = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("economy", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("longname", T.StringType()),
    ]
)

REGION_SETS = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

OVERRIDES = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("economy", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("version", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

BATCH_ARRIVALS = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Descriptive columns of the wide balance-of-payments export; year columns are found by name.
BOP_META = ("series_code", "indicator_name", "country_name", "unit", "unit_scale")
_YEAR_COLUMN = re.compile(r"^(?:yr|YR)?([0-9]+)$", re.ASCII)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table with a declared schema (Parquet by default; CSV needs a header)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(table_path(root, name, fmt))


def read_indicator_obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicator_obs", INDICATOR_OBS)


def read_donor_groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "donor_groups", DONOR_GROUPS)


def read_region_maps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_maps", REGION_MAPS)


def read_region_sets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_sets", REGION_SETS)


def read_overrides(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "overrides", OVERRIDES)


def read_run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests", RUN_REQUESTS)


def read_batch_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_arrivals", BATCH_ARRIVALS)


def year_columns(names: list[str]) -> dict[str, int]:
    """Map each year column name (digits only, after ``yr`` or ``YR`` if it begins so) to its year.

    Quarterly columns such as ``yr2023_q1`` and metadata columns are not year columns. Two
    columns for one year raise ValueError.
    """
    out = {}
    for name in names:
        m = _YEAR_COLUMN.match(name)
        if m:
            if int(m.group(1)) in out.values():
                raise ValueError(f"two columns for the year {m.group(1)}")
            out[name] = int(m.group(1))
    return out


def bop_schema(spark: SparkSession, root: str) -> tuple[T.StructType, dict[str, int]]:
    """Declared schema of the wide export: the descriptive columns as strings and every
    year column found in the file footer as double. Only footers are read."""
    names = spark.read.parquet(table_path(root, "bop_extract")).columns
    years = year_columns(names)
    fields = [T.StructField(c, T.StringType()) for c in BOP_META]
    fields += [T.StructField(c, T.DoubleType()) for c in sorted(years, key=years.get)]
    return T.StructType(fields), years


def read_bop_extract(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, int]]:
    """The wide export with declared schema, and its year columns (name -> year)."""
    schema, years = bop_schema(spark, root)
    return read_table(spark, root, "bop_extract", schema), years
