"""Manually entered figures that replace or add cells of the gap-filled panel.

Overrides apply after interpolation, so they act as data for imputation but never as
interpolation anchors: neighbouring years are not re-interpolated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.operators.common import few_economies, of_economies

CELL = ["indicator", "economy", "year"]


def effective_overrides(overrides: DataFrame) -> DataFrame:
    """The entry that counts per cell: latest entered_at, ties broken by the greater value.

    Columns: indicator, economy, year, value, entered_at.
    """
    best = overrides.groupBy(*CELL).agg(F.max(F.struct("entered_at", "value")).alias("o"))
    return best.select(*CELL, "o.value", "o.entered_at")


def apply_overrides(panel: DataFrame, effective: DataFrame) -> DataFrame:
    """Replace panel cells that have an override and add override cells the panel lacks.

    Figures of a few economies are looked up without shuffling the panel; which of them it lacks is found among its
    rows of these economies. Those of many economies take one full join on the cell. Other panel columns pass
    through (null on added cells). Columns: indicator, economy, year, value, source ('override' or 'data'), extras.
    """
    extra = [c for c in panel.columns if c not in (*CELL, "value")]
    o = effective.select(*CELL, F.col("value").alias("_ov"))
    marked, names = panel.withColumn("_in_panel", F.lit(True)), few_economies(o)
    if names is None:
        joined = marked.join(o, CELL, "full")
    else:
        there = panel.filter(F.col("economy").isin(names)).select(*CELL)
        added = o.join(there, CELL, "left_anti")
        joined = marked.join(F.broadcast(o), CELL, "left").unionByName(added, allowMissingColumns=True)
    manual = F.col("_ov").isNotNull() | F.col("_in_panel").isNull()
    return joined.select(
        *CELL,
        F.coalesce("_ov", "value").alias("value"),
        F.when(manual, F.lit("override")).otherwise(F.lit("data")).alias("source"),
        *extra,
    )


def override_audit(overrides: DataFrame, effective: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per override entry: whether it counts, and what it replaced or added.

    Columns: indicator, economy, year, value, entered_at, effective, action ('insert' or
    'replace'), previous (the interpolated value replaced; null for inserts).
    """
    keys = effective.select(*CELL)
    hits = of_economies(panel, keys).join(keys, CELL, "left_semi").select(*CELL, F.col("value").alias("previous"), F.lit(True).alias("_hit"))
    eff = effective.select(*CELL, F.col("entered_at").alias("_e"), F.col("value").alias("_v"))
    rows = overrides.select(*CELL, "value", "entered_at").join(eff, CELL, "left").join(hits, CELL, "left")
    return rows.select(
        *CELL,
        "value",
        "entered_at",
        ((F.col("entered_at") == F.col("_e")) & (F.col("value") == F.col("_v"))).alias("effective"),
        F.when(F.col("_hit"), F.lit("replace")).otherwise(F.lit("insert")).alias("action"),
        F.when(F.col("_hit"), F.col("previous")).alias("previous"),
    )
