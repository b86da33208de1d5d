"""Balancing paid against received flows, and clipping.

World payments of a flow should equal world receipts. With P the paid total and R the
received total, both sides are rescaled to meet at M = (P + R) / 2: paid values by M / P,
received values by M / R. Negative values are then clipped to zero, which can make the
totals differ again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions import clip_negative


def flow_totals(df: DataFrame, pairs: Mapping[str, tuple[str, str]], keys: Sequence[str] = ("year",)) -> DataFrame:
    """Per key: ``total_paid_<flow>`` and ``total_rec_<flow>`` (nulls skipped, 0 when none),
    with ``scale_<flow>`` = paid / received (null when received is 0).

    One aggregation computes every total; its result has one row per key.
    """
    aggs = []
    for flow, (paid, rec) in pairs.items():
        aggs.append(F.coalesce(F.sum(paid), F.lit(0.0)).alias(f"total_paid_{flow}"))
        aggs.append(F.coalesce(F.sum(rec), F.lit(0.0)).alias(f"total_rec_{flow}"))
    totals = df.groupBy(*keys).agg(*aggs)
    scales = [
        F.try_divide(F.col(f"total_paid_{f}"), F.col(f"total_rec_{f}")).alias(f"scale_{f}") for f in pairs
    ]
    return totals.select("*", *scales)


def balance(
    df: DataFrame,
    totals: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    keys: Sequence[str] = ("year",),
) -> DataFrame:
    """Rescale both sides of each flow to the midpoint of its totals.

    Known and imputed values are scaled alike; a factor is null when its total is 0,
    making those values null. ``totals`` has one row per key (see ``flow_totals``), so it
    is broadcast.
    """
    factors = []
    for flow in pairs:
        p, r = F.col(f"total_paid_{flow}"), F.col(f"total_rec_{flow}")
        mid = (p + r) / 2
        factors.append(F.try_divide(mid, p).alias(f"_fp_{flow}"))
        factors.append(F.try_divide(mid, r).alias(f"_fr_{flow}"))
    t = F.broadcast(totals.select(*keys, *factors))
    joined = df.join(t, list(keys), "left")
    scaled = []
    for flow, (paid, rec) in pairs.items():
        scaled.append((F.col(paid) * F.col(f"_fp_{flow}")).alias(paid))
        scaled.append((F.col(rec) * F.col(f"_fr_{flow}")).alias(rec))
    changed = {c for pair in pairs.values() for c in pair}
    others = [c for c in df.columns if c not in changed]
    return joined.select(*others, *scaled)


def clip(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set negative values of the given columns to 0; nulls stay null."""
    return df.select(*[clip_negative(c).alias(c) if c in columns else F.col(c) for c in df.columns])
