"""Column expressions shared by the operators. All are built-in Spark expressions."""

from panelflow.functions.columns import (
    annual_year,
    clip_negative,
    nan_to_null,
    safe_div,
    split_part,
)

__all__ = ["annual_year", "clip_negative", "nan_to_null", "safe_div", "split_part"]
