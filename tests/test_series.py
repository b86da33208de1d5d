"""Interpolation along a positional year axis, year selection and empty series."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelflow.operators import series


def _panel(spark, rows):
    rows = [(e, y, None if v is None else float(v)) for e, y, v in rows]
    return spark.createDataFrame(rows, "economy string, year int, value double")


def _fill(spark, rows, axis, **kw):
    out = series.interpolate(_panel(spark, rows), ["economy"], axis, **kw)
    return {(r["economy"], r["year"]): r["value"] for r in out.collect()}


def test_worked_case_interpolation(spark):
    # Made-up series over 2015-2020 (None is a gap).
    data = {
        "AAA": [None, 10, None, None, 40, None],
        "BBB": [None] * 6,
        "CCC": [None, None, None, None, None, 7],
        "DDD": [5, None, None, None, None, None],
    }
    rows = [(e, 2015 + i, v) for e, vs in data.items() for i, v in enumerate(vs)]
    got = _fill(spark, rows, range(2015, 2021))
    expected = {
        "AAA": [None, 10, 20, 30, 40, 40],
        "BBB": [None] * 6,
        "CCC": [None, None, None, None, None, 7],
        "DDD": [5, 5, 5, 5, 5, 5],
    }
    for e, vs in expected.items():
        assert [got[(e, 2015 + i)] for i in range(6)] == vs


def test_distance_counts_axis_positions_not_years(spark):
    got = _fill(spark, [("AAA", 2010, 0.0), ("AAA", 2020, 100.0)], [2010, 2011, 2020])
    assert got[("AAA", 2011)] == 50.0


def test_missing_rows_are_generated_as_gaps(spark):
    # Only two cells are delivered; every axis year gets a row.
    got = _fill(spark, [("AAA", 2016, 10.0), ("AAA", 2019, 40.0)], range(2015, 2021))
    assert [got[("AAA", y)] for y in range(2015, 2021)] == [None, 10, 20, 30, 40, 40]


def test_gap_kinds(spark):
    rows = [("AAA", 2015 + i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    rows += [("BBB", 2015 + i, None) for i in range(5)]
    out = series.interpolate(_panel(spark, rows), ["economy"], range(2015, 2020), gap_kind=True).collect()
    kinds = {(r["economy"], r["year"]): (r["gap"], r["empty_series"]) for r in out}
    assert [kinds[("AAA", y)][0] for y in range(2015, 2020)] == ["leading", "known", "interior", "known", "trailing"]
    assert all(kinds[("BBB", y)] == ("leading", True) for y in range(2015, 2020))


def test_only_years_keeps_full_axis_for_interpolation(spark):
    out = series.interpolate(
        _panel(spark, [("AAA", 2015, 0.0), ("AAA", 2019, 4.0)]), ["economy"], range(2015, 2020), only_years=[2017]
    ).collect()
    assert [(r["year"], r["value"]) for r in out] == [(2017, 2.0)]


def test_year_selection_and_empty_series(spark):
    rows = [("AAA", 2018, 1.0), ("AAA", 2019, None), ("BBB", 2018, None), ("BBB", 2019, None)]
    kept = series.drop_empty_series(_panel(spark, rows), ["economy"]).collect()
    assert sorted((r["economy"], r["year"]) for r in kept) == [("AAA", 2018), ("AAA", 2019)]
    with pytest.raises(ValueError):
        series.check_years_on_axis([1999], [2018, 2019], "test")


values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(values)
def test_idempotent_and_keeps_known_values(spark, vals):
    rows = [("AAA", 2000 + i, v) for i, v in enumerate(vals)]
    axis = range(2000, 2000 + len(vals))
    once = series.interpolate(_panel(spark, rows), ["economy"], axis)
    twice = series.interpolate(once, ["economy"], axis)
    a = {r["year"]: r["value"] for r in once.collect()}
    b = {r["year"]: r["value"] for r in twice.collect()}
    assert a == b
    for i, v in enumerate(vals):
        if v is not None:
            assert a[2000 + i] == v


def test_brute_force_agreement(spark):
    # Compare with a direct per-position computation of the interpolation rule.
    vals = [None, 3.0, None, None, -2.0, 0.0, None, 8.0, None, None]
    rows = [("AAA", 2000 + i, v) for i, v in enumerate(vals)]
    got = _fill(spark, rows, range(2000, 2010))
    for p, v in enumerate(vals):
        known = [(i, x) for i, x in enumerate(vals) if x is not None]
        before = [k for k in known if k[0] <= p]
        after = [k for k in known if k[0] >= p]
        if v is not None:
            want = v
        elif not before:
            want = None
        elif not after:
            want = before[-1][1]
        else:
            (p0, v0), (p1, v1) = before[-1], after[0]
            want = (v1 - v0) / (p1 - p0) * (p - p0) + v0
        assert got[("AAA", 2000 + p)] == pytest.approx(want) if want is not None else got[("AAA", 2000 + p)] is None


def test_plan_has_no_python_and_no_unbounded_following(spark):
    rows = [("AAA", 2015, 1.0), ("AAA", 2017, 3.0)]
    out = series.interpolate(_panel(spark, rows), ["economy"], range(2015, 2020))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "unboundedfollowing" not in plan.lower()
    assert out.filter(F.col("value").isNotNull()).count() == 5


def test_hidden_values_by_hand(spark):
    rows = [("GDP", "AAA", 2015, 10.0), ("GDP", "AAA", 2016, 40.0), ("GDP", "AAA", 2018, 40.0), ("GDP", "BBB", 2018, 0.0)]
    known = spark.createDataFrame(rows, "indicator string, economy string, year int, value double")
    axis = spark.createDataFrame([("GDP", [2015, 2016, 2018])], "indicator string, axis array<int>")
    points = series.series_points(known, axis)
    assert points.count() == 2  # a row per series, however many values it has
    got = sorted(tuple(r) for r in series.hidden_value_errors(points).collect())
    assert got == [("GDP", "carried", 1, 0.0), ("GDP", "carried", 1, 0.75), ("GDP", "carried", 2, 0.75), ("GDP", "interpolated", 2, 0.375)]
