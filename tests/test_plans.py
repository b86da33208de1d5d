"""Physical plan checks: pushdown, partitioning reuse, group limits, no Python workers."""

import os
import re

import pytest
from pyspark.sql import functions as F

from panelflow import config
from panelflow.operators import common, impute
from panelflow.plans import jobs, runs, tables
from panelflow.plans.accounts import Accounts
from panelflow.plans.tables import Tables
from panelflow.sources import results


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_indicator_filter_and_columns_reach_the_scan(spark, root):
    t = Tables(spark, root)
    plan = t.panel(["NY.GDP.MKTP.CD"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(indicator" in plan or "PushedFilters: [IsNotNull(indicator), EqualTo(indicator" in plan
    assert "obs_status" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_accounts_plan_has_no_python_and_one_panel_shuffle(spark, root):
    t = Tables(spark, root)
    eyt = Accounts(t, [2019]).economy_year
    plan = eyt._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # The panel is shuffled by economy once; the pivot by economy and year reuses it.
    assert plan.count("hashpartitioning(economy") >= 1


def test_top_k_uses_a_group_limit(spark, root):
    df = jobs.top_contributors(spark, root, 2019, 3)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    counts = df.groupBy("flow", "side").count().agg(F.max("count")).first()[0]
    assert counts <= 3


def test_read_back_opens_only_the_wanted_partitions(spark, tmp_path):
    rows = [(v, y, "RemPaid", 1, "r", 1.0) for v in ("a", "b") for y in (2018, 2019)]
    results.write_partitions(spark.createDataFrame(rows, results.RESULT_SCHEMA), f"{tmp_path}/sheets")
    back = runs.read_pairs(spark, str(tmp_path), [(2019, "a")])
    filters = back._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert "= a" in filters and "= 2019" in filters
    assert [(r["version"], r["year"]) for r in back.collect()] == [("a", 2019)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gap_filling_shuffles_and_sorts_the_downloads_once(spark, root):
    plan = _plan(jobs.interpolate_linear(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_the_export_is_shuffled_as_wide_rows(spark, root):
    plan = _plan(jobs.bop_interpolate_all(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning")


def test_manual_figures_do_not_shuffle_the_panel(spark, root):
    # The downloads are shuffled once for the panel; every other shuffle is of the manual figures' economies alone.
    plan = _plan(jobs.apply_overrides(spark, root))
    assert "FullOuter" not in plan and "LeftOuter, BuildRight" in plan
    assert "economy#" in plan and plan.count("EqualTo(economy") + plan.count("In(economy") >= 1


def test_audit_reads_only_the_economies_with_manual_figures(spark, root):
    scans = [x for x in _plan(jobs.override_audit(spark, root)).split("FileScan parquet")[1:] if "period" in x.split("]")[0]]
    assert scans and all("In(economy" in x or "EqualTo(economy" in x for x in scans)


def test_past_states_come_from_one_shuffle_of_the_downloads(spark, root):
    t = Tables(spark, root)
    wanted = {"now": (None, 2019), "then": (jobs.DEFAULT_CUTOFF, 2019)}
    written = []

    def note(df, name="stage"):
        written.append(_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "cut_lineage", note)
        states = t.at(wanted, t.annual(config.RUN_INDICATORS))
    assert len(written) == 1 and written[0].count("Exchange hashpartitioning") == 1
    assert {r["year"] for s in states.values() for r in s.panel().select("year").distinct().collect()} == {2019}


def _parts(plan, *columns):
    """The numbers of parts into which a plan deals rows by these columns."""
    names = ", ".join(rf"{c}#\d+L?" for c in columns)
    return {int(n) for n in re.findall(rf"hashpartitioning\({names}, (\d+)\)", plan)}


def test_due_figures_are_dealt_to_more_tasks_as_they_grow(spark, root, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    found = _parts(_plan(jobs.manual_figures_due(spark, root)), "indicator", "economy")
    assert found and min(found) > 10


def test_hidden_donors_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    # Made-up donors of two years, a group in each.
    donors = spark.range(200).selectExpr("id % 2 as year", "string(id % 2) as grp", "string(id) as economy", "1D as weight", "double(id) as paid")
    written, store = {}, impute.cut_lineage

    def note(df, name="stage"):
        written[name] = _plan(df)
        return store(df, name)

    monkeypatch.setattr(impute, "cut_lineage", note)
    monkeypatch.setattr(common, "cut_lineage", note)
    assert impute.backtest(donors, ["paid"], ["year"], buckets=3).first()["tested"] == 100
    assert _parts(written["backtest"], "year", "grp", "_bucket") >= {20}
    assert "ASC NULLS FIRST, 20)" in written["values-in-order"]
