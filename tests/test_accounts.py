"""Ratio imputation, balancing, roll-ups and the whole accounts job on made-up tables."""

import csv
import math
import os
import random
import statistics
from datetime import timedelta

import pytest
from conftest import obs_rows, ts, write_tables
from pyspark.sql import functions as F

from panelflow.operators import balance, common, extract, impute, overrides, rollup
from panelflow.plans import jobs, runs
from panelflow.plans.accounts import FLOW_COLUMNS, Accounts
from panelflow.plans.tables import Tables
from panelflow.sources.tables import INDICATOR_OBS, OVERRIDES, REGION_MAPS, REGION_SETS, table_path

M = 1_000_000.0


def test_ratio_imputation(spark):
    # Made-up economies: (economy, grp, weight, value).
    groups = spark.createDataFrame(
        [("AAA", "G1"), ("BBB", "G1"), ("CCC", "G1"), ("DDD", "G2"), ("EEE", "G1"), ("FFF", "G1")],
        "economy string, grp string",
    )
    weights = spark.createDataFrame(
        [("AAA", 2019, 10.0), ("BBB", 2019, 30.0), ("CCC", 2019, 20.0), ("DDD", 2019, 5.0),
         ("EEE", 2019, None), ("FFF", 2019, 40.0), ("WLD", 2019, 1000.0)],
        "economy string, year int, weight double",
    )
    values = spark.createDataFrame(
        [("AAA", 2019, 100.0), ("BBB", 2019, 500.0), ("CCC", 2019, None), ("DDD", 2019, None),
         ("EEE", 2019, 999.0), ("WLD", 2019, 9999.0)],
        "economy string, year int, value double",
    )
    aligned = impute.align(weights, groups, values)
    ratios = impute.group_ratios(aligned, {"value": ["value"]})
    out = {r["economy"]: r["value"] for r in impute.apply_ratios(aligned, ratios, ["value"]).collect()}
    assert out == {"AAA": 100.0, "BBB": 500.0, "CCC": 300.0, "DDD": None, "FFF": 600.0}


def test_ratio_imputation_is_unchanged_by_weight_scale(spark):
    groups = spark.createDataFrame([("A", "G"), ("B", "G"), ("C", "G")], "economy string, grp string")
    vals = spark.createDataFrame([("A", 1, 3.0), ("B", 1, 7.0), ("C", 1, None)], "economy string, year int, value double")
    res = []
    for c in (1.0, 1000.0):
        w = spark.createDataFrame([("A", 1, 2.0 * c), ("B", 1, 5.0 * c), ("C", 1, 4.0 * c)], "economy string, year int, weight double")
        al = impute.align(w, groups, vals)
        r = impute.apply_ratios(al, impute.group_ratios(al, {"value": ["value"]}), ["value"])
        res.append({x["economy"]: x["value"] for x in r.collect()})
    assert res[0] == pytest.approx(res[1])


def test_paired_imputation_balancing_and_clipping(spark):
    # Made-up flow: (economy, grp, weight, paid, rec).
    rows = [
        ("AAA", "G1", 10.0, 20.0, 10.0), ("BBB", "G1", 30.0, 60.0, 30.0), ("CCC", "G1", 20.0, 100.0, None),
        ("DDD", "G1", 10.0, None, None), ("EEE", "G2", 10.0, -40.0, None), ("FFF", "G2", 10.0, None, 10.0),
    ]
    df = spark.createDataFrame(rows, "economy string, grp string, gdp double, f_paid double, f_rec double").withColumn("year", F.lit(2019))
    pairs = {"f": ("f_paid", "f_rec")}
    ratios = impute.group_ratios(df, {"f": ["f_paid", "f_rec"]}, weight="gdp")
    filled = impute.apply_ratios(df, ratios, ["f_paid", "f_rec"], weight="gdp")
    totals = balance.flow_totals(filled, pairs)
    t = totals.collect()[0]
    assert (t["total_paid_f"], t["total_rec_f"], t["scale_f"]) == (160.0, 80.0, 2.0)
    final = balance.clip(balance.balance(filled, totals, pairs), ["f_paid", "f_rec"])
    got = {r["economy"]: (r["f_paid"], r["f_rec"]) for r in final.collect()}
    assert got == {
        "AAA": (15.0, 15.0), "BBB": (45.0, 45.0), "CCC": (75.0, 30.0),
        "DDD": (15.0, 15.0), "EEE": (0.0, None), "FFF": (None, 15.0),
    }


def test_rollup_conforms_to_the_set(spark):
    values = spark.createDataFrame(
        [("AAA", 2019, 1.5e6), ("BBB", 2019, 2.5e6), ("CCC", 2019, None), ("DDD", 2019, 7e6), ("EEE", 2019, 3e6)],
        "economy string, year int, value double",
    )
    maps = spark.createDataFrame(
        [("v1", "AAA", "r1", None), ("v1", "BBB", "r1", None), ("v1", "CCC", "r2", None), ("v1", "DDD", "r9", None)],
        "version string, economy string, region string, longname string",
    )
    sets = spark.createDataFrame([("v1", 1, "r3", None), ("v1", 2, "r1", None), ("v1", 3, "r2", None)],
                                 "version string, ord int, region string, description string")
    out = rollup.rollup(values, maps, sets, ["value"], ["v1"], ["year"], [(2019,)]).orderBy("ord").collect()
    assert [(r["region"], r["value"]) for r in out] == [("r3", 0.0), ("r1", 4.0), ("r2", 0.0)]


def test_double_mapping_counts_twice(spark):
    values = spark.createDataFrame([("AAA", 2019, 1e6)], "economy string, year int, value double")
    maps = spark.createDataFrame([("v1", "AAA", "r1", None), ("v1", "AAA", "r1", None), ("v1", "AAA", None, None)],
                                 "version string, economy string, region string, longname string")
    sets = spark.createDataFrame([("v1", 1, "r1", None)], "version string, ord int, region string, description string")
    out = rollup.rollup(values, maps, sets, ["value"], ["v1"], ["year"], [(2019,)]).collect()
    assert out[0]["value"] == 2.0


BOP_SCHEMA = ("series_code string, indicator_name string, country_name string, unit string, unit_scale string, "
              "yr2020 double, yr2018 double, yr2019 double, yr2017 double, yr2019_q1 double")


def _bop_rows():
    # Made-up export rows, year columns deliberately out of order.
    meta = ("Country", "US dollar", "Millions")
    return [
        ("AAA.DB_T.D1.USD.A", "Compensation of employees", *meta, 4.0, 2.0, None, 1.0, 99.0),
        ("AAA.CD_T.D1.USD.A", "Compensation of employees", *meta, None, 5.0, None, 3.0, None),
        ("AAA.CD_T.D1.USD.A", "Compensation of employees", *meta, None, 5.0, None, 3.0, None),
        ("BBB.DB_T.D1.USD.A", "Compensation of employees", *meta, 8.0, None, None, None, None),
        ("CCC.DB_T.X.USD.A", "Other", *meta, 1.0, 1.0, 1.0, None, None),
        ("DDD.DB_T.D1.USD", "Compensation of employees", *meta, 1.0, 1.0, 1.0, None, None),
    ]


def test_bop_extract(spark, folder):
    write_tables(spark, folder, bop_extract=(BOP_SCHEMA, _bop_rows()))
    t = Tables(spark, folder)
    assert t.bop_years == [2017, 2018, 2019, 2020]
    long = t.bop_long()
    assert long.count() == 5 * 4
    parts = {r["series_code"]: (r["economy"], r["side"], r["freq"]) for r in long.collect()}
    assert parts["DDD.DB_T.D1.USD"] == ("DDD", "DB_T", None)
    paid = extract.bop_side_extract(t.bop_filled(), t.bop_years, "Compensation of employees", "DB_T", [2019])
    assert [(r["economy"], r["value"]) for r in paid.collect()] == [("AAA", 3e6)]
    rec = extract.bop_side_extract(t.bop_filled(), t.bop_years, "Compensation of employees", "CD_T", [2019])
    assert [(r["economy"], r["value"]) for r in rec.collect()] == [("AAA", 5e6)]
    with pytest.raises(ValueError):
        extract.bop_side_extract(t.bop_filled(), t.bop_years, "Compensation of employees", "DB_T", [2021])


def _pipeline_tables(spark, folder):
    """A made-up world of two economies in one group and one economy known only from
    manual figures, over the years 2017-2020; money in millions x 1e6."""
    pop = {"AAA": [10, 10, 10, 10], "BBB": [30, 30, 30, 30]}
    gdp = {"AAA": [100 * M] * 4, "BBB": [None] * 4}
    obs = obs_rows(pop, "SP.POP.TOTL", start_year=2017) + obs_rows(gdp, "NY.GDP.MKTP.CD", start_year=2017)
    obs += obs_rows({"AAA": [None, None, 10 * M, None], "BBB": [None, None, 2 * M, None]}, "BM.GSR.FCTY.CD", start_year=2017)
    obs += obs_rows({"AAA": [None, None, 2 * M, None], "BBB": [None, None, 10 * M, None]}, "BX.GSR.FCTY.CD", start_year=2017)
    obs += obs_rows({"AAA": [None, 2 * M, None, 6 * M], "BBB": [None] * 4}, "BM.TRF.PWKR.CD.DT", start_year=2017)
    obs += obs_rows({"AAA": [2 * M, None, None, None], "BBB": [None] * 4}, "BX.TRF.PWKR.CD.DT", start_year=2017)
    obs += obs_rows({"AAA": [None, None, 6 * M, None], "BBB": [None] * 4}, "DC.ODA.TOTL.CD", start_year=2017)
    obs += obs_rows({"AAA": [None] * 4, "BBB": [None, None, 2 * M, None]}, "DT.ODA.ODAT.CD", start_year=2017)
    meta = ("Country", "US dollar", "Millions")
    bop = [
        ("AAA.DB_T.D1.USD.A", "Compensation of employees", *meta, None, None, 1.0, None),
        ("AAA.CD_T.D1.USD.A", "Compensation of employees", *meta, None, None, 3.0, None),
    ]
    bop_schema = ("series_code string, indicator_name string, country_name string, unit string, unit_scale string, "
                  "yr2017 double, yr2018 double, yr2019 double, yr2020 double")
    overrides = [
        ("NY.GDP.MKTP.CD", "TWN", 2019, 500_000_000_000.0, ts(5)),
        ("SP.POP.TOTL", "TWN", 2019, 20_000_000.0, ts(5)),
    ]
    groups = [("AAA", "G1", None), ("BBB", "G1", None), ("TWN", "G2", None)]
    maps = [(v, e, r, None) for v in ("v1", "v2") for e, r in (("AAA", "ra"), ("BBB", "rb"), ("TWN", "twn"))]
    sets = [(v, o, r, None) for v in ("v1", "v2") for o, r in ((1, "rb"), (2, "twn"), (3, "ra"), (4, "rx"))]
    requests = [(1, 2019, "v1", ts(9)), (2, 2019, "v1", ts(9)), (3, 2019, "v3", ts(9)), (4, 2016, "v1", ts(9))]
    return write_tables(
        spark, folder, indicator_obs=obs, bop_extract=(bop_schema, bop), overrides=overrides,
        donor_groups=groups, region_maps=maps, region_sets=sets, run_requests=requests,
    )


EXPECTED_SHEETS = {
    # region: RemPaid, RemRec, InvPaid, InvRec, AidPaid, AidRec (millions)
    "rb": (9, 9, -4, 4, 0, 4),
    "twn": (0, 0, 0, 0, 0, 0),
    "ra": (3, 3, 8, 0, 4, 0),
    "rx": (0, 0, 0, 0, 0, 0),
}


def test_whole_pipeline(spark, folder):
    root = _pipeline_tables(spark, folder)
    out = runs.flow_accounts(spark, root, 2019, "v1", out=f"{folder}/out")
    rows = out.collect()
    assert len(rows) == 24
    got = {}
    for r in rows:
        got.setdefault(r["region"], {})[r["sheet"]] = r["value"]
    for region, vals in EXPECTED_SHEETS.items():
        assert [got[region][s] for s in ("RemPaid", "RemRec", "InvPaid", "InvRec", "AidPaid", "AidRec")] == pytest.approx(vals)
    order = sorted({(r["ord"], r["region"]) for r in rows})
    assert [r for _, r in order] == ["rb", "twn", "ra", "rx"]
    scales = {r["flow"]: r["scale"] for r in jobs.flow_imbalance(spark, root, 2019).collect()}
    assert scales == pytest.approx({"comp": 1 / 3, "pi": 1.0, "rem": 2.0, "aid": 3.0})


def test_invalid_pairs_fail_before_writing(spark, folder):
    root = _pipeline_tables(spark, folder)
    with pytest.raises(ValueError):
        runs.flow_accounts(spark, root, 2016, "v1", out=f"{folder}/out")
    with pytest.raises(ValueError):
        runs.flow_accounts(spark, root, 2019, "v3", out=f"{folder}/out")


def test_rewrite_replaces_only_its_pair(spark, folder):
    root = _pipeline_tables(spark, folder)
    out = runs.result_write(spark, root, pairs=((2019, "v1"), (2018, "v2"), (2019, "v2")), out=f"{folder}/res")
    keys = [(r["version"], r["year"], r["sheet"], r["region"]) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 3 * 24


def test_batch_reports_rejects_and_resumes(spark, folder):
    root = _pipeline_tables(spark, folder)
    target = f"{folder}/batch"
    first = runs.flow_accounts_batch(spark, root, out=target)
    assert {(r["version"], r["year"]) for r in first.collect()} == {("v1", 2019)}
    rejected = {r["request_id"]: r["status"] for r in spark.read.parquet(f"{target}/rejected").collect()}
    assert rejected == {2: "repeat", 3: "unknown_version", 4: "year_off_axis"}
    before = sorted(map(tuple, first.collect()))
    again = runs.flow_accounts_batch(spark, root, out=target)
    assert sorted(map(tuple, again.collect())) == before


def test_multi_year_equals_single_years(spark, folder):
    root = _pipeline_tables(spark, folder)
    t = Tables(spark, root)
    both = Accounts(t, [2018, 2019]).final.select("economy", "year", *FLOW_COLUMNS)
    one = Accounts(t, [2019]).final.select("economy", "year", *FLOW_COLUMNS)
    a = sorted(map(tuple, both.filter(F.col("year") == 2019).collect()))
    b = sorted(map(tuple, one.collect()))
    assert a == b


def test_balance_until_equal_laws(spark, folder):
    root = _pipeline_tables(spark, folder)
    out = jobs.balance_until_equal(spark, root, 2019).collect()
    by_flow = {}
    for r in out:
        assert (r["paid"] is None or r["paid"] >= 0) and (r["rec"] is None or r["rec"] >= 0)
        p, q = by_flow.get(r["flow"], (0.0, 0.0))
        by_flow[r["flow"]] = (p + (r["paid"] or 0.0), q + (r["rec"] or 0.0))
    for p, q in by_flow.values():
        assert p == pytest.approx(q, rel=1e-9)


def test_bridge_shares_by_hand(spark):
    # Made-up economies: A moves whole, B belongs to two new regions, C has none, D has no figure.
    gdp = spark.createDataFrame([("A", 6.0), ("B", 2.0), ("C", 2.0), ("D", None)], "economy string, gdp double")
    maps = [("old", e, "x", None) for e in "ABCD"] + [("old", "A", "x", None), ("new", "A", "p", None),
            ("new", "B", "p", None), ("new", "B", "q", None), ("new", "C", "unlisted", None)]
    sets = [("old", 1, "x", None), ("new", 1, "p", None), ("new", 2, "q", None)]
    rows = rollup.bridge(gdp, spark.createDataFrame(maps, REGION_MAPS), spark.createDataFrame(sets, REGION_SETS), ["new", "old"])
    got = {(r["from_region"], r["to_region"]): (r["economies"], r["gdp"], round(r["share"], 6)) for r in rows.collect()}
    assert got == {("x", "p"): (2, 8.0, 0.666667), ("x", "q"): (1, 2.0, 0.166667), ("x", None): (1, 2.0, 0.166667),
                   ("p", "x"): (2, 8.0, 1.0), ("q", "x"): (1, 2.0, 1.0)}


def test_overrides_replace_insert_and_supersede(spark):
    panel = spark.createDataFrame([("GDP", "A", 2019, 1.0), ("GDP", "B", 2019, None)], "indicator string, economy string, year int, value double")
    entries = [("GDP", "A", 2019, 5.0, ts(1)), ("GDP", "A", 2019, 4.0, ts(2)), ("GDP", "C", 2019, 7.0, ts(1))]
    manual = overrides.effective_overrides(spark.createDataFrame(entries, OVERRIDES))
    result = overrides.apply_overrides(panel, manual)
    assert sorted((r["economy"], r["value"], r["source"]) for r in result.collect()) == [
        ("A", 4.0, "override"), ("B", None, "data"), ("C", 7.0, "override")]


def test_ratio_quantiles_stay_within_their_rank_bounds(spark, folder):
    # Made-up economies whose GDP per person runs from 1 to 200.
    names = [f"E{i:03d}" for i in range(1, 201)]
    rows = obs_rows({e: [2.0] for e in names}, "SP.POP.TOTL")
    rows += obs_rows({e: [2.0 * i] for i, e in enumerate(names, 1)}, "NY.GDP.MKTP.CD")
    write_tables(spark, folder, indicator_obs=rows, donor_groups=[(e, "G", None) for e in names])
    for accuracy in (100_000, 50):
        (r,) = jobs.approx_ratio_quantiles(spark, folder, accuracy).collect()
        slack = 200 / accuracy + 1
        assert r["donors"] == 200
        assert all(abs(r[c] - want) <= slack for c, want in (("q10", 20), ("q50", 100), ("q90", 180)))


def test_groups_without_a_positive_population_keep_their_row(spark, folder):
    rows = obs_rows({"AAA": [0.0], "BBB": [-1.0]}, "SP.POP.TOTL") + obs_rows({"AAA": [5.0], "BBB": [6.0]}, "NY.GDP.MKTP.CD")
    write_tables(spark, folder, indicator_obs=rows, donor_groups=[("AAA", "G", None), ("BBB", "G", None)])
    (r,) = jobs.approx_ratio_quantiles(spark, folder).collect()
    assert (r["donors"], r["q10"], r["q50"], r["q90"]) == (0, None, None, None)


def test_a_batch_without_a_valid_request_gives_no_rows(spark, folder):
    root = write_tables(spark, folder, run_requests=[(1, 2019, "v9", ts(1))])
    assert runs.flow_accounts_batch(spark, root, out=f"{folder}/batch").count() == 0
    assert spark.read.parquet(f"{folder}/batch/rejected").count() == 1


@pytest.mark.parametrize("buckets", [1, 3])
def test_sums_of_others_keep_small_members_beside_a_giant(spark, buckets):
    # Made-up group: one member is so large that subtracting it again would lose all others.
    values = {"giant": 1e18, **{f"E{i}": 0.1 * i for i in range(1, 9)}}
    rows = spark.createDataFrame([("G", e, v) for e, v in values.items()] + [("H", "alone", 2.0)], "grp string, economy string, v double")
    got = {r["economy"]: r["rest_v"] for r in impute.sums_of_others(rows, ["grp"], ["v"], "economy", buckets).collect()}
    want = {e: math.fsum(v for o, v in values.items() if o != e) for e in values}
    assert got == pytest.approx({**want, "alone": 0.0}, rel=1e-12)


def test_exact_medians(spark):
    rnd = random.Random(1)
    groups = {"odd": [3.0, 1.0, 2.0], "even": [4.0, 1.0], "one": [7.0], "ties": [5.0] * 400 + [9.0] * 401,
              "many": [rnd.random() for _ in range(1000)]}
    rows = [(g, v, str(i)) for g, values in groups.items() for i, v in enumerate(values)]
    found = common.exact_medians(spark.createDataFrame(rows, "g string, v double, id string").repartition(3), ["g"], "v", "id")
    assert {r["g"]: r["median"] for r in found.collect()} == {g: statistics.median(v) for g, v in groups.items()}


def test_backtest_by_hand(spark):
    # Made-up donors (economy, group, weight, paid, rec). In G the estimates of paid are 1 * 8/4, 3 * 7/2 and 1 * 3/4.
    donors = [("A", "G", 1.0, 1.0, 0.0), ("B", "G", 3.0, 2.0, 0.0), ("C", "G", 1.0, 6.0, 0.0), ("D", "alone", 1.0, 1.0, 1.0),
              ("E", "zero", 1.0, 1.0, 1.0), ("F", "zero", 0.0, 1.0, 1.0)]
    rows = spark.createDataFrame(donors, "economy string, grp string, weight double, paid double, rec double").withColumn("year", F.lit(1))
    got = {(r["grp"], r["side"]): r[3:] for r in impute.backtest(rows, ["paid", "rec"], ["year"]).collect()}
    errors = [8 / 4 - 1, 3 * 7 / 2 - 2, 6 - 3 / 4]
    assert got[("G", "paid")] == pytest.approx((3, sum(errors), sum(errors) / 9, sorted([errors[0], errors[1] / 2, errors[2] / 6])[1]))
    assert got[("G", "rec")] == (3, 0.0, None, None)
    assert got[("zero", "paid")] == (1, 1.0, 1.0, 1.0)  # only F has another donor with weight
    assert len(got) == 4


def test_revision_sees_only_what_was_there(spark, folder):
    """A made-up run whose paid primary income is corrected after the cutoff."""
    root = _pipeline_tables(spark, folder)
    after = jobs.accounts_revision(spark, root, 2019, "v1", cutoff=ts(20)).collect()
    assert len(after) == 24 and all(r["old_value"] == r["new_value"] and r["change"] == 0 for r in after)
    before = jobs.accounts_revision(spark, root, 2019, "v1", cutoff=ts(0) - timedelta(days=1)).collect()
    assert len(before) == 24 and all(r["old_value"] is None and r["change"] is None for r in before)
    later = obs_rows({"AAA": [None, None, 30 * M, None]}, "BM.GSR.FCTY.CD", batch=9, fetched=ts(15), start_year=2017)
    spark.createDataFrame(later, INDICATOR_OBS).write.mode("append").parquet(table_path(root, "indicator_obs"))
    now = {(r["sheet"], r["region"]): r["value"] for r in runs.flow_accounts(spark, root, 2019, "v1").collect()}
    changed = {(r["sheet"], r["region"]): r for r in jobs.accounts_revision(spark, root, 2019, "v1", cutoff=ts(10)).collect()}
    sheets = ("RemPaid", "RemRec", "InvPaid", "InvRec", "AidPaid", "AidRec")
    assert {k: r["new_value"] for k, r in changed.items()} == pytest.approx(now)
    assert {k: r["old_value"] for k, r in changed.items()} == pytest.approx(
        {(s, region): v for region, values in EXPECTED_SHEETS.items() for s, v in zip(sheets, values)})
    assert changed["InvPaid", "ra"]["change"] > 0


def test_traced_contributions_add_up(spark, folder):
    root = _pipeline_tables(spark, folder)
    rows = jobs.accounts_trace(spark, root, 2019, "v1").collect()
    sums = {}
    for r in rows:
        sums[r["sheet"], r["region"]] = sums.get((r["sheet"], r["region"]), 0.0) + r["contribution"]
    want = {(r["sheet"], r["region"]): r["value"] for r in runs.flow_accounts(spark, root, 2019, "v1").collect()}
    assert {k: sums.get(k, 0.0) for k in want} == pytest.approx(want)
    own = {(r["flow"], r["economy"]): r for r in rows if r["sheet"] == "InvPaid"}
    assert own["comp", "AAA"]["source_value"] == M and not own["comp", "AAA"]["imputed"]
    assert own["comp", "BBB"]["imputed"] and own["comp", "BBB"]["contribution"] < 0


def test_delimited_export_keeps_awkward_text(spark, folder):
    """Made-up export in two files whose columns stand in different orders."""
    awkward = ["", " outer ", 'say "hi"', '"', "a,b;c\td", "line\nbreak", "carriage\r\nreturn", "Žluťoučký 中文 \U0001f600", "\\", "\\n", "#x", "'", "null"]
    codes = [f"{text}.DB_T.D1.USD.A" for text in awkward]
    figures = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, 5e-324, None, 123456789.123456789, 0.0]
    os.mkdir(f"{folder}/export")
    for i, header in enumerate((["SERIES_CODE", "2020", "INDICATOR", "YR2019", "2023-Q1", "unit"], ["YR2019", "INDICATOR", "2020", "SERIES_CODE"])):
        with open(f"{folder}/export/{i}.csv", "w", newline="", encoding="utf-8-sig" if i else "utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(header)
            for n, code in list(enumerate(codes))[i::2]:
                row = {"SERIES_CODE": code, "INDICATOR": awkward[n], "2020": figures[n % 7], "YR2019": figures[(n + 1) % 7], "2023-Q1": 1}
                writer.writerow(["" if row.get(c) is None else repr(row[c]) if isinstance(row[c], float) else row[c] for c in header])
    got = {(r["series_code"], r["year"]): (r["indicator"], r["value"]) for r in jobs.bop_export_to_long(spark, f"{folder}/export").collect()}
    assert got == {(c, y): (awkward[n], figures[(n + (y == 2019)) % 7]) for n, c in enumerate(codes) for y in (2019, 2020)}
