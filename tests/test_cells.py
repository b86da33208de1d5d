"""Current cells, quarantine, duplicate and revision reports, and merging."""

import math
import os

import pytest
from conftest import ts
from pyspark.sql import functions as F

from panelflow.operators import cells
from panelflow.plans import merge
from panelflow.plans.merge import CellStore
from panelflow.sources import results
from panelflow.sources.tables import INDICATOR_OBS


def _obs(spark, rows):
    return spark.createDataFrame(rows, INDICATOR_OBS)


def _current(df):
    return {(r["indicator"], r["economy"], r["year"]): (r["value"], r["batch_id"]) for r in df.collect()}


# Made-up download rows: (batch, indicator, economy, period, value, status, fetched_at).
ROWS = [
    (1, "GDP", "AAA", "YR2019", 1.0, None, ts(0)),
    (2, "GDP", "AAA", "2019", 2.0, None, ts(1)),  # later fetch wins
    (3, "GDP", "AAA", "YR2019", None, None, ts(2)),  # a later empty cell makes it null
    (1, "GDP", "BBB", "YR2019", 5.0, None, ts(0)),
    (4, "GDP", "BBB", "YR2019", 6.0, None, ts(0)),  # same fetch time: larger batch wins
    (1, "GDP", "CCC", "YR2019", 7.0, None, ts(0)),
    (1, "GDP", "CCC", "YR2019", 7.0, None, ts(0)),  # exact repeat
    (1, "GDP", "CCC", "YR2019Q3", 9.0, None, ts(0)),  # quarter
    (1, "GDP", "DDD", "YR2019", float("nan"), None, ts(0)),  # NaN is null
    (1, "GDP", "EEE", "yr2019", 1.0, None, ts(0)),  # lower-case prefix is not annual
    (5, "GDP", "FFF", "YR2019", 3.0, None, ts(3)),
    (5, "GDP", "FFF", "YR2019", None, None, ts(3)),  # tie: the non-null value wins
]


def test_annual_rows_and_current_cells(spark):
    obs = _obs(spark, ROWS)
    annual = cells.annual_rows(obs)
    assert annual.count() + cells.non_annual_rows(obs).count() == obs.count()
    cur = _current(cells.current_cells(annual))
    assert cur[("GDP", "AAA", 2019)] == (None, 3)
    assert cur[("GDP", "BBB", 2019)] == (6.0, 4)
    assert cur[("GDP", "CCC", 2019)] == (7.0, 1)
    assert cur[("GDP", "DDD", 2019)] == (None, 1)
    assert cur[("GDP", "FFF", 2019)] == (3.0, 5)
    assert ("GDP", "EEE", 2019) not in cur


def test_current_cells_ignore_order_and_repeats(spark):
    shuffled = list(reversed(ROWS)) + ROWS[:3]
    a = _current(cells.current_cells(cells.annual_rows(_obs(spark, ROWS))))
    b = _current(cells.current_cells(cells.annual_rows(_obs(spark, shuffled).repartition(3))))
    assert a == b


def test_crowded_economies_are_reduced_before_they_meet(spark, monkeypatch):
    # Made-up rows: one economy comes with each of 50 batches.
    rows = ROWS + [(b, "POP", "WLD", "2019", float(b), None, ts(b % 7)) for b in range(50)]
    annual = cells.annual_rows(_obs(spark, rows))
    want = _current(cells.current_cells(annual))
    monkeypatch.setattr(cells, "CROWDED_ROWS", 20)
    spread = cells.spread_of(annual)
    assert spread.crowded == ("WLD",)
    assert _current(cells.current_cells(annual, spread)) == want
    dealt = cells.by_economy(annual, spread)
    assert dealt.filter("economy = 'WLD'").count() == 1


def test_quarantine_reasons(spark):
    q = cells.quarantine(_obs(spark, ROWS)).collect()
    reasons = sorted((r["economy"], r["reason"]) for r in q)
    assert reasons == [("CCC", "duplicate"), ("CCC", "period"), ("DDD", "nan"), ("EEE", "period")]


def test_heavily_repeated_row_is_listed_k_minus_one_times(spark):
    rows = [(1, "GDP", "AAA", "YR2019", 1.0, None, ts(0))] * 9000
    q = cells.quarantine(_obs(spark, rows))
    assert q.count() == 8999
    assert q.select("reason").distinct().collect()[0][0] == "duplicate"


def test_duplicate_fetch_report(spark):
    rows = ROWS + [ROWS[8], ROWS[8]]  # NaN rows repeat too
    rep = {r["batch_id"]: (r["rows"], r["distinct_rows"], r["repeated_rows"]) for r in cells.duplicate_fetch_report(_obs(spark, rows)).collect()}
    assert rep == {1: (9, 6, 3)}


def test_revision_summary(spark):
    rows = [
        (1, "GDP", "AAA", "2019", 10.0, None, ts(0)),
        (2, "GDP", "AAA", "2019", 15.0, None, ts(1)),
        (3, "GDP", "AAA", "2019", None, None, ts(2)),
        (1, "GDP", "BBB", "2019", 4.0, None, ts(0)),
    ]
    r = cells.revision_summary(cells.annual_rows(_obs(spark, rows))).collect()[0]
    assert (r["cells"], r["revised"]) == (2, 1)
    assert math.isclose(r["max_rel_change"], 0.5)


def test_merge_in_any_order_equals_current(spark, folder):
    obs = _obs(spark, ROWS)
    want = _current(cells.current_cells(cells.annual_rows(obs)))
    store = CellStore(spark, folder)
    for batches in ([5, 3], [1], [4, 2], [1]):
        store.merge(obs.filter(F.col("batch_id").isin(batches)))
    assert _current(store.read()) == want
    assert sorted(r[0] for r in store.merged_batches().collect()) == [1, 2, 3, 4, 5]


def test_stopped_merge_resumes_without_loss(spark, folder, monkeypatch):
    obs = _obs(spark, ROWS)
    want = _current(cells.current_cells(cells.annual_rows(obs)))
    CellStore(spark, folder).merge(obs.filter("batch_id <= 2"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(results, "append_rows", stop)  # the cells are written, the log is not
        with pytest.raises(KeyboardInterrupt):
            CellStore(spark, folder).merge(obs)
    CellStore(spark, folder).merge(obs)
    store = CellStore(spark, folder)
    assert _current(store.read()) == want
    assert sorted(r[0] for r in store.merged_batches().collect()) == [1, 2, 3, 4, 5]


def test_a_stop_between_writing_and_publishing_changes_nothing(spark, folder, monkeypatch):
    obs = _obs(spark, ROWS)
    want = _current(cells.current_cells(cells.annual_rows(obs)))
    store = CellStore(spark, folder)
    store.merge(obs.filter("batch_id <= 2"))
    before = _current(store.read())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store.versions, "publish", stop)  # the part is written, but nothing names it
        with pytest.raises(KeyboardInterrupt):
            store.merge(obs)
    assert _current(CellStore(spark, folder).read()) == before
    CellStore(spark, folder).merge(obs)
    assert _current(CellStore(spark, folder).read()) == want


def test_many_small_batches_rewrite_few_cells(spark, folder, monkeypatch):
    """Made-up batches of one cell each, every fifth one a revision of an earlier cell."""
    monkeypatch.setattr(merge, "FOLD", 3)
    written = []
    add = CellStore._add

    def count(self, current):
        part, rows = add(self, current)
        written.append(rows)
        return part, rows

    monkeypatch.setattr(CellStore, "_add", count)
    rows = [(i, "GDP", f"E{i if i % 5 else i // 2:02d}", "2019", float(i), None, ts(i // 2, i % 2)) for i in range(50)]
    store = CellStore(spark, folder)
    for i, row in enumerate(rows):
        store.upsert(cells.annual_rows(_obs(spark, [row])), epoch=i)
    assert _current(store.read()) == _current(cells.current_cells(cells.annual_rows(_obs(spark, rows))))
    assert sum(written) <= len(rows) * (2 + math.log(len(rows), 3))
    parts = store.versions.latest()["parts"]
    assert len(parts) <= 3 * math.log(len(rows), 3)
    assert set(parts) == {name for name in os.listdir(store.cells_path) if not name.startswith("_")}


def test_a_single_part_is_read_without_a_shuffle(spark, folder):
    store = CellStore(spark, folder)
    obs = _obs(spark, ROWS)
    store.merge(obs)
    assert "Exchange" not in store.read()._jdf.queryExecution().executedPlan().toString()
    assert _current(store.read()) == _current(cells.current_cells(cells.annual_rows(obs)))


def test_change_feed_tells_old_from_new(spark, folder):
    store = CellStore(spark, folder)
    store.upsert(cells.annual_rows(_obs(spark, [(1, "GDP", e, "2019", v, None, ts(5)) for e, v in (("AAA", 1.0), ("BBB", None), ("CCC", 3.0))])), 0)
    late = [(2, "GDP", "AAA", "2019", None, None, ts(6)), (2, "GDP", "BBB", "2019", 2.0, None, ts(6)),
            (2, "GDP", "CCC", "2019", 9.0, None, ts(1)), (2, "GDP", "DDD", "2019", 4.0, None, ts(1))]
    rows = cells.annual_rows(_obs(spark, late))
    merge_of_late = store.upsert(rows, 1)
    want = {("AAA", True, 1.0, None), ("BBB", True, None, 2.0), ("CCC", True, 3.0, 3.0), ("DDD", False, None, 4.0)}
    for again in (merge_of_late, store.upsert(rows, 1)):
        assert {(r["economy"], r["known"], r["old_value"], r["value"]) for r in store.changes(again).collect()} == want


def test_every_row_meets_one_range_of_batches(spark):
    obs = spark.createDataFrame([(b,) for b in (None, -3, 0, 1, 1, 8, 2**63 - 1)], "batch_id long")
    for rounds in (1, 2, 4):
        met = [obs.filter(r).count() for r in merge.batch_ranges(obs, rounds)]
        assert sum(met) == 7 and len(met) <= rounds
    assert len(merge.batch_ranges(obs.limit(0), 4)) == 1


def test_approx_distinct_within_bounds(spark):
    rows = [(1, "GDP", f"E{i:05d}", "2019", 1.0, None, ts(0)) for i in range(3000)]
    rows += [(1, "POP", f"E{i:05d}", "2019", 1.0, None, ts(0)) for i in range(7)]
    got = {r["indicator"]: r["economies"] for r in cells.approx_distinct_economies(cells.annual_rows(_obs(spark, rows))).collect()}
    assert abs(got["GDP"] - 3000) <= 150
    assert abs(got["POP"] - 7) <= 1


def test_scan_writes_quarantine_side_output(spark, folder):
    from conftest import write_tables

    from panelflow.plans import jobs

    write_tables(spark, folder, indicator_obs=ROWS)
    annual = jobs.scan_indicators(spark, folder, quarantine_out=f"{folder}/q")
    side = spark.read.parquet(f"{folder}/q")
    assert annual.count() + side.count() == len(ROWS)
    assert {r["reason"] for r in side.collect()} == {"period"}
