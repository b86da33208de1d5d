"""Streaming jobs over download files that arrive one after another."""

import os

import pytest
from conftest import obs_rows, ts, write_tables
from pyspark.sql import functions as F

from panelflow.operators import cells
from panelflow.plans.accounts import Accounts
from panelflow.plans.running import RunningAccounts
from panelflow.plans.tables import Tables
from panelflow.sources.tables import BATCH_ARRIVALS, INDICATOR_OBS, table_path
from panelflow.streaming import jobs as stream_jobs


def _current(df):
    return sorted((r["indicator"], r["economy"], r["year"], r["value"], r["batch_id"]) for r in df.collect())


def _arrivals(spark, folder):
    """Made-up downloads split into three files: a first fetch, a revision that empties
    one cell, and a late batch with an older fetch time."""
    first = obs_rows({"AAA": [1.0, 2.0], "BBB": [5.0, None]}, "GDP", batch=1, fetched=ts(1))
    first.append((1, "GDP", "AAA", "YR2015Q1", 9.0, None, ts(1)))
    revision = obs_rows({"AAA": [1.5, None]}, "GDP", batch=2, fetched=ts(5))
    late = obs_rows({"AAA": [7.0, 7.0], "CCC": [3.0, 4.0]}, "GDP", batch=3, fetched=ts(3))
    stream_dir = os.path.join(folder, "incoming")
    os.makedirs(stream_dir)
    return stream_dir, [first, revision, late]


def _deliver(spark, stream_dir, rows, i):
    # Each delivery is one more file in the folder the stream reads.
    spark.createDataFrame(rows, INDICATOR_OBS).coalesce(1).write.parquet(os.path.join(stream_dir, f"part{i}"))


def test_current_stream_with_restart_equals_batch(spark, folder, monkeypatch):
    stream_dir, deliveries = _arrivals(spark, folder)
    pattern = os.path.join(stream_dir, "*")
    monkeypatch.setattr(stream_jobs, "read_obs_stream", lambda s, d, max_files=None: s.readStream.schema(INDICATOR_OBS).parquet(pattern))
    out = os.path.join(folder, "out")
    _deliver(spark, stream_dir, deliveries[0], 0)
    stream_jobs.obs_current_stream(spark, folder, out=out)
    _deliver(spark, stream_dir, deliveries[1], 1)
    _deliver(spark, stream_dir, deliveries[2], 2)
    result = stream_jobs.obs_current_stream(spark, folder, out=out)  # restart from the checkpoint
    every = spark.createDataFrame([r for d in deliveries for r in d], INDICATOR_OBS)
    assert _current(result) == _current(cells.current_cells(cells.annual_rows(every)))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.count() == 1


def test_coverage_follows_revisions_over_restarts(spark, folder, monkeypatch):
    stream_dir, deliveries = _arrivals(spark, folder)
    pattern = os.path.join(stream_dir, "*")
    monkeypatch.setattr(stream_jobs, "read_obs_stream", lambda s, d, max_files=None: s.readStream.schema(INDICATOR_OBS).parquet(pattern))
    out, want = os.path.join(folder, "out"), [
        {2015: (2, 2), 2016: (2, 1)}, {2015: (2, 2), 2016: (2, 0)}, {2015: (3, 3), 2016: (3, 1)}]
    for i, counts in enumerate(want):
        _deliver(spark, stream_dir, deliveries[i], i)
        result = stream_jobs.coverage_stream(spark, folder, out=out)
        assert {r["year"]: (r["cells"], r["reported"]) for r in result.collect()} == counts


def test_streams_of_an_empty_table_give_no_rows(spark, folder):
    write_tables(spark, folder)
    for i, job in enumerate((stream_jobs.coverage_stream, stream_jobs.fetch_day_counts, stream_jobs.obs_current_stream)):
        assert job(spark, folder, out=os.path.join(folder, str(i))).count() == 0


def test_running_accounts_follow_each_batch(spark, data_root, folder, monkeypatch):
    """Downloads in four parts: most of them, a few economies' rest, made-up revisions with negative and empty
    figures, and a year that moves every position of one indicator."""
    root = os.path.join(data_root, "sf0.001")
    annual = cells.annual_rows(Tables(spark, root).obs)
    held = F.crc32(F.col("economy").cast("binary")) % 5 == 0
    late = held & (F.col("year") >= 2010)
    row = annual.filter(held & F.col("value").isNotNull() & (F.col("year") == 2019))
    change = F.when(F.crc32(F.concat("economy", "indicator").cast("binary")) % 3 == 0, F.lit(None)).otherwise(-F.col("value") / 3)
    revised = row.withColumn("value", change).withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 900 days"))
    moved = annual.filter("indicator = 'DC.ODA.TOTL.CD' and year = 2019").withColumn("year", F.lit(1901))
    filled = []
    fill = RunningAccounts._economies

    def count(self, own, fixed, axes):
        filled.append(fixed.count())
        return fill(self, own, fixed, axes)

    monkeypatch.setattr(RunningAccounts, "_economies", count)
    running = RunningAccounts(spark, root, folder, 2019, "v12")
    seen = annual.limit(0)
    for epoch, part in enumerate((annual.filter(~late), annual.filter(late), revised, moved)):
        running.update(part, epoch)
        running.update(part, epoch)  # a replay
        seen = seen.union(part.select(*annual.columns))
        want = Accounts(Tables(spark, root, current=cells.current_cells(seen)), [2019]).sheets(["v12"])
        got = {(r["sheet"], r["region"]): r["value"] for r in spark.read.parquet(f"{folder}/sheets").collect()}
        assert got == pytest.approx({(r["sheet"], r["region"]): r["value"] for r in want.collect()}, rel=1e-9, abs=1e-9)
    every = running.fixed.count()
    assert [n == every for n in filled] == [True, False, False, False, False, True]
    assert max(filled[1:5]) < every / 2


def test_coverage_and_day_counts(spark, folder):
    rows = obs_rows({"AAA": [1.0, None], "BBB": [None, None]}, "GDP", batch=1, fetched=ts(1, 23))
    rows += obs_rows({"AAA": [None, 2.0]}, "GDP", batch=2, fetched=ts(2, 1))
    write_tables(spark, folder, indicator_obs=rows)
    cov = {(r["indicator"], r["year"]): (r["cells"], r["reported"]) for r in stream_jobs.coverage_stream(spark, folder, out=os.path.join(folder, "c")).collect()}
    assert cov == {("GDP", 2015): (2, 0), ("GDP", 2016): (2, 1)}
    days = {r["window_start"].day: (r["rows"], r["null_values"], r["batches"]) for r in stream_jobs.fetch_day_counts(spark, folder, out=os.path.join(folder, "d")).collect()}
    assert days == {2: (4, 3, 1), 3: (2, 1, 1)}


def test_late_batches_are_flagged(spark, folder):
    rows = obs_rows({"AAA": [1.0]}, "GDP", batch=1, fetched=ts(1))
    rows += obs_rows({"AAA": [1.0]}, "GDP", batch=2, fetched=ts(20))
    rows += obs_rows({"AAA": [1.0]}, "GDP", batch=3, fetched=ts(10))  # arrives after a later fetch
    rows += obs_rows({"AAA": [1.0] * 9}, "GDP", batch=4, fetched=ts(21))  # its file is the largest
    rows += obs_rows({"AAA": [1.0]}, "GDP", batch=5, fetched=ts(2))  # not in the log
    spark.createDataFrame(rows, INDICATOR_OBS).repartition(4, "batch_id").write.parquet(table_path(folder, "indicator_obs"))
    log = [(1, 1, ts(1, 1)), (2, 2, ts(20, 1)), (3, 3, ts(20, 9)), (4, 4, ts(21, 1)), (5, 1, ts(22)), (6, 9, ts(3))]
    spark.createDataFrame(log, BATCH_ARRIVALS).write.parquet(table_path(folder, "batch_arrivals"))
    report = {r["batch_id"]: (r["late"], r["lateness_hours"]) for r in stream_jobs.late_batch_report(spark, folder).collect()}
    assert report == {1: (False, 0.0), 2: (False, 0.0), 3: (True, 240.0), 4: (False, 0.0), 5: (None, None)}
