"""Runs that write the regional accounts to the partitioned result table.

The result table lives at ``<out>/sheets``, partitioned by version, year and sheet.
Each write replaces exactly its own (version, year) partitions. A small completion log
at ``<out>/completed`` records the pairs whose partitions are finished; a rerun after a
stop skips them and leaves their partitions as they are.

Economy-level flows of all pending years are computed in one plan and written once to a
staging table partitioned by year, so each year's roll-ups read only that year's
partition and never replay the imputation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import config
from panelflow.operators import checks as check_ops
from panelflow.plans.accounts import FLOW_COLUMNS, Accounts, materialize
from panelflow.plans.jobs import DEFAULT_VERSION, DEFAULT_YEAR, _imbalance, _out
from panelflow.plans.tables import Tables
from panelflow.session import broadcast_if_small, scratch_path
from panelflow.sources import releases, results
from panelflow.sources import tables as src

COMPLETED_SCHEMA = "version string, year int"
#: Requests whose states of the data are taken from one scan of the downloads.
REQUESTS_PER_SCAN = 16
#: Requests that are answered side by side.
RUNS_AT_ONCE = 4


def completed_pairs(spark: SparkSession, root: str) -> set[tuple[str, int]]:
    """(version, year) pairs already written in full (a short list)."""
    path = f"{root}/completed"
    if not results.exists(spark, path):
        return set()
    return {(r["version"], r["year"]) for r in spark.read.schema(COMPLETED_SCHEMA).parquet(path).collect()}


def write_pairs(tables: Tables, pairs: Iterable[tuple[int, str]], root: str, years_per_write: int = 8) -> None:
    """Write the sheets of every (year, version) pair not yet completed under ``root``.

    Pending years share one imputation plan, staged once. Then the pairs of up to
    ``years_per_write`` years are rolled up and written as one job, after which they are
    logged as complete, so a stop loses at most the chunk being written.
    """
    spark = tables.spark
    done = completed_pairs(spark, root)
    pending: dict[int, list[str]] = {}
    for year, version in sorted(set((int(y), v) for y, v in pairs)):
        if (version, year) not in done:
            pending.setdefault(year, []).append(version)
    if not pending:
        return
    acc = materialize(Accounts(tables, sorted(pending)))
    stage = scratch_path(spark, "flows")
    keep = ["economy", "year", *FLOW_COLUMNS]
    acc.final.select(*keep).write.partitionBy("year").parquet(stage)
    results.write_partitions(_imbalance(acc), f"{root}/imbalance", ["year"])
    staged = spark.read.parquet(stage)
    years = sorted(pending)
    for i in range(0, len(years), years_per_write):
        chunk = years[i : i + years_per_write]
        chunk_pairs = [(y, v) for y in chunk for v in pending[y]]
        part = Accounts(tables, chunk)
        part.__dict__["final"] = staged.filter(F.col("year").isin(chunk))
        results.write_partitions(_sheets_for_pairs(part, chunk_pairs), f"{root}/sheets")
        log = spark.createDataFrame([(v, y) for y, v in chunk_pairs], COMPLETED_SCHEMA)
        results.append_rows(log, f"{root}/completed")


def _sheets_for_pairs(acc: Accounts, pairs: Sequence[tuple[int, str]]) -> DataFrame:
    """The sheets of exactly these pairs (the versions of all chunk years are rolled up
    together, then the other combinations are dropped)."""
    versions = sorted({v for _, v in pairs})
    wanted = acc.tables.spark.createDataFrame([(v, int(y)) for y, v in pairs], COMPLETED_SCHEMA)
    return acc.sheets(versions).join(F.broadcast(wanted), ["version", "year"], "left_semi")


def read_pairs(spark: SparkSession, root: str, pairs: Sequence[tuple[int, str]]) -> DataFrame:
    """The result rows of the given pairs, read back from the table; no rows without pairs.

    The versions and years are literals, so only their partitions are opened."""
    if not pairs:
        return spark.createDataFrame([], results.RESULT_SCHEMA)
    back = results.read_results(spark, f"{root}/sheets").filter(
        F.col("version").isin(sorted({v for _, v in pairs})) & F.col("year").isin(sorted({int(y) for y, _ in pairs})))
    wanted = spark.createDataFrame([(v, int(y)) for y, v in pairs], COMPLETED_SCHEMA)
    return back.join(F.broadcast(wanted), ["version", "year"], "left_semi")


def flow_accounts(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION, out: str | None = None
) -> DataFrame:
    """The six regional sheets of one year and mapping version, in millions.

    The version and year are checked before the job reads any download rows beyond the
    year axes; an invalid pair raises ValueError and writes nothing. The sheets go to the
    result table (replacing only this pair), the imbalance scale of every flow to
    ``<out>/imbalance``. Returns the pair's rows read back from the result table.
    """
    t = Tables(spark, sf_dir)
    t.check_version(version)
    t.check_run_year(year)
    root = _out(spark, out, "accounts")
    acc = materialize(Accounts(t, [year]))
    results.write_partitions(acc.sheets([version]), f"{root}/sheets")
    results.write_partitions(_imbalance(acc), f"{root}/imbalance", ["year"])
    return read_pairs(spark, root, [(year, version)])


def flow_accounts_all(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Backfill: every run year under every version with region set rows."""
    t = Tables(spark, sf_dir)
    root = _out(spark, out, "backfill")
    pairs = [(y, v) for y in t.run_years for v in t.versions]
    write_pairs(t, pairs, root)
    return read_pairs(spark, root, pairs)


def flow_accounts_batch(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Every valid requested (year, version) pair, once each; rejected requests are
    written to ``<out>/rejected`` with their status."""
    t = Tables(spark, sf_dir)
    root = _out(spark, out, "batch")
    status = check_ops.request_validation(t.run_requests, t.versions, t.run_years)
    status.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{root}/rejected")
    ok = sorted({(r["year"], r["version"]) for r in status.filter(F.col("status") == "ok").collect()})
    write_pairs(t, ok, root)
    return read_pairs(spark, root, ok)


def accounts_releases(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Answer every run request with the accounts as the data stood when it was made.

    Batches count from their first arrival on, those that the arrival log lacks from their rows' fetch times; manual
    figures from their entry. Each served request is published as a release of its year and version, all six
    sheets at once (see ``panelflow.sources.releases``). Requests that can't run then go to ``<out>/rejected`` with
    their status. A rerun serves only requests without a release, so a stop loses at most those in work.

    Columns: request_id, release, current, version, year, sheet, ord, region, value."""
    t = Tables(spark, sf_dir)
    root = _out(spark, out, "releases")
    shelf = releases.Releases(spark, root)
    served = shelf.request_ids()
    requests = [r for r in t.run_requests.orderBy("requested_at", "request_id").collect() if r["request_id"] not in served]
    arrived = src.read_batch_arrivals(spark, sf_dir).groupBy("batch_id").agg(F.min("arrived_at").alias("_arrived"))
    arrived = broadcast_if_small(arrived, 1_000_000)
    rows = t.annual(config.RUN_INDICATORS).join(arrived, "batch_id", "left")
    rows = rows.withColumn("known_at", F.coalesce("_arrived", "fetched_at"))
    rejected = []

    def answer(request, state):
        """The written release, or why there is none."""
        if request["version"] not in t.versions:
            return "unknown_version"
        if request["year"] not in state.run_years:
            return "year_off_axis"
        return shelf.write(request, materialize(Accounts(state, [request["year"]])).sheets([request["version"]]))

    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        for at in range(0, len(requests), REQUESTS_PER_SCAN):
            some = requests[at : at + REQUESTS_PER_SCAN]
            wanted = {f"r{i}": (r["requested_at"].astimezone(), r["year"]) for i, r in enumerate(some)}
            states = t.at(wanted, rows, "known_at").values()
            for request, done in zip(some, pool.map(answer, some, states)):
                if isinstance(done, dict):
                    shelf.publish(done)
                else:
                    rejected.append((request["request_id"], request["year"], request["version"], done))
    schema = "request_id long, year int, version string, status string"
    spark.createDataFrame(rejected, schema).write.mode("overwrite").parquet(f"{root}/rejected")
    return shelf.read()


def result_write(
    spark: SparkSession,
    sf_dir: str,
    pairs: Sequence[tuple[int, str]] = ((2019, "v12"), (2017, "v11c"), (2019, "v11c")),
    out: str | None = None,
) -> DataFrame:
    """Write pairs one after another, then the first again, and read the table back.

    Every write replaces only its pair's partitions, so the table ends up holding each
    distinct pair once."""
    t = Tables(spark, sf_dir)
    for year, version in pairs:
        t.check_version(version)
        t.check_run_year(year)
    root = _out(spark, out, "results")
    acc = materialize(Accounts(t, sorted({int(y) for y, _ in pairs})))
    for year, version in [*pairs, pairs[0]]:
        one = Accounts(t, [year])
        one.__dict__["final"] = acc.final.filter(F.col("year") == int(year))
        results.write_partitions(one.sheets([version]), f"{root}/sheets")
    return results.read_results(spark, f"{root}/sheets")
