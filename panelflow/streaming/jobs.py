"""Structured Streaming jobs over the indicator downloads.

The download table is read as a file stream with its declared schema; each micro-batch
is handled in ``foreachBatch`` against stored tables, and the stream's checkpoint lives
in the shared checkpoint folder, so a stopped job restarts where it left off. Every
handler is idempotent: replaying a micro-batch after a crash gives the same tables.

The functions run the stream until all present files are processed
(``availableNow``) and return the resulting table; on a live folder the same query
runs continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.operators import cells as cell_ops
from panelflow.plans.jobs import DEFAULT_VERSION, DEFAULT_YEAR, _out
from panelflow.plans.merge import CellStore
from panelflow.plans.running import RunningAccounts
from panelflow.plans.tables import Tables
from panelflow.sources import results
from panelflow.sources import tables as src
from panelflow.sources.tables import INDICATOR_OBS
from panelflow.sources.versions import Versions


def read_obs_stream(spark: SparkSession, sf_dir: str, max_files: int | None = None) -> DataFrame:
    """The download table as a stream (declared schema; new files are new arrivals)."""
    reader = spark.readStream.schema(INDICATOR_OBS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{sf_dir.rstrip('/')}/indicator_obs.parque[t]")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def obs_current_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Keep the current-cell table up to date as batches stream in, late ones included.

    Annual rows are upserted into the stored table by the latest-fetch rule; non-annual
    rows go to ``<out>/quarantine`` (one partition per micro-batch, so a replay rewrites
    instead of duplicating, written by as many tasks as read the rows). Returns the stored table."""
    root = _out(spark, out, "current-stream")
    store = CellStore(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        quarantined = cell_ops.non_annual_rows(batch).withColumn("epoch", F.lit(epoch))
        results.write_partitions(quarantined, f"{root}/quarantine", ["epoch"], one_file_each=False)
        store.upsert(cell_ops.annual_rows(batch), epoch)

    _run(read_obs_stream(spark, sf_dir), handle, f"{root}/_checkpoint")
    return store.read()


COVERAGE = ["cells", "reported", "economies_seen"]
_COVERAGE_SCHEMA = "indicator string, year int, cells long, reported long, economies_seen long"


def _coverage_change(changes: DataFrame) -> DataFrame:
    """What a change feed adds to or takes from the counts of each indicator and year."""
    had, has = (F.col(c).isNotNull().cast("long") for c in ("old_value", "value"))
    new = (~F.col("known")).cast("long")
    sums = changes.groupBy("indicator", "year").agg(F.sum(new).alias("cells"), F.sum(has - had).alias("reported"))
    return sums.withColumn("economies_seen", F.col("cells"))


def coverage_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Reported-cell counts per indicator and year, maintained while downloads stream in.

    Each micro-batch is merged into the stored current cells, and only what it changed is added to the
    counts. Counts and the number of the micro-batch are published together, so a replay changes nothing. A
    revision that nulls a cell lowers ``reported``; repeated rows count once. Every economy with an annual row
    has a current cell, so ``economies_seen`` equals ``cells``."""
    root = _out(spark, out, "coverage-stream")
    store, counts = CellStore(spark, root), Versions(spark, f"{root}/coverage")

    def totals() -> DataFrame:
        table = counts.latest().get("table")
        return spark.read.schema(_COVERAGE_SCHEMA).parquet(table) if table else spark.createDataFrame([], _COVERAGE_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        if counts.latest().get("epoch", -1) >= epoch:
            return
        change = _coverage_change(store.changes(store.upsert(cell_ops.annual_rows(batch), epoch)))
        table = f"{root}/coverage/{epoch:012d}"
        both = totals().unionByName(change).groupBy("indicator", "year").agg(*[F.sum(c).alias(c) for c in COVERAGE])
        both.coalesce(1).write.mode("overwrite").parquet(table)
        counts.publish({"epoch": epoch, "table": table})

    _run(read_obs_stream(spark, sf_dir), handle, f"{root}/_checkpoint")
    return totals()


def fetch_day_counts(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Delivered rows per indicator and UTC fetch day, over the stream.

    Each micro-batch adds its own counts per indicator, day and download batch as one partition of
    ``<out>/per_batch``, which a replay rewrites. The stream itself keeps no state and drops no late
    row; reading sums the counts and counts distinct batches exactly."""
    root = _out(spark, out, "fetch-days")
    null_value = F.col("value").isNull() | F.isnan("value")

    def handle(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("indicator", F.window("fetched_at", "1 day").start.alias("window_start"), "batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(null_value, F.lit(1))).alias("null_values")
        )
        results.write_partitions(counts.withColumn("epoch", F.lit(epoch)), f"{root}/per_batch", ["epoch"], one_file_each=False)

    _run(read_obs_stream(spark, sf_dir), handle, f"{root}/_checkpoint")
    schema = "indicator string, window_start timestamp, batch_id long, rows long, null_values long"
    written = results.exists(spark, f"{root}/per_batch")
    stored = spark.read.schema(schema).parquet(f"{root}/per_batch") if written else spark.createDataFrame([], schema)
    return stored.groupBy("indicator", "window_start").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_values").alias("null_values"),
        (F.count_distinct("batch_id") + F.max(F.col("batch_id").isNull().cast("long"))).alias("batches"),
    )


def flow_accounts_refresh(
    spark: SparkSession, sf_dir: str, year: int = DEFAULT_YEAR, version: str = DEFAULT_VERSION, out: str | None = None
) -> DataFrame:
    """Keep one year and version of the accounts current while downloads stream in.

    Each micro-batch is merged into the stored current cells. Only the economies that it touched are filled
    again, and the sums behind the accounts are updated by the difference (see ``panelflow.plans.running``); then the
    pair's partitions of the result table are replaced. Returns the pair's rows; none as long as the year is no
    run year of the cells seen so far."""
    root = _out(spark, out, "refresh")
    Tables(spark, sf_dir).check_version(version)
    accounts = RunningAccounts(spark, sf_dir, root, year, version)
    _run(read_obs_stream(spark, sf_dir), lambda batch, epoch: accounts.update(cell_ops.annual_rows(batch), epoch), f"{root}/_checkpoint")
    if not results.exists(spark, f"{root}/sheets"):
        return spark.createDataFrame([], results.RESULT_SCHEMA)
    back = results.read_results(spark, f"{root}/sheets")
    return back.filter((F.col("version") == version) & (F.col("year") == int(year)))


def late_batch_report(spark: SparkSession, sf_dir: str, delay_hours: float = 24.0) -> DataFrame:
    """Download batches that arrived long after rows with later fetch times.

    ``batch_arrivals`` logs when each batch reached the store; its first delivery counts. For each batch with
    rows: ``arrived_at``, ``fetched_at`` (of its earliest row) and ``latest_seen``, the latest fetch time among the
    batches that arrived before it, which is where an event-time watermark stands when the batch arrives.
    ``lateness_hours`` tells how far behind it the batch is, and from ``delay_hours`` on it is ``late``. A batch that
    the log lacks has nulls there and counts for no other.

    The running maximum is taken per day of arrival first and then within each day, so no task sees all batches.
    """
    batches = Tables(spark, sf_dir).obs.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.max("fetched_at").alias("_latest")
    )
    log = src.read_batch_arrivals(spark, sf_dir).groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
    batches = batches.join(log, "batch_id", "left").withColumn("_day", F.to_date("arrived_at"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = batches.filter("_day is not null").groupBy("_day").agg(F.max("_latest").alias("_day_latest"))
    days = days.select("_day", F.max("_day_latest").over(earlier).alias("_before_day"))
    # Batches that arrive at the same moment don't see each other.
    within = Window.partitionBy("_day").orderBy(F.unix_micros("arrived_at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = batches.withColumn("_in_day", F.max("_latest").over(within)).join(days, "_day", "left")
    latest_seen = F.when(F.col("arrived_at").isNotNull(), F.greatest("_before_day", "_in_day"))
    hours = F.greatest((F.unix_micros("latest_seen") - F.unix_micros("fetched_at")) / 3.6e9, F.lit(0.0))
    return (
        seen.select("batch_id", "arrived_at", "fetched_at", latest_seen.alias("latest_seen"))
        .withColumn("lateness_hours", F.when(F.col("arrived_at").isNotNull(), hours))
        .withColumn("late", F.col("lateness_hours") >= delay_hours)
    )
