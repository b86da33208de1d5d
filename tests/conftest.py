import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from panelflow.sources import tables as src


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("panelflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="panelflow-case-")


T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def ts(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, 1 + day, hour, tzinfo=timezone.utc)


def write_tables(spark, root, **tables):
    """Write made-up tables as Parquet under ``root`` with the declared schemas.

    ``tables`` maps a table name to a list of row tuples; ``bop_extract`` takes a
    (schema string, rows) pair because its year columns vary. Missing tables are
    written empty."""
    schemas = {
        "indicator_obs": src.INDICATOR_OBS,
        "donor_groups": src.DONOR_GROUPS,
        "region_maps": src.REGION_MAPS,
        "region_sets": src.REGION_SETS,
        "overrides": src.OVERRIDES,
        "run_requests": src.RUN_REQUESTS,
    }
    for name, schema in schemas.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src.table_path(root, name))
    bop_schema, bop_rows = tables.get(
        "bop_extract",
        ("series_code string, indicator_name string, country_name string, unit string, unit_scale string, "
         "yr2019 double", []),
    )
    spark.createDataFrame(bop_rows, bop_schema).coalesce(1).write.parquet(src.table_path(root, "bop_extract"))
    return root


def obs_rows(series, indicator, batch=1, fetched=None, start_year=2015, prefix="YR"):
    """Download rows of one indicator: ``series`` maps economy -> list of values from
    ``start_year`` on; None values become null rows."""
    fetched = fetched or ts(0)
    out = []
    for economy, values in series.items():
        for i, v in enumerate(values):
            out.append((batch, indicator, economy, f"{prefix}{start_year + i}", None if v is None else float(v), None, fetched))
    return out
