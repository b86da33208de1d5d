"""Every job with expected-result SQL returns what the SQL states, on the smallest test tables."""

import math
import os

import duckdb
import pytest

from panelflow.plans import jobs, runs
from panelflow.plans import expected_sql as ref
from panelflow.streaming import jobs as stream_jobs

TABLES = ["indicator_obs", "bop_extract", "donor_groups", "region_maps", "region_sets", "overrides", "run_requests", "batch_arrivals"]


def _job(name):
    for module in (jobs, runs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _rows(records, columns):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else v
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, (list, tuple)):
            return tuple(v)
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v
    return [tuple(norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    root = os.path.join(data_root, "sf0.001")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con, root


@pytest.mark.parametrize("name", sorted(ref.ALL))
def test_matches_expected_sql(spark, duck, name):
    con, root = duck
    got = _job(name)(spark, root)
    columns = got.columns
    mine = _rows([r.asDict() for r in got.collect()], columns)
    res = con.execute(ref.ALL[name])
    names = [d[0] for d in res.description]
    theirs = _rows([dict(zip(names, r)) for r in res.fetchall()], columns)
    assert len(mine) == len(theirs)
    for a, b in zip(sorted(mine, key=_key), sorted(theirs, key=_key)):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


def test_fill_backtest_medians_have_the_right_rank(spark, duck):
    con, root = duck
    bounds = {r[:3]: r[3:] for r in con.execute(ref.FILL_BACKTEST_BOUNDS_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.fill_backtest(spark, root).collect()}
    assert got.keys() == bounds.keys() and {kind for _, kind, _ in got} == {"interpolated", "carried"}
    for key, (tested, median) in got.items():
        n, lowest, highest = bounds[key]
        assert tested == n and lowest * (1 - 1e-9) - 1e-12 <= median <= highest * (1 + 1e-9) + 1e-12, key


def test_releases_match_the_sql_of_each_state(spark, data_root, folder):
    """Every release equals the accounts' SQL over the rows that were there when it was asked for."""
    root = os.path.join(data_root, "sf0.001")
    got = {}
    for r in runs.accounts_releases(spark, root, out=folder).collect():
        got.setdefault(r["request_id"], []).append(r)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW all_{t} AS SELECT * FROM '{root}/{t}.parquet'")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM all_{t}")
    requests = con.execute("SELECT request_id, year, version, requested_at::VARCHAR FROM run_requests ORDER BY requested_at, request_id").fetchall()
    rejected = {r["request_id"] for r in spark.read.parquet(f"{folder}/rejected").collect()}
    assert {r[0] for r in requests} == rejected | set(got) and rejected and not rejected & set(got)
    count = {}
    for request, year, version, asked in requests:
        if request not in got:
            continue
        con.execute(f"""CREATE OR REPLACE VIEW indicator_obs AS SELECT * FROM all_indicator_obs o
            WHERE coalesce((SELECT min(arrived_at) FROM all_batch_arrivals a WHERE a.batch_id = o.batch_id), fetched_at)
                  <= '{asked}'::TIMESTAMPTZ""")
        con.execute(f"CREATE OR REPLACE VIEW overrides AS SELECT * FROM all_overrides WHERE entered_at <= '{asked}'::TIMESTAMPTZ")
        statement = ref.FLOW_ACCOUNTS_SQL.replace("2019 AS year", f"{year} AS year").replace("'v12' AS version", f"'{version}' AS version")
        want = {(sheet, region): (o, v) for _, _, sheet, o, region, v in con.execute(statement).fetchall()}
        mine = {(r["sheet"], r["region"]): (r["ord"], r["value"]) for r in got[request]}
        assert mine.keys() == want.keys()
        assert all(mine[k][0] == want[k][0] and _same(mine[k][1], want[k][1]) for k in want), request
        count[year, version] = count.get((year, version), 0) + 1
        assert {r["release"] for r in got[request]} == {count[year, version]}
    assert sum(rows[0]["current"] for rows in got.values()) == len(count)
    before = runs.releases.Releases(spark, folder).versions.latest()
    assert sorted(map(tuple, runs.accounts_releases(spark, root, out=folder).collect())) == sorted(tuple(r) for rows in got.values() for r in rows)
    assert runs.releases.Releases(spark, folder).versions.latest() == before
