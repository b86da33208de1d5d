"""Expected-result SQL for DuckDB: what each job returns, stated as plain queries over the input
tables registered as views under their own names.

They are written independently of the Spark plans (dense grids joined with windows
instead of generated gaps) and serve as the tests' statement of the expected results.
The parameters are the jobs' defaults: year 2019, version 'v12', indicator
'NY.GDP.MKTP.CD', the suggested run years for lists of years, from-year 2015.
"""

# Annual rows, current cells, per-indicator axes and the gap-filled panel.
_PANEL = """
annual AS (
  SELECT batch_id, indicator, economy,
         CAST(regexp_replace(period, '^YR', '') AS INTEGER) AS year,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM indicator_obs
  WHERE regexp_full_match(regexp_replace(period, '^YR', ''), '[0-9]+')
),
cur AS (
  SELECT indicator, economy, year, value, fetched_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, economy, year
                                 ORDER BY fetched_at DESC, batch_id DESC, value DESC NULLS LAST) AS rn
    FROM annual) WHERE rn = 1
),
axis AS (
  SELECT indicator, year, row_number() OVER (PARTITION BY indicator ORDER BY year) AS pos
  FROM (SELECT DISTINCT indicator, year FROM cur)
),
dense AS (
  SELECT s.indicator, s.economy, a.year, a.pos, c.value
  FROM (SELECT DISTINCT indicator, economy FROM cur) s
  JOIN axis a ON a.indicator = s.indicator
  LEFT JOIN cur c ON c.indicator = s.indicator AND c.economy = s.economy AND c.year = a.year
),
anchors AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS p0,
    last_value(value IGNORE NULLS) OVER wp AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS p1,
    first_value(value IGNORE NULLS) OVER wn AS v1
  FROM dense
  WINDOW wp AS (PARTITION BY indicator, economy ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY indicator, economy ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
interp AS (
  SELECT indicator, economy, year, pos,
    CASE WHEN value IS NOT NULL THEN value
         WHEN v0 IS NULL THEN NULL
         WHEN v1 IS NULL THEN v0
         ELSE (v1 - v0) / (p1 - p0) * (pos - p0) + v0 END AS value,
    value AS raw, v0, v1
  FROM anchors
)"""

# The balance-of-payments export in long form, gap-filled per series, in units.
_BOP = """
bop_distinct AS (SELECT DISTINCT * FROM bop_extract),
bop_long AS (
  SELECT series_code, indicator_name AS indicator,
         string_split(series_code, '.')[1] AS economy, string_split(series_code, '.')[2] AS side,
         string_split(series_code, '.')[3] AS item, string_split(series_code, '.')[4] AS currency,
         string_split(series_code, '.')[5] AS freq,
         CAST(substr(col, 3) AS INTEGER) AS year,
         CASE WHEN isnan(raw) THEN NULL ELSE raw END AS value
  FROM bop_distinct UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^yr[0-9]+$')))
),
bop_pos AS (
  SELECT *, dense_rank() OVER (ORDER BY year) AS pos FROM bop_long
),
bop_anchors AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS p0,
    last_value(value IGNORE NULLS) OVER wp AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS p1,
    first_value(value IGNORE NULLS) OVER wn AS v1
  FROM bop_pos
  WINDOW wp AS (PARTITION BY series_code ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY series_code ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
bop_filled AS (
  SELECT series_code, indicator, economy, side, currency, freq, year,
    1000000.0 * CASE WHEN value IS NOT NULL THEN value
         WHEN v0 IS NULL THEN NULL
         WHEN v1 IS NULL THEN v0
         ELSE (v1 - v0) / (p1 - p0) * (pos - p0) + v0 END AS value
  FROM bop_anchors
)"""


_FLOW_CODES = """('BM.GSR.FCTY.CD', 'BX.GSR.FCTY.CD', 'BM.TRF.PWKR.CD.DT', 'BX.TRF.PWKR.CD.DT',
  'DC.ODA.TOTL.CD', 'DT.ODA.ODAT.CD')"""

# Years every input of the accounts covers (CTE ``ry``).
_RUN_YEARS = """
ry AS (
  SELECT year FROM axis
  WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD', 'BM.GSR.FCTY.CD', 'BX.GSR.FCTY.CD', 'BM.TRF.PWKR.CD.DT',
                      'BX.TRF.PWKR.CD.DT', 'DC.ODA.TOTL.CD', 'DT.ODA.ODAT.CD')
  GROUP BY year HAVING count(DISTINCT indicator) = 8
  INTERSECT
  SELECT DISTINCT year FROM bop_long
)"""


def _accounts(years: str) -> str:
    """Economy-level GDP fill (``gfill``), paired imputation (``paired``), totals
    (``tot``), balancing (``balanced``) and clipping (``final``) for the years selected
    by the query ``years``."""
    return f"""
yrs AS ({years}),
eff AS (
  SELECT indicator, economy, year, value, entered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, economy, year ORDER BY entered_at DESC, value DESC) AS rn
    FROM overrides) WHERE rn = 1
),
comp AS (
  SELECT economy, side, year, value FROM bop_filled
  WHERE indicator = 'Compensation of employees' AND side IN ('DB_T', 'CD_T')
    AND currency = 'USD' AND freq = 'A' AND year IN (SELECT year FROM yrs)
),
wb AS (
  SELECT economy, year,
    coalesce(max(value) FILTER (WHERE indicator = 'SP.POP.TOTL' AND ovr),
             max(value) FILTER (WHERE indicator = 'SP.POP.TOTL' AND NOT ovr)) AS pop,
    coalesce(max(value) FILTER (WHERE indicator = 'NY.GDP.MKTP.CD' AND ovr),
             max(value) FILTER (WHERE indicator = 'NY.GDP.MKTP.CD' AND NOT ovr)) AS gdp
  FROM (SELECT indicator, economy, year, value, false AS ovr FROM interp
        WHERE year IN (SELECT year FROM yrs) AND indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD')
        UNION ALL
        SELECT indicator, economy, year, value, true FROM eff
        WHERE year IN (SELECT year FROM yrs) AND indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD'))
  GROUP BY economy, year
),
grp AS (SELECT economy, grp FROM donor_groups WHERE grp IS NOT NULL),
gpop AS (SELECT w.economy, w.year, g.grp, w.pop, w.gdp FROM wb w JOIN grp g USING (economy) WHERE w.pop IS NOT NULL),
gratio AS (
  SELECT year, grp,
         sum(gdp) FILTER (WHERE gdp IS NOT NULL) / NULLIF(sum(pop) FILTER (WHERE gdp IS NOT NULL), 0) AS ratio
  FROM gpop GROUP BY year, grp
),
gfill AS (
  SELECT p.economy, p.year, p.grp, p.pop, p.gdp AS gdp_raw, coalesce(p.gdp, p.pop * r.ratio) AS gdp
  FROM gpop p LEFT JOIN gratio r USING (year, grp)
),
fl AS (
  SELECT 'comp' AS flow, economy, year, max(value) FILTER (WHERE side = 'DB_T') AS paid,
         max(value) FILTER (WHERE side = 'CD_T') AS rec FROM comp GROUP BY economy, year
  UNION ALL
  SELECT CASE WHEN indicator LIKE '%GSR.FCTY%' THEN 'pi' WHEN indicator LIKE '%TRF.PWKR%' THEN 'rem' ELSE 'aid' END,
         economy, year,
         max(value) FILTER (WHERE indicator IN ('BM.GSR.FCTY.CD', 'BM.TRF.PWKR.CD.DT', 'DC.ODA.TOTL.CD')),
         max(value) FILTER (WHERE indicator IN ('BX.GSR.FCTY.CD', 'BX.TRF.PWKR.CD.DT', 'DT.ODA.ODAT.CD'))
  FROM interp
  WHERE year IN (SELECT year FROM yrs) AND indicator IN {_FLOW_CODES}
  GROUP BY 1, 2, 3
),
pf AS (
  SELECT f.flow, p.economy, p.year, p.grp, p.gdp AS weight, fl.paid, fl.rec
  FROM (SELECT * FROM gfill WHERE gdp IS NOT NULL) p
  CROSS JOIN (VALUES ('comp'), ('pi'), ('rem'), ('aid')) f(flow)
  LEFT JOIN fl ON fl.flow = f.flow AND fl.economy = p.economy AND fl.year = p.year
),
pratio AS (
  SELECT year, flow, grp,
    sum(paid) FILTER (WHERE paid IS NOT NULL AND rec IS NOT NULL)
      / NULLIF(sum(weight) FILTER (WHERE paid IS NOT NULL AND rec IS NOT NULL), 0) AS rp,
    sum(rec) FILTER (WHERE paid IS NOT NULL AND rec IS NOT NULL)
      / NULLIF(sum(weight) FILTER (WHERE paid IS NOT NULL AND rec IS NOT NULL), 0) AS rr
  FROM pf GROUP BY year, flow, grp
),
paired AS (
  SELECT p.flow, p.economy, p.year, p.grp, p.weight, p.paid AS paid_raw, p.rec AS rec_raw,
         coalesce(p.paid, p.weight * r.rp) AS paid, coalesce(p.rec, p.weight * r.rr) AS rec
  FROM pf p LEFT JOIN pratio r USING (year, flow, grp)
),
tot AS (
  SELECT year, flow, coalesce(sum(paid), 0) AS tp, coalesce(sum(rec), 0) AS tr FROM paired GROUP BY year, flow
),
balanced AS (
  SELECT p.flow, p.economy, p.year, p.paid_raw, p.rec_raw,
         p.paid * ((t.tp + t.tr) / 2 / NULLIF(t.tp, 0)) AS paid,
         p.rec * ((t.tp + t.tr) / 2 / NULLIF(t.tr, 0)) AS rec
  FROM paired p JOIN tot t USING (year, flow)
),
final AS (
  SELECT flow, economy, year, paid_raw, rec_raw,
         CASE WHEN paid < 0 THEN 0.0 ELSE paid END AS paid,
         CASE WHEN rec < 0 THEN 0.0 ELSE rec END AS rec,
         paid AS paid_bal, rec AS rec_bal
  FROM balanced
)"""


def _regions(pairs: str) -> str:
    """Rolled-up final flows per set row of the (version, year) pairs selected by the
    query ``pairs`` (CTE ``rolled``, one row per flow) and the six sheets (``wide``)."""
    return f"""
prs AS ({pairs}),
rsum AS (
  SELECT m.version, f.year, f.flow, m.region, sum(f.paid) AS paid, sum(f.rec) AS rec
  FROM final f JOIN region_maps m ON m.economy = f.economy AND m.region IS NOT NULL
  JOIN prs p ON p.version = m.version AND p.year = f.year
  GROUP BY m.version, f.year, f.flow, m.region
),
rolled AS (
  SELECT s.version, p.year, s.ord, s.region, fl.flow,
         coalesce(r.paid / 1000000.0, 0.0) AS paid, coalesce(r.rec / 1000000.0, 0.0) AS rec
  FROM region_sets s JOIN prs p ON p.version = s.version
  CROSS JOIN (VALUES ('comp'), ('pi'), ('rem'), ('aid')) fl(flow)
  LEFT JOIN rsum r ON r.version = s.version AND r.year = p.year AND r.region = s.region AND r.flow = fl.flow
),
wide AS (
  SELECT version, year, ord, region,
    max(paid) FILTER (WHERE flow = 'rem') AS RemPaid, max(rec) FILTER (WHERE flow = 'rem') AS RemRec,
    max(paid) FILTER (WHERE flow = 'pi') - max(paid) FILTER (WHERE flow = 'comp') AS InvPaid,
    max(rec) FILTER (WHERE flow = 'pi') - max(rec) FILTER (WHERE flow = 'comp') AS InvRec,
    max(paid) FILTER (WHERE flow = 'aid') AS AidPaid, max(rec) FILTER (WHERE flow = 'aid') AS AidRec,
    max(paid) FILTER (WHERE flow = 'pi') AS pi_paid, max(paid) FILTER (WHERE flow = 'comp') AS comp_paid,
    max(rec) FILTER (WHERE flow = 'pi') AS pi_rec, max(rec) FILTER (WHERE flow = 'comp') AS comp_rec
  FROM rolled GROUP BY version, year, ord, region
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_Y = "SELECT 2019 AS year"
_PAIR = "SELECT 'v12' AS version, 2019 AS year"
_SHEETS = """
SELECT version, year, sheet, ord, region, value
FROM wide UNPIVOT INCLUDE NULLS (value FOR sheet IN (RemPaid, RemRec, InvPaid, InvRec, AidPaid, AidRec))
"""

FLOW_ACCOUNTS_SQL = _with(_PANEL, _BOP, _accounts(_Y), _regions(_PAIR)) + _SHEETS

_SUGGESTED = "(2004, 2007, 2011, 2014, 2017, 2019, 2023)"

SCAN_INDICATORS_SQL = _with(_PANEL) + """
SELECT batch_id, indicator, economy, year, value, fetched_at FROM annual
"""

OBS_CURRENT_SQL = _with(_PANEL) + """
SELECT indicator, economy, year, value, fetched_at, batch_id FROM cur
"""

INTERPOLATE_LINEAR_SQL = _with(_PANEL) + """
SELECT indicator, economy, year, value FROM interp
"""

INDICATOR_YEARS_SQL = _with(_PANEL) + f"""
SELECT indicator, economy, year, value FROM interp i
WHERE indicator = 'NY.GDP.MKTP.CD' AND year IN {_SUGGESTED}
  AND economy IN (SELECT economy FROM interp WHERE indicator = 'NY.GDP.MKTP.CD'
                  AND year IN {_SUGGESTED} AND value IS NOT NULL)
"""

INDICATOR_SINCE_SQL = _with(_PANEL) + """
SELECT indicator, economy, year, value FROM interp
WHERE indicator = 'NY.GDP.MKTP.CD' AND year >= 2015
  AND economy IN (SELECT economy FROM interp WHERE indicator = 'NY.GDP.MKTP.CD'
                  AND year >= 2015 AND value IS NOT NULL)
"""

DROP_EMPTY_SERIES_SQL = _with(_PANEL) + f"""
SELECT indicator, economy, year, value FROM (
  SELECT *, count(value) OVER (PARTITION BY indicator, economy) AS n FROM interp WHERE year IN {_SUGGESTED})
WHERE n > 0
"""

INDICATOR_WIDE_SQL = _with(_PANEL) + f""",
kept AS (
  SELECT economy, year, value FROM interp
  WHERE indicator = 'NY.GDP.MKTP.CD' AND year IN {_SUGGESTED}
    AND economy IN (SELECT economy FROM interp WHERE indicator = 'NY.GDP.MKTP.CD'
                    AND year IN {_SUGGESTED} AND value IS NOT NULL)
)
SELECT economy,
  max(value) FILTER (WHERE year = 2004) AS y2004, max(value) FILTER (WHERE year = 2007) AS y2007,
  max(value) FILTER (WHERE year = 2011) AS y2011, max(value) FILTER (WHERE year = 2014) AS y2014,
  max(value) FILTER (WHERE year = 2017) AS y2017, max(value) FILTER (WHERE year = 2019) AS y2019,
  max(value) FILTER (WHERE year = 2023) AS y2023
FROM kept GROUP BY economy
"""

COVERAGE_PROFILE_SQL = _with(_PANEL) + """
SELECT indicator, year, count(*) AS series, count(raw) AS reported, count(value) AS filled
FROM interp GROUP BY indicator, year
"""

GAP_PROFILE_SQL = _with(_PANEL) + """,
known_series AS (SELECT indicator, economy, count(raw) AS k FROM interp GROUP BY indicator, economy)
SELECT indicator, count(*) AS cells, count(raw) AS known,
  count(*) FILTER (WHERE raw IS NULL AND v0 IS NULL) AS leading,
  count(*) FILTER (WHERE raw IS NULL AND v0 IS NOT NULL AND v1 IS NOT NULL) AS interior,
  count(*) FILTER (WHERE raw IS NULL AND v0 IS NOT NULL AND v1 IS NULL) AS trailing,
  (SELECT count(*) FROM known_series s WHERE s.indicator = i.indicator AND s.k = 0) AS empty_series
FROM interp i GROUP BY indicator
"""

_EFF = """
eff AS (
  SELECT indicator, economy, year, value, entered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, economy, year ORDER BY entered_at DESC, value DESC) AS rn
    FROM overrides) WHERE rn = 1
)"""

APPLY_OVERRIDES_SQL = _with(_PANEL, _EFF) + """
SELECT coalesce(i.indicator, e.indicator) AS indicator, coalesce(i.economy, e.economy) AS economy,
       coalesce(i.year, e.year) AS year,
       CASE WHEN e.indicator IS NOT NULL THEN e.value ELSE i.value END AS value,
       CASE WHEN e.indicator IS NOT NULL THEN 'override' ELSE 'data' END AS source
FROM interp i FULL OUTER JOIN eff e USING (indicator, economy, year)
"""

OVERRIDE_AUDIT_SQL = _with(_PANEL, _EFF) + """
SELECT o.indicator, o.economy, o.year, o.value, o.entered_at,
       (o.entered_at = e.entered_at AND o.value = e.value) AS effective,
       CASE WHEN i.indicator IS NULL THEN 'insert' ELSE 'replace' END AS action,
       i.value AS previous
FROM overrides o
JOIN eff e USING (indicator, economy, year)
LEFT JOIN interp i USING (indicator, economy, year)
"""

FILL_FLAGS_SQL = _with(_PANEL, _EFF) + """
SELECT coalesce(i.indicator, e.indicator) AS indicator, coalesce(i.economy, e.economy) AS economy,
       coalesce(i.year, e.year) AS year,
       CASE WHEN e.indicator IS NOT NULL THEN e.value ELSE i.value END AS value,
       CASE WHEN e.indicator IS NOT NULL THEN 'override'
            WHEN i.raw IS NOT NULL THEN 'reported'
            WHEN i.v0 IS NOT NULL AND i.v1 IS NOT NULL THEN 'interpolated'
            WHEN i.v0 IS NOT NULL THEN 'carried'
            ELSE 'missing' END AS origin
FROM interp i FULL OUTER JOIN eff e USING (indicator, economy, year)
"""

OBS_QUARANTINE_SQL = """
SELECT batch_id, indicator, economy, period, value, fetched_at, reason FROM (
  SELECT *,
    CASE WHEN NOT regexp_full_match(regexp_replace(period, '^YR', ''), '[0-9]+') THEN 'period'
         WHEN isnan(value) THEN 'nan'
         WHEN row_number() OVER (PARTITION BY batch_id, indicator, economy, period, value, obs_status, fetched_at) > 1
           THEN 'duplicate' END AS reason
  FROM indicator_obs)
WHERE reason IS NOT NULL
"""

DUPLICATE_FETCH_REPORT_SQL = """
SELECT batch_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT batch_id, indicator, economy, period, value, obs_status, fetched_at, count(*) AS n
      FROM indicator_obs GROUP BY ALL)
GROUP BY batch_id HAVING sum(n) > count(*)
"""

REVISION_SUMMARY_SQL = _with(_PANEL) + """,
ranked AS (
  SELECT indicator, economy, year, value,
    row_number() OVER (PARTITION BY indicator, economy, year ORDER BY fetched_at ASC, batch_id DESC, value DESC) AS r_first,
    row_number() OVER (PARTITION BY indicator, economy, year ORDER BY fetched_at DESC, batch_id DESC, value DESC) AS r_last
  FROM annual WHERE value IS NOT NULL
),
cell AS (
  SELECT a.indicator, a.economy, a.year,
         min(r.value) AS lo, max(r.value) AS hi,
         max(r.value) FILTER (WHERE r.r_first = 1) AS v_first,
         max(r.value) FILTER (WHERE r.r_last = 1) AS v_last
  FROM (SELECT DISTINCT indicator, economy, year FROM annual) a
  LEFT JOIN ranked r USING (indicator, economy, year)
  GROUP BY a.indicator, a.economy, a.year
)
SELECT indicator, year, count(*) AS cells, count(*) FILTER (WHERE lo <> hi) AS revised,
       max(abs(v_last - v_first) / NULLIF(abs(v_first), 0)) FILTER (WHERE lo <> hi) AS max_rel_change
FROM cell GROUP BY indicator, year
"""

BOP_WIDE_TO_LONG_SQL = _with(_BOP) + """
SELECT series_code, indicator, economy, side, item, currency, freq, year, value FROM bop_long
"""

BOP_INTERPOLATE_ALL_SQL = _with(_BOP) + """
SELECT series_code, indicator, economy, side, currency, freq, year, value FROM bop_filled
"""

BOP_SIDE_EXTRACT_SQL = _with(_BOP) + """
SELECT economy, year, value FROM bop_filled
WHERE indicator = 'Compensation of employees' AND side = 'DB_T' AND currency = 'USD' AND freq = 'A'
  AND year = 2019 AND value IS NOT NULL
"""

BOP_DUPLICATE_SERIES_SQL = """
SELECT indicator_name AS indicator, string_split(series_code, '.')[1] AS economy,
       string_split(series_code, '.')[2] AS side,
       count(DISTINCT series_code) AS n_series, list_sort(list(DISTINCT series_code)) AS codes
FROM bop_extract GROUP BY 1, 2, 3 HAVING count(DISTINCT series_code) > 1
"""

_ALIGNED = """
aw AS (
  SELECT economy, year,
         max(value) FILTER (WHERE indicator = 'SP.POP.TOTL') AS weight,
         max(value) FILTER (WHERE indicator = 'NY.GDP.MKTP.CD') AS value
  FROM interp WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD')
    AND year IN (SELECT year FROM axis WHERE indicator = 'NY.GDP.MKTP.CD')
  GROUP BY economy, year
),
aligned AS (
  SELECT a.year, a.economy, g.grp, a.weight, a.value
  FROM aw a JOIN donor_groups g ON g.economy = a.economy AND g.grp IS NOT NULL
  WHERE a.weight IS NOT NULL
),
ratios AS (
  SELECT year, grp, count(*) AS members, count(*) FILTER (WHERE value IS NOT NULL) AS donors,
         sum(value) FILTER (WHERE value IS NOT NULL) AS sum_value,
         sum(weight) FILTER (WHERE value IS NOT NULL) AS sum_weight,
         sum(value) FILTER (WHERE value IS NOT NULL) / NULLIF(sum(weight) FILTER (WHERE value IS NOT NULL), 0) AS ratio
  FROM aligned GROUP BY year, grp
)"""

ALIGN_TO_WEIGHT_SQL = _with(_PANEL, _ALIGNED) + """
SELECT year, economy, grp, weight, value FROM aligned
"""

GROUP_RATIOS_SQL = _with(_PANEL, _ALIGNED) + """
SELECT year, grp, members, donors, sum_value, sum_weight, ratio FROM ratios
"""

RATIO_IMPUTE_SQL = _with(_PANEL, _ALIGNED) + """
SELECT a.year, a.economy, coalesce(a.value, a.weight * r.ratio) AS value,
       (a.value IS NULL AND a.weight * r.ratio IS NOT NULL) AS imputed
FROM aligned a LEFT JOIN ratios r USING (year, grp)
"""

_GDP_YEARS = """SELECT year FROM axis WHERE indicator = 'NY.GDP.MKTP.CD'
  INTERSECT SELECT year FROM axis WHERE indicator = 'SP.POP.TOTL'"""

_GDP_ROWS = """
SELECT economy, year, pop, gdp, (gdp_raw IS NULL AND gdp IS NOT NULL) AS imputed FROM gfill
"""

GDP_FILL_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + _GDP_ROWS

GDP_FILL_ALL_YEARS_SQL = _with(_PANEL, _BOP, _accounts(_GDP_YEARS)) + _GDP_ROWS

RATIO_IMPUTE_PAIRED_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT flow, economy, weight, paid, rec FROM paired
"""

FLOW_IMBALANCE_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT flow, year, tp AS total_paid, tr AS total_rec, tp / NULLIF(tr, 0) AS scale FROM tot
"""

IMBALANCE_HISTORY_SQL = _with(_PANEL, _BOP, _RUN_YEARS, _accounts("SELECT year FROM ry")) + """
SELECT flow, year, tp AS total_paid, tr AS total_rec, tp / NULLIF(tr, 0) AS scale FROM tot
"""

BALANCE_FLOWS_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT flow, economy, paid, rec FROM balanced
"""

IMPUTE_AND_BALANCE_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT flow, economy, paid, rec FROM final
"""

CLIP_REPORT_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT flow, year,
  count(*) FILTER (WHERE paid_bal < 0) AS clipped_paid, count(*) FILTER (WHERE rec_bal < 0) AS clipped_rec,
  coalesce(sum(-paid_bal) FILTER (WHERE paid_bal < 0), 0) AS removed_paid,
  coalesce(sum(-rec_bal) FILTER (WHERE rec_bal < 0), 0) AS removed_rec,
  coalesce(sum(paid), 0) AS final_paid, coalesce(sum(rec), 0) AS final_rec
FROM final GROUP BY flow, year
"""

DONOR_COVERAGE_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT flow, grp, count(*) AS members,
  count(*) FILTER (WHERE paid IS NOT NULL AND rec IS NOT NULL) AS donors,
  count(*) FILTER (WHERE paid IS NOT NULL AND rec IS NULL) AS paid_only,
  count(*) FILTER (WHERE paid IS NULL AND rec IS NOT NULL) AS rec_only,
  count(*) FILTER (WHERE paid IS NULL AND rec IS NULL) AS neither,
  count(*) FILTER (WHERE paid IS NOT NULL AND rec IS NOT NULL) = 0 AS no_ratio
FROM pf GROUP BY flow, grp
"""

DROPPED_ECONOMIES_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT f.flow, f.economy,
  CASE WHEN g.grp IS NULL THEN 'no_group' WHEN w.pop IS NULL THEN 'no_population' ELSE 'no_gdp' END AS reason,
  f.paid, f.rec
FROM fl f
LEFT JOIN grp g USING (economy)
LEFT JOIN wb w USING (economy, year)
LEFT JOIN gfill x USING (economy, year)
WHERE (f.paid IS NOT NULL OR f.rec IS NOT NULL) AND (x.gdp IS NULL)
"""

#: Every donor is really hidden: its group is joined to it once more without it.
IMPUTE_BACKTEST_SQL = _with(_PANEL, _BOP, _RUN_YEARS, _accounts("SELECT year FROM ry")) + """,
donors AS (SELECT * FROM pf WHERE paid IS NOT NULL AND rec IS NOT NULL),
hidden AS (
  SELECT d.year, d.flow, d.grp, d.economy, d.paid, d.rec,
         d.weight * sum(o.paid) / NULLIF(sum(o.weight), 0) AS est_paid,
         d.weight * sum(o.rec) / NULLIF(sum(o.weight), 0) AS est_rec
  FROM donors d JOIN donors o ON o.year = d.year AND o.flow = d.flow AND o.grp = d.grp AND o.economy <> d.economy
  GROUP BY d.year, d.flow, d.grp, d.economy, d.paid, d.rec, d.weight
),
tests AS (
  SELECT year, flow, 'paid' AS side, grp, paid AS known, est_paid AS est FROM hidden WHERE est_paid IS NOT NULL
  UNION ALL SELECT year, flow, 'rec', grp, rec, est_rec FROM hidden WHERE est_rec IS NOT NULL
)
SELECT year, flow, side, grp, count(*) AS tested, sum(abs(est - known)) AS abs_error,
       sum(abs(est - known)) / NULLIF(sum(abs(known)), 0) AS error_share,
       median(abs(est - known) / abs(known)) FILTER (WHERE known <> 0) AS median_error
FROM tests GROUP BY year, flow, side, grp
"""

TOP_CONTRIBUTORS_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """,
sides AS (
  SELECT flow, 'paid' AS side, economy, paid AS value FROM final WHERE paid IS NOT NULL
  UNION ALL SELECT flow, 'rec', economy, rec FROM final WHERE rec IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY flow, side ORDER BY value DESC, economy ASC) AS INTEGER) AS rank,
         sum(value) OVER (PARTITION BY flow, side) AS total
  FROM sides
)
SELECT flow, side, rank, economy, value, value / NULLIF(total, 0) AS share FROM ranked WHERE rank <= 10
"""

FLOW_PANEL_SQL = _with(_PANEL, _BOP, _RUN_YEARS, _accounts("SELECT year FROM ry")) + """
SELECT year, flow, economy, 'paid' AS side, paid AS value,
       (paid_raw IS NULL AND paid IS NOT NULL) AS imputed, coalesce(paid_bal < 0, false) AS clipped FROM final
UNION ALL
SELECT year, flow, economy, 'rec', rec, (rec_raw IS NULL AND rec IS NOT NULL), coalesce(rec_bal < 0, false) FROM final
"""

REGION_ROLLUP_SQL = _with(_PANEL) + """,
s AS (
  SELECT m.region, sum(i.value) AS v
  FROM interp i JOIN region_maps m ON m.economy = i.economy AND m.version = 'v12' AND m.region IS NOT NULL
  WHERE i.indicator = 'NY.GDP.MKTP.CD' AND i.year = 2019
  GROUP BY m.region
)
SELECT r.version, r.ord, r.region, coalesce(s.v / 1000000.0, 0.0) AS value
FROM region_sets r LEFT JOIN s USING (region) WHERE r.version = 'v12'
"""

REGION_INDICATOR_PANEL_SQL = _with(_PANEL) + """,
s AS (
  SELECT i.indicator, i.year, m.version, m.region, sum(i.value) AS v
  FROM interp i JOIN region_maps m ON m.economy = i.economy AND m.region IS NOT NULL
  GROUP BY ALL
)
SELECT a.indicator, a.year, r.version, r.ord, r.region, coalesce(s.v / 1000000.0, 0.0) AS value
FROM axis a CROSS JOIN region_sets r
LEFT JOIN s ON s.indicator = a.indicator AND s.year = a.year AND s.version = r.version AND s.region = r.region
"""

_PAIR_ACCOUNTS = _with(_PANEL, _BOP, _accounts(_Y), _regions(_PAIR))

DERIVE_DIFFERENCE_SQL = _PAIR_ACCOUNTS + """
SELECT version, ord, region, pi_paid, comp_paid, pi_rec, comp_rec,
       pi_paid - comp_paid AS inv_paid, pi_rec - comp_rec AS inv_rec
FROM wide
"""

NEGATIVE_INVESTMENT_SQL = _PAIR_ACCOUNTS + """
SELECT version, region, 'paid' AS side, pi_paid AS pi, comp_paid AS comp, pi_paid - comp_paid AS inv
FROM wide WHERE pi_paid - comp_paid < 0
UNION ALL
SELECT version, region, 'rec', pi_rec, comp_rec, pi_rec - comp_rec FROM wide WHERE pi_rec - comp_rec < 0
"""

ACCOUNTS_WIDE_SQL = _PAIR_ACCOUNTS + """
SELECT version, year, ord, region, RemPaid, RemRec, InvPaid, InvRec, AidPaid, AidRec FROM wide
"""

IMPUTED_SHARE_SQL = _PAIR_ACCOUNTS + """,
imp AS (
  SELECT m.region, f.flow,
    sum(f.paid) FILTER (WHERE f.paid_raw IS NULL) AS paid, sum(f.rec) FILTER (WHERE f.rec_raw IS NULL) AS rec
  FROM final f JOIN region_maps m ON m.economy = f.economy AND m.version = 'v12' AND m.region IS NOT NULL
  WHERE f.flow IN ('rem', 'aid')
  GROUP BY m.region, f.flow
),
sh AS (
  SELECT r.region, CASE r.flow WHEN 'rem' THEN 'Rem' ELSE 'Aid' END || 'Paid' AS sheet, r.paid AS total,
         coalesce(i.paid / 1000000.0, 0.0) AS imputed
  FROM rolled r LEFT JOIN imp i USING (region, flow) WHERE r.flow IN ('rem', 'aid')
  UNION ALL
  SELECT r.region, CASE r.flow WHEN 'rem' THEN 'Rem' ELSE 'Aid' END || 'Rec', r.rec,
         coalesce(i.rec / 1000000.0, 0.0)
  FROM rolled r LEFT JOIN imp i USING (region, flow) WHERE r.flow IN ('rem', 'aid')
)
SELECT sheet, region, total, imputed, imputed / NULLIF(total, 0) AS share FROM sh
"""

ROLLUP_CONSERVATION_SQL = _PAIR_ACCOUNTS + """,
sides AS (
  SELECT flow, 'paid' AS side, economy, paid AS value FROM final WHERE paid IS NOT NULL
  UNION ALL SELECT flow, 'rec', economy, rec FROM final WHERE rec IS NOT NULL
),
maps AS (SELECT economy, region FROM region_maps WHERE version = 'v12' AND region IS NOT NULL),
listed AS (SELECT region FROM region_sets WHERE version = 'v12'),
e AS (SELECT flow, side, sum(value) / 1000000.0 AS economy_total FROM sides GROUP BY ALL),
u AS (SELECT flow, side, sum(value) / 1000000.0 AS unmapped FROM sides
      WHERE economy NOT IN (SELECT economy FROM maps) GROUP BY ALL),
l AS (SELECT s.flow, s.side, sum(s.value) / 1000000.0 AS unlisted FROM sides s JOIN maps m USING (economy)
      WHERE m.region NOT IN (SELECT region FROM listed) GROUP BY ALL),
rt AS (SELECT flow, 'paid' AS side, sum(paid) AS region_total FROM rolled GROUP BY flow
       UNION ALL SELECT flow, 'rec', sum(rec) FROM rolled GROUP BY flow),
k AS (SELECT f.flow, s.side FROM (VALUES ('comp'), ('pi'), ('rem'), ('aid')) f(flow)
      CROSS JOIN (VALUES ('paid'), ('rec')) s(side))
SELECT k.flow, k.side, coalesce(economy_total, 0) AS economy_total, coalesce(unmapped, 0) AS unmapped,
       coalesce(unlisted, 0) AS unlisted, coalesce(region_total, 0) AS region_total,
       coalesce(economy_total, 0) - coalesce(region_total, 0) AS gap
FROM k LEFT JOIN e USING (flow, side) LEFT JOIN u USING (flow, side)
LEFT JOIN l USING (flow, side) LEFT JOIN rt USING (flow, side)
"""

MANUAL_FIGURES_DUE_SQL = _with(_PANEL, _BOP, _RUN_YEARS, _accounts("SELECT year FROM ry")) + """,
applied AS (
  SELECT coalesce(i.indicator, e.indicator) AS indicator, coalesce(i.economy, e.economy) AS economy,
         coalesce(i.year, e.year) AS year, CASE WHEN e.indicator IS NOT NULL THEN e.value ELSE i.value END AS value
  FROM interp i FULL OUTER JOIN eff e USING (indicator, economy, year)
),
known AS (SELECT * FROM applied WHERE value IS NOT NULL),
due AS (
  SELECT r.year, g.economy,
         CASE WHEN EXISTS (SELECT 1 FROM known k WHERE k.indicator = 'SP.POP.TOTL' AND k.economy = g.economy AND k.year = r.year)
              THEN 'gdp' ELSE 'population' END AS missing
  FROM grp g CROSS JOIN ry r
  WHERE NOT EXISTS (SELECT 1 FROM gfill f WHERE f.economy = g.economy AND f.year = r.year AND f.gdp IS NOT NULL)
)
SELECT d.year, d.economy, d.missing,
       max(k.year) FILTER (WHERE k.year < d.year) AS before_year, arg_max(k.value, k.year) FILTER (WHERE k.year < d.year) AS before_value,
       min(k.year) FILTER (WHERE k.year > d.year) AS after_year, arg_min(k.value, k.year) FILTER (WHERE k.year > d.year) AS after_value
FROM due d LEFT JOIN known k ON k.economy = d.economy
  AND k.indicator = CASE d.missing WHEN 'gdp' THEN 'NY.GDP.MKTP.CD' ELSE 'SP.POP.TOTL' END
GROUP BY d.year, d.economy, d.missing
"""

SOURCE_RECONCILIATION_SQL = _with(_PANEL, _BOP) + """,
items AS (
  SELECT economy, CASE side WHEN 'DB_T' THEN 'paid' ELSE 'rec' END AS side, indicator, year,
         CASE WHEN count(DISTINCT series_code) = 1 THEN max(value) END AS value
  FROM bop_long WHERE currency = 'USD' AND freq = 'A' AND side IN ('DB_T', 'CD_T') GROUP BY ALL
),
ex AS (
  SELECT f.flow, a.side, a.economy, a.year, (a.value + b.value) * 1000000.0 AS extract
  FROM (VALUES ('pi', 'Investment income'), ('rem', 'Personal transfers')) f(flow, item)
  JOIN items a ON a.indicator = 'Compensation of employees'
  JOIN items b ON b.indicator = f.item AND b.economy = a.economy AND b.side = a.side AND b.year = a.year
  WHERE a.value + b.value IS NOT NULL
),
dl AS (
  SELECT CASE WHEN indicator LIKE '%GSR.FCTY%' THEN 'pi' ELSE 'rem' END AS flow,
         CASE WHEN indicator LIKE 'BM%' THEN 'paid' ELSE 'rec' END AS side, economy, year, value AS downloaded
  FROM cur WHERE indicator IN ('BM.GSR.FCTY.CD', 'BX.GSR.FCTY.CD', 'BM.TRF.PWKR.CD.DT', 'BX.TRF.PWKR.CD.DT')
    AND value IS NOT NULL AND year IN (SELECT year FROM bop_long)
)
SELECT flow, side, economy, year, downloaded, extract, downloaded - extract AS difference,
       CASE WHEN downloaded = extract THEN 0.0 ELSE abs(downloaded - extract) / greatest(abs(downloaded), abs(extract)) END AS rel_difference
FROM dl FULL OUTER JOIN ex USING (flow, side, economy, year)
"""

ACCOUNTS_TRACE_SQL = _PAIR_ACCOUNTS + """,
uses AS (SELECT * FROM (VALUES ('rem', 'paid', 'RemPaid', 1), ('rem', 'rec', 'RemRec', 1), ('pi', 'paid', 'InvPaid', 1),
  ('pi', 'rec', 'InvRec', 1), ('comp', 'paid', 'InvPaid', -1), ('comp', 'rec', 'InvRec', -1), ('aid', 'paid', 'AidPaid', 1),
  ('aid', 'rec', 'AidRec', 1)) u(flow, side, sheet, sign)),
homes AS (SELECT economy, region, count(*) AS n FROM region_maps WHERE version = 'v12'
          AND region IN (SELECT region FROM region_sets WHERE version = 'v12') GROUP BY economy, region),
sides AS (
  SELECT f.flow, 'paid' AS side, f.economy, f.paid_raw IS NULL AS imputed, p.paid AS source_value, f.paid AS final_value
  FROM final f JOIN paired p USING (flow, economy, year) WHERE f.paid IS NOT NULL
  UNION ALL SELECT f.flow, 'rec', f.economy, f.rec_raw IS NULL, p.rec, f.rec
  FROM final f JOIN paired p USING (flow, economy, year) WHERE f.rec IS NOT NULL
)
SELECT 'v12' AS version, 2019 AS year, sheet, region, flow, economy, imputed, source_value, final_value,
       sign * final_value * n / 1000000.0 AS contribution
FROM sides JOIN uses USING (flow, side) JOIN homes USING (economy)
"""

#: The same accounts from rows up to a moment, as a statement over the tables ``indicator_obs`` and ``overrides`` as
#: they stood then.
_THEN = FLOW_ACCOUNTS_SQL.replace("WITH ", """WITH
past_obs AS (SELECT * FROM indicator_obs WHERE fetched_at <= TIMESTAMP '2026-07-15 00:00:00'),
past_overrides AS (SELECT * FROM overrides WHERE entered_at <= TIMESTAMP '2026-07-15 00:00:00'),""", 1).replace(
    "FROM indicator_obs\n", "FROM past_obs\n").replace("FROM overrides)", "FROM past_overrides)")

ACCOUNTS_REVISION_SQL = f"""
SELECT version, year, sheet, ord, region, t.value AS old_value, n.value AS new_value, n.value - t.value AS change
FROM ({FLOW_ACCOUNTS_SQL}) n JOIN ({_THEN}) t USING (version, year, sheet, ord, region)
"""

_ALL_VERSIONS = "SELECT DISTINCT version, 2019 AS year FROM region_sets"

VERSION_TOTALS_SQL = _with(_PANEL, _BOP, _accounts(_Y), _regions(_ALL_VERSIONS)) + """,
sheets AS (""" + _SHEETS + """)
SELECT version, sheet, sum(value) AS total, count(*) AS regions, count(*) FILTER (WHERE value = 0) AS empty
FROM sheets GROUP BY version, sheet
"""

FLOW_ACCOUNTS_ALL_SQL = _with(
    _PANEL, _BOP, _RUN_YEARS, _accounts("SELECT year FROM ry"),
    _regions("SELECT v.version, r.year FROM (SELECT DISTINCT version FROM region_sets) v CROSS JOIN ry r"),
) + _SHEETS

_REQUESTS = """
req AS (
  SELECT request_id, year, version,
    CASE WHEN version NOT IN (SELECT version FROM region_sets) THEN 'unknown_version'
         WHEN year NOT IN (SELECT year FROM ry) THEN 'year_off_axis'
         WHEN row_number() OVER (PARTITION BY year, version ORDER BY request_id) > 1 THEN 'repeat'
         ELSE 'ok' END AS status
  FROM run_requests
)"""

REQUEST_VALIDATION_SQL = _with(_PANEL, _BOP, _RUN_YEARS, _REQUESTS) + """
SELECT request_id, year, version, status FROM req
"""

FLOW_ACCOUNTS_BATCH_SQL = _with(
    _PANEL, _BOP, _RUN_YEARS, _REQUESTS,
    _accounts("SELECT DISTINCT year FROM req WHERE status = 'ok'"),
    _regions("SELECT DISTINCT version, year FROM req WHERE status = 'ok'"),
) + _SHEETS

RESULT_WRITE_SQL = _with(
    _PANEL, _BOP, _accounts("SELECT * FROM (VALUES (2019), (2017)) t(year)"),
    _regions("SELECT * FROM (VALUES ('v12', 2019), ('v11c', 2017), ('v11c', 2019)) t(version, year)"),
) + _SHEETS

MAPPING_VALIDATION_SQL = """
SELECT version, economy, 'null_region' AS issue, NULL AS region, count(*) AS count
FROM region_maps WHERE region IS NULL GROUP BY version, economy
UNION ALL
SELECT m.version, m.economy, 'not_in_set', m.region, count(*)
FROM region_maps m WHERE m.region IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM region_sets s WHERE s.version = m.version AND s.region = m.region)
GROUP BY m.version, m.economy, m.region
UNION ALL
SELECT version, economy, 'repeated', NULL, count(*) FROM region_maps GROUP BY version, economy HAVING count(*) > 1
UNION ALL
SELECT version, economy, 'unknown_version', NULL, count(*) FROM region_maps
WHERE version NOT IN (SELECT version FROM region_sets) GROUP BY version, economy
"""

REGION_SET_CHECK_SQL = """
SELECT s.version, s.region, 'empty' AS kind, s.ord, 0 AS n_economies
FROM region_sets s
WHERE NOT EXISTS (SELECT 1 FROM region_maps m WHERE m.version = s.version AND m.region = s.region)
UNION ALL
SELECT m.version, m.region, 'unlisted', NULL, count(DISTINCT m.economy)
FROM region_maps m WHERE m.region IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM region_sets s WHERE s.version = m.version AND s.region = m.region)
GROUP BY m.version, m.region
"""

GROUP_LABEL_VARIANTS_SQL = """
WITH labels AS (
  SELECT grp AS label, lower(regexp_replace(grp, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS economies
  FROM donor_groups WHERE grp IS NOT NULL GROUP BY grp
)
SELECT canonical, label, economies FROM labels
WHERE canonical IN (SELECT canonical FROM labels GROUP BY canonical HAVING count(*) > 1)
"""

VERSION_CROSSWALK_SQL = """
SELECT economy,
  coalesce(list_sort(list(DISTINCT region) FILTER (WHERE version = 'v9a' AND region IS NOT NULL)), []) AS v9a,
  coalesce(list_sort(list(DISTINCT region) FILTER (WHERE version = 'v10a' AND region IS NOT NULL)), []) AS v10a,
  coalesce(list_sort(list(DISTINCT region) FILTER (WHERE version = 'v11c' AND region IS NOT NULL)), []) AS v11c,
  coalesce(list_sort(list(DISTINCT region) FILTER (WHERE version = 'v12' AND region IS NOT NULL)), []) AS v12
FROM region_maps GROUP BY economy
"""

REGION_BRIDGE_SQL = _with(_PANEL, _BOP, _accounts(_Y)) + """
SELECT a.version AS from_version, v.version AS to_version, a.region AS from_region, b.region AS to_region,
       count(*) AS economies, sum(g.gdp) AS gdp,
       sum(g.gdp) / NULLIF(sum(sum(g.gdp)) OVER (PARTITION BY a.version, v.version, a.region), 0) AS share
FROM gfill g
JOIN (SELECT DISTINCT version, economy, region FROM region_maps SEMI JOIN region_sets USING (version, region)) a
  ON a.economy = g.economy
JOIN (SELECT DISTINCT version FROM region_sets) v ON v.version <> a.version
LEFT JOIN (SELECT DISTINCT version, economy, region FROM region_maps SEMI JOIN region_sets USING (version, region)) b
  ON b.economy = g.economy AND b.version = v.version
WHERE g.gdp IS NOT NULL
GROUP BY a.version, v.version, a.region, b.region
"""

COVERAGE_STREAM_SQL = _with(_PANEL) + """
SELECT indicator, year, count(*) AS cells, count(value) AS reported, count(DISTINCT economy) AS economies_seen
FROM cur GROUP BY indicator, year
"""

FETCH_DAY_COUNTS_SQL = """
SELECT indicator, time_bucket(INTERVAL 1 DAY, fetched_at) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_values, count(DISTINCT batch_id) AS batches
FROM indicator_obs GROUP BY 1, 2
"""

LATE_BATCH_REPORT_SQL = """
WITH b AS (
  SELECT batch_id, min(fetched_at) AS fetched_at, max(fetched_at) AS latest, min(arrived_at) AS arrived_at
  FROM indicator_obs LEFT JOIN batch_arrivals USING (batch_id) GROUP BY batch_id
),
seen AS (
  SELECT b.batch_id, b.arrived_at, b.fetched_at, max(o.latest) AS latest_seen
  FROM b LEFT JOIN b o ON o.arrived_at < b.arrived_at GROUP BY ALL
),
hours AS (
  SELECT *, CASE WHEN arrived_at IS NOT NULL
                 THEN greatest(coalesce(epoch_us(latest_seen) - epoch_us(fetched_at), 0), 0) / 3.6e9 END AS lateness_hours
  FROM seen
)
SELECT *, lateness_hours >= 24 AS late FROM hours
"""

MAPPING_PROPOSAL_SQL = """
WITH usable AS (SELECT DISTINCT version, economy, region FROM region_maps SEMI JOIN region_sets USING (version, region)),
missing AS (
  SELECT v.version, e.economy FROM (SELECT DISTINCT version FROM region_sets) v CROSS JOIN (SELECT DISTINCT economy FROM usable) e
  ANTI JOIN usable u ON u.version = v.version AND u.economy = e.economy
),
votes AS (
  SELECT m.version, m.economy, there.region, count(*) AS votes
  FROM missing m
  JOIN usable own ON own.economy = m.economy AND own.version <> m.version
  JOIN usable alike ON alike.version = own.version AND alike.region = own.region AND alike.economy <> m.economy
  JOIN usable there ON there.version = m.version AND there.economy = alike.economy
  GROUP BY ALL
),
ranked AS (
  SELECT *, sum(votes) OVER (PARTITION BY version, economy) AS cast_votes,
         row_number() OVER (PARTITION BY version, economy ORDER BY votes DESC, region) AS rn FROM votes
)
SELECT m.version, m.economy, r.region, coalesce(r.votes, 0) AS votes, r.votes / r.cast_votes AS share
FROM missing m LEFT JOIN ranked r ON r.version = m.version AND r.economy = m.economy AND r.rn = 1
"""

#: Every flow is really run again without each economy's report.
ACCOUNTS_SENSITIVITY_SQL = _with(_PANEL, _BOP, _accounts(_Y), _regions(_PAIR)) + """,
hidden AS (SELECT flow, economy AS without, grp AS own_grp FROM pf WHERE paid IS NOT NULL OR rec IS NOT NULL),
rerun AS (
  SELECT h.without, p.flow, p.economy, p.grp, p.weight,
         CASE WHEN p.economy <> h.without THEN p.paid END AS paid, CASE WHEN p.economy <> h.without THEN p.rec END AS rec
  FROM hidden h JOIN pf p ON p.flow = h.flow
),
new_ratio AS (
  SELECT without, flow, grp, sum(paid) / NULLIF(sum(weight), 0) AS rp, sum(rec) / NULLIF(sum(weight), 0) AS rr
  FROM rerun WHERE paid IS NOT NULL AND rec IS NOT NULL GROUP BY ALL
),
refilled AS (
  SELECT r.without, r.flow, r.economy, coalesce(r.paid, r.weight * n.rp) AS paid, coalesce(r.rec, r.weight * n.rr) AS rec
  FROM rerun r LEFT JOIN new_ratio n ON n.without = r.without AND n.flow = r.flow AND n.grp = r.grp
),
new_total AS (
  SELECT without, flow, coalesce(sum(paid), 0) AS tp, coalesce(sum(rec), 0) AS tr FROM refilled GROUP BY ALL
),
new_region AS (
  SELECT without, flow, region, sum(greatest(paid * ((tp + tr) / 2 / NULLIF(tp, 0)), CASE WHEN tp <> 0 AND paid IS NOT NULL THEN 0 END)) AS paid,
         sum(greatest(rec * ((tp + tr) / 2 / NULLIF(tr, 0)), CASE WHEN tr <> 0 AND rec IS NOT NULL THEN 0 END)) AS rec
  FROM refilled JOIN new_total USING (without, flow) JOIN region_maps m USING (economy)
  WHERE m.version = 'v12' GROUP BY ALL
)
SELECT h.flow, h.without AS economy, h.own_grp AS grp,
       sum(abs(coalesce(n.paid, 0) / 1000000.0 - o.paid)) AS moved_paid, sum(abs(coalesce(n.rec, 0) / 1000000.0 - o.rec)) AS moved_rec
FROM hidden h JOIN rolled o ON o.flow = h.flow
LEFT JOIN new_region n ON n.without = h.without AND n.flow = h.flow AND n.region = o.region
GROUP BY ALL
"""

#: The errors between which each median may lie, by rank. Not in ``ALL``, since the job's medians come from a sketch.
FILL_BACKTEST_BOUNDS_SQL = _with(_PANEL) + """,
k AS (
  SELECT c.indicator, c.economy, a.pos, c.value FROM cur c JOIN axis a USING (indicator, year)
  SEMI JOIN (SELECT economy FROM donor_groups WHERE grp IS NOT NULL) g USING (economy) WHERE c.value IS NOT NULL
),
tests AS (
  SELECT b.indicator, 'carried' AS kind, b.pos - a.pos AS steps, a.value AS estimate, b.value AS hidden
  FROM k a JOIN k b ON a.indicator = b.indicator AND a.economy = b.economy AND a.pos < b.pos
  UNION ALL
  SELECT indicator, 'interpolated', p1 - p0, (v1 - v0) / (p1 - p0) * (pos - p0) + v0, value FROM (
    SELECT *, lag(pos) OVER w AS p0, lag(value) OVER w AS v0, lead(pos) OVER w AS p1, lead(value) OVER w AS v1
    FROM k WINDOW w AS (PARTITION BY indicator, economy ORDER BY pos)) WHERE p0 IS NOT NULL AND p1 IS NOT NULL
),
errors AS (
  SELECT indicator, kind, steps, list_sort(list(abs(estimate - hidden) / abs(hidden))) AS e FROM tests WHERE hidden <> 0 GROUP BY ALL
)
SELECT indicator, kind, steps, len(e) AS tested, e[CAST(ceil(0.49 * len(e)) AS INTEGER)] AS lowest,
       e[CAST(ceil(0.51 * len(e)) AS INTEGER)] AS highest
FROM errors
"""

ALL = {
    "accounts_sensitivity": ACCOUNTS_SENSITIVITY_SQL,
    "mapping_proposal": MAPPING_PROPOSAL_SQL,
    "accounts_revision": ACCOUNTS_REVISION_SQL,
    "accounts_trace": ACCOUNTS_TRACE_SQL,
    "late_batch_report": LATE_BATCH_REPORT_SQL,
    "manual_figures_due": MANUAL_FIGURES_DUE_SQL,
    "source_reconciliation": SOURCE_RECONCILIATION_SQL,
    "flow_accounts": FLOW_ACCOUNTS_SQL,
    "flow_accounts_refresh": FLOW_ACCOUNTS_SQL,
    "flow_accounts_all": FLOW_ACCOUNTS_ALL_SQL,
    "flow_accounts_batch": FLOW_ACCOUNTS_BATCH_SQL,
    "result_write": RESULT_WRITE_SQL,
    "accounts_wide": ACCOUNTS_WIDE_SQL,
    "derive_difference": DERIVE_DIFFERENCE_SQL,
    "negative_investment": NEGATIVE_INVESTMENT_SQL,
    "rollup_conservation": ROLLUP_CONSERVATION_SQL,
    "imputed_share": IMPUTED_SHARE_SQL,
    "version_totals": VERSION_TOTALS_SQL,
    "version_crosswalk": VERSION_CROSSWALK_SQL,
    "region_bridge": REGION_BRIDGE_SQL,
    "region_rollup": REGION_ROLLUP_SQL,
    "region_indicator_panel": REGION_INDICATOR_PANEL_SQL,
    "align_to_weight": ALIGN_TO_WEIGHT_SQL,
    "group_ratios": GROUP_RATIOS_SQL,
    "ratio_impute": RATIO_IMPUTE_SQL,
    "gdp_fill": GDP_FILL_SQL,
    "gdp_fill_all_years": GDP_FILL_ALL_YEARS_SQL,
    "ratio_impute_paired": RATIO_IMPUTE_PAIRED_SQL,
    "flow_imbalance": FLOW_IMBALANCE_SQL,
    "imbalance_history": IMBALANCE_HISTORY_SQL,
    "balance_flows": BALANCE_FLOWS_SQL,
    "impute_and_balance": IMPUTE_AND_BALANCE_SQL,
    "clip_report": CLIP_REPORT_SQL,
    "donor_coverage": DONOR_COVERAGE_SQL,
    "dropped_economies": DROPPED_ECONOMIES_SQL,
    "impute_backtest": IMPUTE_BACKTEST_SQL,
    "top_contributors": TOP_CONTRIBUTORS_SQL,
    "flow_panel": FLOW_PANEL_SQL,
    "scan_indicators": SCAN_INDICATORS_SQL,
    "obs_current": OBS_CURRENT_SQL,
    "obs_current_stream": OBS_CURRENT_SQL,
    "obs_merge": OBS_CURRENT_SQL,
    "obs_quarantine": OBS_QUARANTINE_SQL,
    "duplicate_fetch_report": DUPLICATE_FETCH_REPORT_SQL,
    "revision_summary": REVISION_SUMMARY_SQL,
    "coverage_stream": COVERAGE_STREAM_SQL,
    "fetch_day_counts": FETCH_DAY_COUNTS_SQL,
    "interpolate_linear": INTERPOLATE_LINEAR_SQL,
    "indicator_years": INDICATOR_YEARS_SQL,
    "indicator_since": INDICATOR_SINCE_SQL,
    "drop_empty_series": DROP_EMPTY_SERIES_SQL,
    "indicator_wide": INDICATOR_WIDE_SQL,
    "coverage_profile": COVERAGE_PROFILE_SQL,
    "gap_profile": GAP_PROFILE_SQL,
    "apply_overrides": APPLY_OVERRIDES_SQL,
    "override_audit": OVERRIDE_AUDIT_SQL,
    "fill_flags": FILL_FLAGS_SQL,
    "bop_wide_to_long": BOP_WIDE_TO_LONG_SQL,
    "bop_interpolate_all": BOP_INTERPOLATE_ALL_SQL,
    "bop_side_extract": BOP_SIDE_EXTRACT_SQL,
    "bop_duplicate_series": BOP_DUPLICATE_SERIES_SQL,
    "mapping_validation": MAPPING_VALIDATION_SQL,
    "region_set_check": REGION_SET_CHECK_SQL,
    "request_validation": REQUEST_VALIDATION_SQL,
    "group_label_variants": GROUP_LABEL_VARIANTS_SQL,
}
