"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a self-contained query over views named after the tables
(``atm_feed``, ``atm_feed_test``, ``forecast_submissions``, ``atm_metadata``,
``atm_region_lookup``). They are written independently of the Spark plans, as
plain set logic, and the tests compare both on the same data.
"""

from __future__ import annotations

# A valid day: ISO date, optional single space and time of day; white space around ignored.
_DAY_RE = r"^\s*(\d{4}-\d{2}-\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*$"
# A plain finite decimal number with optional sign and exponent.
_NUM_RE = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"


def _day(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '{_DAY_RE}') "
        f"THEN try_strptime(regexp_extract({col}, '{_DAY_RE}', 1), '%Y-%m-%d')::DATE END)"
    )


def _num(col: str) -> str:
    value = f"TRY_CAST(regexp_extract({col}, '{_NUM_RE}', 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({col}, '{_NUM_RE}') AND isfinite({value}) THEN {value} END)"


def _truthy(col: str) -> str:
    return f"coalesce(lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) IN ('1', 'true', 'yes', 'y'), false)"


def _typed(table: str) -> str:
    return f"""
    SELECT row_seq, {_day('dt')} AS dt, atm_id,
           {_num('total_withdrawn_amount_kwd')} AS withdrawn_kwd,
           {_num('total_withdraw_txn_count')} AS withdraw_count,
           {_num('total_deposited_amount_kwd')} AS deposited_kwd,
           {_num('total_deposit_txn_count')} AS deposit_count,
           region, dup_flag, {_day('reported_dt')} AS reported_dt
    FROM {table}"""


def _clip(col: str) -> str:
    return f"CASE WHEN {col} < 0 THEN 0.0 ELSE {col} END"


def _merged(table: str) -> str:
    return f"""
    kept AS (
      SELECT row_seq, dt, atm_id, region,
             {_clip('withdrawn_kwd')} AS withdrawn_kwd, {_clip('withdraw_count')} AS withdraw_count,
             {_clip('deposited_kwd')} AS deposited_kwd, {_clip('deposit_count')} AS deposit_count
      FROM ({_typed(table)}) t
      WHERE atm_id IS NOT NULL AND dt IS NOT NULL AND NOT {_truthy('dup_flag')}
    ),
    merged AS (
      SELECT dt, atm_id,
             arg_min(region, row_seq) FILTER (WHERE region IS NOT NULL) AS region,
             coalesce(sum(withdrawn_kwd), 0.0) AS withdrawn_kwd,
             coalesce(sum(withdraw_count), 0.0) AS withdraw_count,
             coalesce(sum(deposited_kwd), 0.0) AS deposited_kwd,
             coalesce(sum(deposit_count), 0.0) AS deposit_count
      FROM kept GROUP BY dt, atm_id
    )"""


def _aligned(table: str) -> str:
    return f"""{_merged(table)},
    spans AS (SELECT atm_id, min(dt) AS lo, max(dt) AS hi FROM merged GROUP BY atm_id),
    days AS (
      SELECT s.atm_id, CAST(g.d AS DATE) AS dt
      FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo::TIMESTAMP, s.hi::TIMESTAMP, INTERVAL 1 DAY)) AS d) g
    ),
    grid AS (
      SELECT d.dt, d.atm_id, m.region AS raw_region, m.withdrawn_kwd, m.withdraw_count,
             m.deposited_kwd, m.deposit_count, m.atm_id IS NULL AS is_gap
      FROM days d LEFT JOIN merged m ON m.atm_id = d.atm_id AND m.dt = d.dt
    ),
    aligned AS (
      SELECT dt, atm_id,
             coalesce(
               last_value(raw_region IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(raw_region IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS region,
             withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count, is_gap
      FROM grid
    )"""


def _cap(col: str) -> str:
    return f"CASE WHEN a.{col} > c.{col} THEN c.{col} ELSE a.{col} END AS {col}"


def _panel(table: str) -> str:
    return f"""{_aligned(table)},
    caps AS (
      SELECT atm_id,
             quantile_cont(withdrawn_kwd, 0.995) AS withdrawn_kwd,
             quantile_cont(withdraw_count, 0.995) AS withdraw_count,
             quantile_cont(deposited_kwd, 0.995) AS deposited_kwd,
             quantile_cont(deposit_count, 0.995) AS deposit_count
      FROM merged GROUP BY atm_id
    ),
    panel AS (
      SELECT a.dt, a.atm_id, a.region,
             {_cap('withdrawn_kwd')}, {_cap('withdraw_count')}, {_cap('deposited_kwd')}, {_cap('deposit_count')}
      FROM aligned a JOIN caps c USING (atm_id)
    )"""


TYPED_FEED_SQL = f"SELECT * FROM ({_typed('atm_feed')})"

MERGED_DAILY_TOTALS_SQL = f"""WITH {_merged('atm_feed')}
SELECT dt, atm_id, region, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count FROM merged"""

ALIGNED_DAILY_GRID_SQL = f"""WITH {_aligned('atm_feed')}
SELECT dt, atm_id, region, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count, is_gap FROM aligned"""

CLEAN_PANEL_SQL = f"""WITH {_panel('atm_feed')}
SELECT dt, atm_id, region, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count FROM panel"""

HOLDOUT_ACTUALS_SQL = f"""WITH {_panel('atm_feed_test')}
SELECT dt, atm_id, region, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count FROM panel"""

QUANTILE_CAPS_SQL = f"""WITH {_merged('atm_feed')}
SELECT atm_id,
       quantile_cont(withdrawn_kwd, 0.995) AS cap_withdrawn_kwd,
       quantile_cont(withdraw_count, 0.995) AS cap_withdraw_count,
       quantile_cont(deposited_kwd, 0.995) AS cap_deposited_kwd,
       quantile_cont(deposit_count, 0.995) AS cap_deposit_count
FROM merged GROUP BY atm_id"""

CLEANING_AUDIT_SQL = f"""WITH t AS ({_typed('atm_feed')}),
k AS (SELECT *, atm_id IS NOT NULL AND dt IS NOT NULL AS keyed, {_truthy('dup_flag')} AS flagged FROM t),
kept AS (SELECT * FROM k WHERE keyed AND NOT flagged),
spans AS (SELECT atm_id, count(DISTINCT dt) AS days, max(dt) - min(dt) + 1 AS span FROM kept GROUP BY atm_id)
SELECT
  (SELECT count(*) FROM k WHERE NOT keyed) AS null_key_rows,
  (SELECT count(*) FROM k WHERE keyed AND flagged) AS flagged_rows,
  (SELECT count(*) FROM kept WHERE withdrawn_kwd < 0) AS negative_withdrawn,
  (SELECT count(*) FROM kept WHERE withdraw_count < 0) AS negative_withdraw_count,
  (SELECT count(*) FROM kept WHERE deposited_kwd < 0) AS negative_deposited,
  (SELECT count(*) FROM kept WHERE deposit_count < 0) AS negative_deposit_count,
  (SELECT count(*) FROM kept) AS kept_rows,
  (SELECT coalesce(sum(days), 0) FROM spans)::BIGINT AS merged_rows,
  (SELECT coalesce(sum(span), 0) FROM spans)::BIGINT AS aligned_rows"""

PANEL_SUMMARY_SQL = f"""WITH {_panel('atm_feed')}
SELECT min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS rows, count(DISTINCT atm_id) AS atms FROM panel"""


def _observations(table: str) -> str:
    return f"""obs AS (
      SELECT row_seq, dt, atm_id,
             greatest(coalesce(withdrawn_kwd, 0.0), 0.0) AS withdrawn_kwd,
             greatest(coalesce(withdraw_count, 0.0), 0.0) AS withdraw_count
      FROM ({_typed(table)}) t WHERE atm_id IS NOT NULL AND dt IS NOT NULL
    )"""


PREPARE_OBSERVATIONS_SQL = f"WITH {_observations('atm_feed')} SELECT * FROM obs"

FIT_NAIVE_SQL = f"""WITH {_observations('atm_feed')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY dt DESC, row_seq DESC) AS r FROM obs)
SELECT atm_id, withdrawn_kwd AS last_withdrawn_kwd, withdraw_count AS last_withdraw_count FROM ranked WHERE r = 1"""

LAST_REPORT_PER_DAY_SQL = f"""WITH {_observations('atm_feed')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY atm_id, dt ORDER BY row_seq DESC) AS r FROM obs)
SELECT row_seq, dt, atm_id, withdrawn_kwd, withdraw_count FROM ranked WHERE r = 1"""

FIT_MOVING_AVERAGE_SQL = f"""WITH {_observations('atm_feed')},
daily AS (
  SELECT *, row_number() OVER (PARTITION BY atm_id, dt ORDER BY row_seq DESC) AS r FROM obs
),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY dt DESC) AS recency FROM daily WHERE r = 1
)
SELECT atm_id, greatest(avg(withdrawn_kwd), 0.0) AS ma_kwd, greatest(avg(withdraw_count), 0.0) AS ma_cnt,
       14::BIGINT AS "window", count(*) AS n_used
FROM recent WHERE recency <= 14 GROUP BY atm_id"""

DISTINCT_REQUESTS_SQL = f"""SELECT DISTINCT dt, atm_id FROM ({_typed('atm_feed_test')}) t
WHERE dt IS NOT NULL AND atm_id IS NOT NULL"""

UNSEEN_REQUESTS_SQL = f"""WITH {_observations('atm_feed')}
SELECT DISTINCT dt, atm_id FROM ({_typed('atm_feed_test')}) t
WHERE dt IS NOT NULL AND atm_id IS NOT NULL AND atm_id NOT IN (SELECT atm_id FROM obs)"""

# SES as a recursive fold over each machine's ordered series, one recursion per constant.
_ALPHAS_SQL = "SELECT 0.05::DOUBLE + i * ((0.95::DOUBLE - 0.05::DOUBLE) / 18) AS alpha FROM range(19) r(i)"


def _ses_grid(table: str) -> str:
    return f"""{_observations(table)},
    series AS (
      SELECT atm_id, dt, withdrawn_kwd AS kwd, withdraw_count AS cnt,
             row_number() OVER (PARTITION BY atm_id ORDER BY dt, row_seq) AS pos
      FROM obs
    ),
    alphas AS ({_ALPHAS_SQL}),
    fold AS (
      SELECT s.atm_id, a.alpha, s.pos, s.kwd AS lvl_k, 0.0::DOUBLE AS sse_k, s.cnt AS lvl_c, 0.0::DOUBLE AS sse_c
      FROM series s, alphas a WHERE s.pos = 1
      UNION ALL
      SELECT f.atm_id, f.alpha, s.pos,
             f.alpha * s.kwd + (1 - f.alpha) * f.lvl_k, f.sse_k + (s.kwd - f.lvl_k) * (s.kwd - f.lvl_k),
             f.alpha * s.cnt + (1 - f.alpha) * f.lvl_c, f.sse_c + (s.cnt - f.lvl_c) * (s.cnt - f.lvl_c)
      FROM fold f JOIN series s ON s.atm_id = f.atm_id AND s.pos = f.pos + 1
    ),
    final AS (
      SELECT f.* FROM fold f JOIN (SELECT atm_id, max(pos) AS n FROM series GROUP BY atm_id) m
        ON m.atm_id = f.atm_id AND f.pos = m.n
    )"""


SES_ALPHA_GRID_SQL = f"""WITH RECURSIVE {_ses_grid('atm_feed')}
SELECT atm_id, 'withdrawn_kwd' AS measure, alpha, sse_k AS sse, lvl_k AS level FROM final
UNION ALL
SELECT atm_id, 'withdraw_count' AS measure, alpha, sse_c AS sse, lvl_c AS level FROM final"""

FIT_SES_SQL = f"""WITH RECURSIVE {_ses_grid('atm_feed')},
best AS (
  SELECT atm_id, pos AS n,
         arg_min(lvl_k, (sse_k, alpha)) AS lvl_k, arg_min(alpha, (sse_k, alpha)) AS a_k,
         arg_min(lvl_c, (sse_c, alpha)) AS lvl_c, arg_min(alpha, (sse_c, alpha)) AS a_c
  FROM final GROUP BY atm_id, pos
),
last_day AS (SELECT atm_id, max(dt) AS last_train_dt FROM obs GROUP BY atm_id)
SELECT b.atm_id,
       greatest(b.lvl_k, 0.0) AS ses_level_kwd, greatest(b.lvl_c, 0.0) AS ses_level_cnt,
       CASE WHEN n = 1 THEN 0.3 ELSE a_k END AS alpha_kwd, CASE WHEN n = 1 THEN 0.3 ELSE a_c END AS alpha_cnt,
       n::BIGINT AS n_used_kwd, n::BIGINT AS n_used_cnt, l.last_train_dt
FROM best b JOIN last_day l USING (atm_id)"""


def _repaired() -> str:
    return f"""{_panel('atm_feed_test')},
    repaired AS (
      SELECT dt, atm_id,
             greatest(coalesce(
               last_value(withdrawn_kwd IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(withdrawn_kwd IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0.0), 0.0) AS withdrawn_kwd,
             greatest(coalesce(
               last_value(withdraw_count IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(withdraw_count IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0.0), 0.0) AS withdraw_count
      FROM panel
    )"""


REPAIRED_ACTUALS_SQL = f"WITH {_repaired()} SELECT * FROM repaired"


def _grid() -> str:
    return f"""{_repaired()},
    subs AS (
      SELECT row_seq, {_day('dt')} AS dt, atm_id,
             {_num('predicted_withdrawn_kwd')} AS pa, {_num('predicted_withdraw_count')} AS pc
      FROM forecast_submissions
    ),
    latest AS (
      SELECT dt, atm_id, pa, pc FROM (
        SELECT *, row_number() OVER (PARTITION BY atm_id, dt ORDER BY row_seq DESC) AS r
        FROM subs WHERE dt IS NOT NULL AND atm_id IS NOT NULL) WHERE r = 1
    ),
    e AS (SELECT DISTINCT atm_id FROM repaired),
    d AS (SELECT DISTINCT dt FROM latest),
    short AS (SELECT (SELECT count(*) FROM latest) < (SELECT count(*) FROM e) * (SELECT count(*) FROM d) AS s),
    grid_rows AS (
      SELECT d.dt, e.atm_id, k.pa, k.pc FROM e CROSS JOIN d LEFT JOIN latest k ON k.atm_id = e.atm_id AND k.dt = d.dt
      WHERE (SELECT s FROM short)
      UNION ALL
      SELECT dt, atm_id, pa, pc FROM latest WHERE NOT (SELECT s FROM short)
    ),
    forecast_grid AS (
      SELECT dt, atm_id, greatest(coalesce(pa, 0.0), 0.0) AS predicted_withdrawn_kwd,
             round_even(greatest(coalesce(pc, 0.0), 0.0), 0)::BIGINT AS predicted_withdraw_count
      FROM grid_rows
    ),
    pairs AS (
      SELECT g.dt, g.atm_id, r.withdrawn_kwd, r.withdraw_count, g.predicted_withdrawn_kwd, g.predicted_withdraw_count
      FROM forecast_grid g JOIN repaired r USING (atm_id, dt)
    )"""


COMPLETE_PREDICTION_GRID_SQL = f"WITH {_grid()} SELECT * FROM forecast_grid"

SCORED_PAIRS_SQL = f"WITH {_grid()} SELECT * FROM pairs"

EVALUATE_RMSE_SQL = f"""WITH {_grid()}
SELECT count(*) AS rows_scored,
       sqrt(avg((withdrawn_kwd - predicted_withdrawn_kwd) ^ 2)) AS rmse_kwd,
       sqrt(avg((withdraw_count - predicted_withdraw_count) ^ 2)) AS rmse_cnt
FROM pairs"""

QUARANTINE_REPORTS_SQL = f"""WITH t AS (
  SELECT row_seq, dt AS raw_dt, atm_id AS raw_atm_id, {_day('dt')} AS d, dup_flag,
         total_withdrawn_amount_kwd AS r1, {_num('total_withdrawn_amount_kwd')} AS n1,
         total_withdraw_txn_count AS r2, {_num('total_withdraw_txn_count')} AS n2,
         total_deposited_amount_kwd AS r3, {_num('total_deposited_amount_kwd')} AS n3,
         total_deposit_txn_count AS r4, {_num('total_deposit_txn_count')} AS n4
  FROM atm_feed
), r AS (
  SELECT row_seq, raw_dt, raw_atm_id, CASE
    WHEN raw_atm_id IS NULL THEN 'missing_atm_id'
    WHEN d IS NULL THEN 'bad_dt'
    WHEN {_truthy('dup_flag')} THEN 'flagged'
    WHEN r1 IS NOT NULL AND n1 IS NULL THEN 'bad_withdrawn'
    WHEN r2 IS NOT NULL AND n2 IS NULL THEN 'bad_withdraw_count'
    WHEN r3 IS NOT NULL AND n3 IS NULL THEN 'bad_deposited'
    WHEN r4 IS NOT NULL AND n4 IS NULL THEN 'bad_deposit_count'
    WHEN n1 < 0 OR n2 < 0 OR n3 < 0 OR n4 < 0 THEN 'negative' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL"""

FEED_QUALITY_BY_DAY_SQL = f"""WITH t AS (
  SELECT {_day('dt')} AS dt, atm_id, dup_flag, total_withdrawn_amount_kwd AS raw,
         {_num('total_withdrawn_amount_kwd')} AS amount
  FROM atm_feed
)
SELECT dt, count(*) AS rows, count(*) FILTER (WHERE atm_id IS NULL) AS null_atm_id,
       count(*) FILTER (WHERE {_truthy('dup_flag')}) AS flagged,
       count(*) FILTER (WHERE raw IS NOT NULL AND amount IS NULL) AS bad_withdrawn,
       count(*) FILTER (WHERE amount < 0) AS negative_withdrawn,
       count(DISTINCT atm_id) AS atms
FROM t WHERE dt IS NOT NULL GROUP BY dt"""

REPEATED_REPORT_STATS_SQL = f"""WITH r AS (
  SELECT atm_id, {_truthy('dup_flag')} AS flagged,
         row_number() OVER (PARTITION BY dt, atm_id, total_withdrawn_amount_kwd, total_withdraw_txn_count,
           total_deposited_amount_kwd, total_deposit_txn_count, region, reported_dt ORDER BY row_seq) AS k
  FROM atm_feed
)
SELECT atm_id, count(*) AS repeats, count(*) FILTER (WHERE flagged) AS flagged_repeats,
       count(*) FILTER (WHERE NOT flagged) AS unflagged_repeats
FROM r WHERE k > 1 AND atm_id IS NOT NULL GROUP BY atm_id"""

GAP_REPORT_SQL = f"""WITH {_aligned('atm_feed')},
runs AS (
  SELECT atm_id, dt, is_gap,
         row_number() OVER (PARTITION BY atm_id ORDER BY dt)
           - row_number() OVER (PARTITION BY atm_id, is_gap ORDER BY dt) AS grp
  FROM aligned
),
gap_runs AS (SELECT atm_id, count(*) AS len FROM runs WHERE is_gap GROUP BY atm_id, grp)
SELECT a.atm_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS span_days,
       count(*) FILTER (WHERE is_gap) AS gap_days,
       coalesce((SELECT max(len) FROM gap_runs g WHERE g.atm_id = a.atm_id), 0)::BIGINT AS longest_gap
FROM aligned a GROUP BY a.atm_id"""

LATE_REPORT_PROFILE_SQL = f"""WITH t AS ({_typed('atm_feed')})
SELECT (reported_dt - dt)::INTEGER AS lag_days, count(*) AS rows,
       count(*) FILTER (WHERE {_truthy('dup_flag')}) AS flagged
FROM t WHERE dt IS NOT NULL AND reported_dt IS NOT NULL GROUP BY 1"""

CASH_OUT_EPISODES_SQL = f"""WITH {_panel('atm_feed')},
means AS (
  SELECT *, CASE WHEN count(withdrawn_kwd) OVER week >= 4 THEN avg(withdrawn_kwd) OVER week ELSE 0.0 END AS before
  FROM panel WINDOW week AS (PARTITION BY atm_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
empty AS (
  SELECT *, dt - row_number() OVER (PARTITION BY atm_id ORDER BY dt)::INTEGER AS run
  FROM means WHERE withdrawn_kwd = 0 AND withdraw_count = 0
)
SELECT atm_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days,
       arg_min(before, dt) AS expected_kwd, count(*) * arg_min(before, dt) AS missed_kwd
FROM empty GROUP BY atm_id, run"""

SUSPECTED_KEYING_ERRORS_SQL = f"""WITH rated AS (
  SELECT *, withdrawn_kwd / withdraw_count AS rate FROM (
    SELECT 'history' AS feed, * FROM ({_typed('atm_feed')}) h UNION ALL SELECT 'holdout' AS feed, * FROM ({_typed('atm_feed_test')}) t
  ) WHERE atm_id IS NOT NULL AND withdrawn_kwd > 0 AND withdraw_count > 0
),
usual AS (SELECT atm_id, median(rate) AS usual FROM rated GROUP BY atm_id)
SELECT feed, row_seq, atm_id, dt, withdrawn_kwd, withdraw_count, rate AS kwd_per_withdrawal, usual AS usual_kwd_per_withdrawal
FROM rated JOIN usual USING (atm_id) WHERE rate > 10 * usual"""

_ID_NAME = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

MATCH_IDS_SQL = f"""WITH seen AS (
  SELECT atm_id, 'h' AS t FROM atm_feed UNION ALL SELECT atm_id, 't' FROM atm_feed_test UNION ALL SELECT atm_id, 's' FROM forecast_submissions
),
ids AS (
  SELECT atm_id, count(*) FILTER (WHERE t = 'h') AS h, count(*) FILTER (WHERE t = 't') AS t, count(*) FILTER (WHERE t = 's') AS s
  FROM seen WHERE atm_id IS NOT NULL GROUP BY atm_id
),
known AS (SELECT DISTINCT atm_id AS registered FROM atm_metadata WHERE atm_id IS NOT NULL)
SELECT i.atm_id,
       coalesce(max(registered) FILTER (WHERE registered = i.atm_id), CASE WHEN count(registered) = 1 THEN max(registered) END) AS registered_id,
       count(registered) AS candidates, h AS history_rows, t AS holdout_rows, s AS submission_rows
FROM ids i LEFT JOIN known k ON {_ID_NAME.format('k.registered')} = {_ID_NAME.format('i.atm_id')} GROUP BY i.atm_id, h, t, s"""

NEW_MACHINE_FORECAST_SQL = f"""WITH fit AS ({FIT_SES_SQL}),
types AS (SELECT DISTINCT atm_id, {_ID_NAME.format('location_type')} AS type FROM atm_metadata WHERE location_type IS NOT NULL),
typed AS (SELECT type, count(*) AS n, avg(ses_level_kwd) AS kwd, avg(ses_level_cnt) AS cnt FROM fit JOIN types USING (atm_id) GROUP BY type),
everyone AS (SELECT count(*) AS n, avg(ses_level_kwd) AS kwd, avg(ses_level_cnt) AS cnt FROM fit)
SELECT r.dt, r.atm_id, coalesce(p.n, e.n) AS peers, coalesce(p.kwd, e.kwd, 0) AS predicted_withdrawn_kwd,
       round_even(coalesce(p.cnt, e.cnt, 0), 0)::BIGINT AS predicted_withdraw_count
FROM ({UNSEEN_REQUESTS_SQL}) r LEFT JOIN types y USING (atm_id) LEFT JOIN typed p USING (type) CROSS JOIN everyone e"""

_MEASURES = ("withdrawn_kwd", "withdraw_count", "deposited_kwd", "deposit_count")
_LAGS = ", ".join(
    [f"coalesce(lag({m}, {n}) OVER machine, 0) AS {m}_lag{n}" for m in _MEASURES for n in (1, 7, 14)]
    + [f"CASE WHEN count({m}) OVER w{n} >= {least} THEN avg({m}) OVER w{n} ELSE 0 END AS {m}_ma{n}" for m in _MEASURES for n, least in ((7, 4), (14, 8))]
)
_FEATURES = ", ".join(f"{m}_{name}" for m in _MEASURES for name in ("lag1", "lag7", "lag14", "ma7", "ma14"))

FEATURE_TABLE_SQL = f"""WITH {_panel('atm_feed')},
engineered AS (
  SELECT *, {_LAGS} FROM panel
  WINDOW machine AS (PARTITION BY atm_id ORDER BY dt),
         w7 AS (PARTITION BY atm_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w14 AS (PARTITION BY atm_id ORDER BY dt ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT dt, atm_id, region, {', '.join(_MEASURES)}, (isodow(dt) - 1)::INTEGER AS dow,
       (isodow(dt) IN (5, 6))::INTEGER AS is_weekend, day(dt)::INTEGER AS dom, month(dt)::INTEGER AS month, {_FEATURES}
FROM engineered"""

_FIRST = ", ".join(f"arg_min({c}, row_seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in (*_MEASURES, "region", "reported_dt"))
FIRST_REPORT_VALUES_SQL = f"""SELECT dt, atm_id, {_FIRST} FROM ({_typed('atm_feed')}) t
WHERE dt IS NOT NULL AND atm_id IS NOT NULL AND NOT {_truthy('dup_flag')} GROUP BY dt, atm_id"""

EVAL_CHECKS_SQL = f"""SELECT count(*) - count(DISTINCT (atm_id, dt)) AS surplus_rows,
       count(*) FILTER (WHERE withdrawn_kwd IS NULL) AS null_withdrawn,
       count(*) FILTER (WHERE withdraw_count IS NULL) AS null_withdraw_count,
       count(*) FILTER (WHERE predicted_withdrawn_kwd IS NULL) AS null_predicted_withdrawn,
       count(*) FILTER (WHERE predicted_withdraw_count IS NULL) AS null_predicted_count
FROM ({SCORED_PAIRS_SQL}) p"""


def _forecast(model: str, requests: str, fit: str, amount: str, count: str) -> str:
    return f"""SELECT '{model}' AS model, r.dt, r.atm_id, greatest(coalesce({amount}, 0), 0) AS predicted_withdrawn_kwd,
       round_even(greatest(coalesce({count}, 0), 0), 0)::BIGINT AS predicted_withdraw_count
FROM ({requests}) r LEFT JOIN ({fit}) f USING (atm_id)"""


# The last-value model answers every request line, the others every requested machine-day once.
_REQUESTS = f"SELECT dt, atm_id FROM ({_typed('atm_feed_test')}) t WHERE dt IS NOT NULL AND atm_id IS NOT NULL"
PREDICT_ALL_MODELS_SQL = " UNION ALL ".join(
    [
        _forecast("naive", _REQUESTS, FIT_NAIVE_SQL, "last_withdrawn_kwd", "last_withdraw_count"),
        _forecast("moving_average", DISTINCT_REQUESTS_SQL, FIT_MOVING_AVERAGE_SQL, "ma_kwd", "ma_cnt"),
        _forecast("ses", DISTINCT_REQUESTS_SQL, FIT_SES_SQL, "ses_level_kwd", "ses_level_cnt"),
    ]
)

# Query name -> reference SQL, for the queries these constants state.
REFERENCE_SQL = {
    "typed_feed": TYPED_FEED_SQL,
    "merged_daily_totals": MERGED_DAILY_TOTALS_SQL,
    "aligned_daily_grid": ALIGNED_DAILY_GRID_SQL,
    "clean_feed_to_panel": CLEAN_PANEL_SQL,
    "holdout_actuals": HOLDOUT_ACTUALS_SQL,
    "atm_quantile_caps": QUANTILE_CAPS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "panel_summary": PANEL_SUMMARY_SQL,
    "prepare_observations": PREPARE_OBSERVATIONS_SQL,
    "fit_naive_model": FIT_NAIVE_SQL,
    "last_report_per_day": LAST_REPORT_PER_DAY_SQL,
    "fit_moving_average_model": FIT_MOVING_AVERAGE_SQL,
    "distinct_requests": DISTINCT_REQUESTS_SQL,
    "unseen_atm_requests": UNSEEN_REQUESTS_SQL,
    "ses_alpha_grid": SES_ALPHA_GRID_SQL,
    "fit_ses_model": FIT_SES_SQL,
    "model_roundtrip_ses": FIT_SES_SQL,
    "repaired_actuals": REPAIRED_ACTUALS_SQL,
    "complete_prediction_grid": COMPLETE_PREDICTION_GRID_SQL,
    "scored_pairs": SCORED_PAIRS_SQL,
    "evaluate_forecast_rmse": EVALUATE_RMSE_SQL,
    "quarantine_bad_reports": QUARANTINE_REPORTS_SQL,
    "feed_quality_by_day": FEED_QUALITY_BY_DAY_SQL,
    "repeated_report_stats": REPEATED_REPORT_STATS_SQL,
    "gap_report": GAP_REPORT_SQL,
    "cash_out_episodes": CASH_OUT_EPISODES_SQL,
    "suspected_keying_errors": SUSPECTED_KEYING_ERRORS_SQL,
    "match_atm_ids": MATCH_IDS_SQL,
    "new_machine_forecast": NEW_MACHINE_FORECAST_SQL,
    "build_feature_table": FEATURE_TABLE_SQL,
    "first_report_values_per_day": FIRST_REPORT_VALUES_SQL,
    "eval_checks": EVAL_CHECKS_SQL,
    "predict_all_models": PREDICT_ALL_MODELS_SQL,
    "late_report_profile": LATE_REPORT_PROFILE_SQL,
}
