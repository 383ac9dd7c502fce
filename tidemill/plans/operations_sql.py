"""DuckDB SQL equivalents of the ``operations`` queries."""

from tidemill.plans.inputs_sql import END, bucket

_NUMERIC_COLUMNS = ("try_number", "duration", "schedule_seconds")
_STRING_COLUMNS = ("dag_id", "task_id", "state", "hostname", "pool", "run_state")
_OTHER_COLUMNS = (
    "execution_date",
    "start_date",
    "end_date",
    "executor_config",
    "run_conf",
    "is_active",
    "logged_at",
)
_PROFILE_METRICS = [
    ("", "count", "count(*)"),
    *[
        (name, "non_null", f"count({name})")
        for name in (*_NUMERIC_COLUMNS, *_STRING_COLUMNS, *_OTHER_COLUMNS)
    ],
    *[
        (name, metric, f"{metric}({name})")
        for name in _NUMERIC_COLUMNS
        for metric in ("sum", "min", "max", "avg")
    ],
    *[
        ("is_active", metric, f"count(*) FILTER (is_active = {metric})")
        for metric in ("true", "false")
    ],
    *[(name, "len", f"sum(length({name}))") for name in _STRING_COLUMNS],
    *[(name, "approx_distinct", f"count(DISTINCT {name})") for name in _STRING_COLUMNS],
]

# Table profile with exact distinct counts instead of approximate ones.
EXACT_PROFILE = " UNION ALL ".join(
    f"SELECT execution_date::DATE AS ds, '{name}' AS col, '{metric}' AS metric, ({aggregate})::DOUBLE AS value "
    "FROM task_attempts GROUP BY ds"
    for name, metric, aggregate in _PROFILE_METRICS
)

TABLE_CHECKS = """
WITH sites AS (
    SELECT site_id, count(*) FILTER (isfinite(revenue)) AS revenues, min(revenue) FILTER (isfinite(revenue)) AS lowest,
        max(holiday) AS holiday, count(DISTINCT business_date) FILTER (year(business_date) = 2017) AS day_count,
        max(weeknum) AS weeknum, max(business_date) AS latest
    FROM daily_revenue GROUP BY ALL)
SELECT site_id, check_name, observed::DOUBLE AS observed, observed_text, coalesce(passed, false) AS passed
FROM sites, LATERAL (VALUES
    ('has_revenue', revenues, NULL, revenues <> 0), ('least_revenue', lowest, NULL, lowest <> 0),
    ('has_holiday', holiday, NULL, holiday <> 0), ('days_2017', day_count, NULL, abs(day_count - 365) <= 18.25),
    ('top_weeknum', weeknum, NULL, weeknum = 7), ('last_date', NULL, latest::VARCHAR, latest = '2017-12-31')
) AS checks(check_name, observed, observed_text, passed)"""

WEEK_OVER_WEEK_CHECK = """
WITH totals AS (
    SELECT business_date, count(*)::DOUBLE AS reports, coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS revenue,
        (count(*) FILTER (holiday = 0))::DOUBLE AS workdays
    FROM daily_revenue GROUP BY ALL),
daily AS (UNPIVOT totals ON reports, revenue, workdays INTO NAME metric VALUE figure)
SELECT a.business_date, a.metric, a.figure AS current_value, b.figure AS earlier_value,
    if(a.figure <> 0 AND b.figure <> 0, greatest(a.figure, b.figure) / least(a.figure, b.figure), NULL) AS ratio,
    coalesce(ratio < CASE a.metric WHEN 'reports' THEN 1.5 WHEN 'revenue' THEN 1.1 ELSE 2 END, false) AS passed
FROM daily a LEFT JOIN daily b ON a.metric = b.metric AND b.business_date = a.business_date - 7"""

PARTITION_STATUS = """
WITH sites AS (SELECT site_id, list(DISTINCT business_date) AS dates FROM daily_revenue GROUP BY ALL),
status AS (
    SELECT site_id, expected_date, list_contains(dates, expected_date) AS present,
        list_max([d FOR d IN dates IF d <= expected_date]) AS date_before,
        list_min([d FOR d IN dates IF d >= expected_date]) AS date_after, list_max(dates) AS latest_date
    FROM sites, (SELECT DATE '2017-01-01' + range::INT AS expected_date FROM range(365)))
SELECT * EXCLUDE latest_date,
    if(date_before IS NULL OR date_after - expected_date < expected_date - date_before, date_after, date_before) AS
        nearest_date,
    latest_date
FROM status"""

TASK_INSTANCES_CTE = """
instances AS (
    FROM task_attempts QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY dag_id, task_id, execution_date))"""

RUN_STATE_COUNTS = f"""
WITH {TASK_INSTANCES_CTE},
runs AS (FROM task_attempts QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY dag_id, execution_date)),
workflows AS (FROM task_attempts QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY dag_id)),
current_runs AS (
    FROM runs SEMI JOIN (FROM workflows WHERE is_active) USING (dag_id)
    QUALIFY run_state = 'running'
        OR execution_date = max(execution_date) FILTER (run_state <> 'running') OVER (PARTITION BY dag_id)),
counted AS (
    SELECT dag_id, 'run' AS level, run_state AS state FROM runs
    UNION ALL SELECT dag_id, 'task', state FROM instances SEMI JOIN current_runs USING (dag_id, execution_date)),
shown AS (
    SELECT 'run' AS level, unnest(['success', 'running', 'failed']) AS state
    UNION ALL SELECT 'task',
        unnest(['success', 'running', 'failed', 'upstream_failed', 'up_for_retry', 'queued', 'scheduled', NULL]))
SELECT w.dag_id, s.level, coalesce(s.state, 'none') AS state,
    (SELECT count(*) FROM counted c
        WHERE c.dag_id = w.dag_id AND c.level = s.level AND c.state IS NOT DISTINCT FROM s.state)
        AS total
FROM workflows w, shown s"""

TASK_DURATIONS = f"""
WITH {TASK_INSTANCES_CTE},
tries AS (
    FROM task_attempts QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY dag_id, task_id, execution_date,
        try_number)),
losses AS (
    SELECT dag_id, task_id, execution_date, sum(duration) AS lost FROM tries ANTI JOIN instances USING (attempt_id)
    WHERE try_number IS NOT NULL AND state IN ('failed', 'up_for_retry') GROUP BY ALL)
SELECT dag_id, task_id, execution_date, try_number, duration::DOUBLE AS duration,
    (nullif(duration, 0) + coalesce(lost, 0))::DOUBLE AS total_duration,
    (epoch_us(start_date) - epoch_us(min(start_date) OVER (PARTITION BY dag_id, execution_date))) / 1e6 AS
        offset_seconds,
    (coalesce(epoch_us(end_date), epoch_us({END})) - epoch_us(start_date)) / 1e6 AS elapsed_seconds
FROM instances LEFT JOIN losses USING (dag_id, task_id, execution_date)"""

LANDING_TIMES = f"""
WITH {TASK_INSTANCES_CTE},
landed AS (
    SELECT dag_id, task_id, execution_date,
        (epoch_us(end_date) - epoch_us(execution_date)) / 1e6 - coalesce(schedule_seconds, 0) AS landing_seconds,
        max(landing_seconds) OVER (PARTITION BY dag_id) AS longest
    FROM instances WHERE end_date IS NOT NULL)
SELECT * EXCLUDE longest,
    CASE WHEN longest <= 120 THEN 'seconds' WHEN longest <= 7200 THEN 'minutes' WHEN longest <= 172800 THEN 'hours'
        ELSE 'days' END AS unit,
    landing_seconds / CASE unit WHEN 'seconds' THEN 1 WHEN 'minutes' THEN 60 WHEN 'hours' THEN 3600
        ELSE 86400 END AS landing
FROM landed"""

CALENDAR_FIELDS = f"""
SELECT attempt_id, strftime(t, '%Y%m%d') AS ds_nodash, dayofweek(t)::INT AS day_of_week, hour(t)::INT AS hour,
    day(last_day(t))::INT AS days_in_month, floor(epoch(t))::BIGINT AS epoch_seconds,
    date_trunc('week', t)::TIMESTAMP AS week_start, t - INTERVAL 1 MONTH AS month_ago,
    t::DATE - INTERVAL 1 MILLISECOND AS yesterday_end, {bucket(900, "t + INTERVAL 450 SECOND")} AS nearest_quarter
FROM (SELECT attempt_id, start_date::TIMESTAMP AS t FROM task_attempts)"""
