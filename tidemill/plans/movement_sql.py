"""DuckDB SQL equivalents of the ``movement`` queries."""

from tidemill.plans.documents_sql import REQUESTS
from tidemill.plans.inputs_sql import POINTS, bucket
from tidemill.plans.revenue_sql import REPORTS_CTE


def _tier_query(source: str, seconds: int, expected_points: int) -> str:
    return f"""
    SELECT series_id, {seconds} AS tier, {bucket(seconds, "s.bucket")} AS bucket, method, count(*)::INT AS filled,
        CASE WHEN method = 'sum' THEN sum(value) WHEN method = 'min' THEN min(value) WHEN method = 'max' THEN max(value)
            WHEN 10 * count(*) >= 3 * {expected_points} THEN avg(value) END AS value
    FROM {source} s WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4"""


RETENTION_ROLLUP = rf"""
WITH {POINTS},
slots AS (
    SELECT series_id, {bucket(10)} AS bucket, arg_max(value, ts) AS value,
        CASE WHEN name LIKE '%.lower' THEN 'min' WHEN regexp_matches(name, '\.upper(_[0-9]+)?$') THEN 'max'
            WHEN regexp_matches(name, '\.(sum|count)$|^stats_counts') THEN 'sum' ELSE 'average' END AS method
    FROM labelled GROUP BY ALL),
by_minute AS ({_tier_query("slots", 60, 6)})
FROM by_minute UNION ALL {_tier_query("by_minute", 600, 10)}"""

INGEST_ROLLUP = f"""
WITH {REQUESTS}
SELECT {bucket(3600)} AS bucket, client_id, coalesce(status, -1) AS status, device, ts::DATE AS segment,
    count(*) AS row_count, sum(latency_ms) AS latency_sum, min(latency_ms) AS latency_min,
        max(latency_ms) AS latency_max
FROM requests GROUP BY ALL"""

QUERY_TO_TABLE = f"""
WITH {REPORTS_CTE},
monthly AS (
    SELECT site_id, date_trunc('month', business_date)::DATE AS month_start, count(*) AS day_count,
        sum(revenue) FILTER (isfinite(revenue)) AS revenue, count(*) FILTER (holiday <> 0) AS holidays
    FROM reports GROUP BY ALL)
SELECT * REPLACE (NULL AS holidays) FROM monthly
WHERE month_start < '2017-07-01' OR NOT EXISTS (FROM monthly WHERE month_start < '2017-07-01')
UNION ALL FROM monthly WHERE month_start >= '2017-07-01'"""

TABLE_TO_DATABASE = """
SELECT dag_id, task_id, count(*) AS entries, count(*) FILTER (state IN ('failed', 'up_for_retry')) AS failures,
    sum(duration)::DECIMAL(22, 3) AS seconds, max(execution_date) AS last_run
FROM task_attempts GROUP BY ALL HAVING failures > 0"""

JSON_EXPORT = """
SELECT attempt_id, dag_id, floor(epoch(execution_date))::BIGINT AS execution_date,
    floor(epoch(end_date))::BIGINT AS end_date,
    duration::DOUBLE AS duration, translate(to_base64(executor_config), '+/', '-_') AS executor_config,
    if(run_conf IS NULL, NULL,
        coalesce(array_to_string([concat(e.key, '=', e.value) FOR e IN list_sort(map_entries(run_conf))], ','), '')) AS
            conf
FROM task_attempts"""

RECORDS_CSV_EXPORT = """
SELECT feed_id, org_id, dashboard_id, epoch, nullif(replace(replace(text, chr(13) || chr(10), ''), chr(10), ''), '') AS
    text,
    1516665600::BIGINT AS fetched_at
FROM annotations"""

SERIES_CSV_EXPORT = f"""
WITH {POINTS}
SELECT name || '#' || series_id AS series, strftime(ts, '%Y-%m-%dT%H:%M:%S+00:00') AS time_text, value
FROM all_points JOIN metric_series USING (series_id)"""

FILE_TRANSFORM = """
WITH credited AS (
    SELECT vid, role, [trim(p, ' ') FOR p IN string_split(names, '|') IF trim(p, ' ') NOT IN ('', 'NULL')] AS people
    FROM (UNPIVOT video_catalog ON director, star, actor INTO NAME role VALUE names) WHERE vid IS NOT NULL)
SELECT vid, role, unnest(range(len(people)))::INT AS position, unnest(people) AS person FROM credited"""

WIDE_CSV_EXPORT = f"""
WITH {POINTS},
shown AS (
    SELECT tags['service'] AS service, series_id, name, ts FROM all_points JOIN metric_series USING (series_id)
    WHERE name IN ('latency_ms', 'requests_per_second')),
titles AS (
    SELECT DISTINCT service, series_id, name || '#' || series_id AS series,
        (dense_rank() OVER (PARTITION BY service ORDER BY series_id))::INT AS position
    FROM shown)
SELECT service, strftime(ts, '%d.%m.%Y %H:%M:%S.%g') AS time_text, position, series, value
FROM titles JOIN (SELECT DISTINCT service, ts FROM shown) USING (service) LEFT JOIN all_points USING (series_id, ts)"""
