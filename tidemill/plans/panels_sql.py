"""DuckDB SQL equivalents of the ``panels`` queries."""

from tidemill.plans.documents_sql import REQUESTS
from tidemill.plans.inputs_sql import SERIES_WINDOW, POINTS, bucket

SERIES_TABLE = f"""
WITH {POINTS}
SELECT series_id, ts, name AS metric, coalesce(tags['env'], '') AS env, coalesce(tags['service'], '') AS service, value
FROM all_points JOIN metric_series USING (series_id)"""

LEGEND_ORDER = rf"""
WITH {POINTS},
peaks AS (
    SELECT series_id, name, max(value) AS maximum FROM metric_series LEFT JOIN points USING (series_id) GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY maximum DESC NULLS LAST,
    [if(regexp_matches(p, '\d'), lpad(p, 40, '0'), p) FOR p IN regexp_extract_all(name, '\d+|\D+')], series_id) AS place
FROM peaks"""

FREE_MEMORY_SHARE = f"""
WITH {POINTS},
nodes AS (SELECT *, tags['instance'] AS instance FROM labelled),
totals AS (
    SELECT instance, ts, arg_max(value, series_id) AS total FROM nodes WHERE name = 'node_memory_MemTotal' GROUP BY ALL)
SELECT series_id, ts, value / nullif(total, 0) AS value, instance
FROM nodes JOIN totals USING (instance, ts) WHERE name = 'node_memory_MemFree'"""

ZONE_LOAD_SHARES = f"""
WITH {POINTS},
hourly AS (
    SELECT series_id, coalesce(tags['zone'], '') AS zone, {bucket(3600)} AS ts, avg(value) AS mean
    FROM labelled WHERE name = 'requests_per_second' GROUP BY ALL)
SELECT series_id, zone, ts, 100 * mean / nullif(sum(mean) OVER (PARTITION BY zone, ts), 0) AS value FROM hourly"""

WINDOWED_SMOOTHING = f"""
WITH {POINTS},
framed AS (
    SELECT series_id, ts, if(row_number() OVER w >= 5, list(value) OVER (w ROWS 4 PRECEDING), NULL) AS frame
    FROM points WINDOW w AS {SERIES_WINDOW})
SELECT series_id, ts, list_reduce(frame, lambda level, v: 0.3 * v + 0.7 * level) AS ewma,
    list_reduce([[v, 0] FOR v IN frame],
        lambda s, v: [0.3 * v[1] + 0.7 * (s[1] + s[2]), s[2] + 0.03 * (v[1] - s[1] - s[2])])[1] AS holt,
    frame[1] AS delayed
FROM framed"""

MOVING_EXTREMES = f"""
WITH {POINTS}
SELECT series_id, ts, min(value) OVER w AS low, max(value) OVER w AS high
FROM points WINDOW w AS (PARTITION BY series_id ORDER BY ts RANGE INTERVAL '1799999999 microseconds' PRECEDING)"""

WRAPPING_COUNTER_RATES = rf"""
WITH {POINTS},
steps AS (
    SELECT *, lag(value) OVER w AS previous, epoch_us(ts - lag(ts) OVER w) / 1e6 AS seconds
    FROM labelled WHERE regexp_full_match(name, '[^.]*\.[^.]*\.executor\.filesystem\.hdfs\.read_ops')
    WINDOW w AS {SERIES_WINDOW})
SELECT series_id, ts,
    CASE WHEN value >= previous THEN value - previous WHEN previous >= 2 ^ 32 THEN NULL
        WHEN (2 ^ 32 - previous + value) / seconds > 1e6 THEN 0 ELSE 2 ^ 32 - previous + value END AS reads,
    reads / seconds AS rate
FROM steps"""

TIMER_SERVICES = r"""
SELECT value, row_number() OVER (ORDER BY coalesce(try_cast(regexp_extract(value, '\d+') AS HUGEINT), -1), value) AS
    place
FROM (
    SELECT DISTINCT split_part(name, '.', 3) AS value
    FROM metric_series WHERE regexp_matches(name, '^stats\.timers\.[^.]+\.'))"""

SLOWEST_DEVICES = f"""
WITH {REQUESTS}
SELECT client_id, device, count(*) AS doc_count, avg(latency_ms) AS avg_latency,
    (row_number() OVER (PARTITION BY client_id ORDER BY round(avg(latency_ms), 7) DESC NULLS LAST, device))::INT AS
        place
FROM requests GROUP BY client_id, device HAVING count(*) >= 3 QUALIFY place <= 2"""

MOVING_MEDIAN_DEVIATION = f"""
WITH {POINTS}
SELECT series_id, ts, count(*) OVER w AS points, count(value) OVER w AS valid, median(value) OVER w AS median,
    if(10 * count(value) OVER w >= count(*) OVER w, stddev_pop(value) OVER w, NULL) AS deviation
FROM all_points WINDOW w AS (PARTITION BY series_id ORDER BY ts RANGE INTERVAL '3599999999 microseconds' PRECEDING)"""

LIMITED_SERIES_POINTS = f"""
WITH {POINTS},
shown AS (
    SELECT series_id, split_part(name, '.', -1) AS metric,
        (row_number() OVER (PARTITION BY metric ORDER BY name, series_id))::INT AS series_place
    FROM metric_series SEMI JOIN points USING (series_id) QUALIFY series_place <= 5)
SELECT metric, direction, series_place,
    (row_number() OVER (PARTITION BY series_id, direction ORDER BY sign * epoch_us(ts)))::INT AS point_place,
    series_id, ts, value
FROM shown JOIN points USING (series_id), (VALUES ('asc', 1), ('desc', -1)) AS directions(direction, sign)
QUALIFY point_place <= 100"""

SERIES_TAG_REWRITE = r"""
WITH given AS (SELECT series_id, unnest(map_entries(tags), recursive := true) FROM metric_series),
versions AS (
    SELECT *, 0 AS version FROM given WHERE value IS NOT NULL
    UNION ALL SELECT series_id, 'node', regexp_extract(value, '\d+'), 1
    FROM given WHERE key = 'instance' AND regexp_matches(value, '^node-\d+\.')
    UNION ALL SELECT series_id, key, value[-1], 1 FROM given WHERE key = 'zone' AND value GLOB 'zone-[A-Za-z]'),
rewritten AS (SELECT series_id, key, arg_max(value, version) AS value FROM versions GROUP BY ALL)
SELECT series_id, coalesce(string_agg(key || '=' || value, ',' ORDER BY key), '') AS tag_text,
    concat_ws(' ', name || '.value', coalesce(string_split(name, '.')[2], '$1'),
        coalesce(max(value) FILTER (key = 'node'), '$tag_node'),
        coalesce(max(value) FILTER (key = 'zone'), '[[tag_zone]]'), '$other') AS alias
FROM metric_series LEFT JOIN rewritten USING (series_id) GROUP BY series_id, name"""
