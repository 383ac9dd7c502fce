"""DuckDB reference SQL for the ``documents`` queries whose results can be reproduced in SQL."""

from tidemill.plans.inputs_sql import END, START, bucket

REQUESTS = """
requests AS (
    SELECT log_id, client_id, ts::TIMESTAMP AS ts, status, coalesce(caller.device, 'missing') AS device,
        caller.lat AS lat, caller.lon AS lon, if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms
    FROM prediction_log)"""

DASHBOARD_SQL_SERIES = f"""
WITH {REQUESTS},
means AS (
    SELECT client_id AS series, {bucket(3600, "ts + INTERVAL 30 MINUTE")} AS bucket, avg(latency_ms) AS value,
        false AS filled
    FROM requests WHERE ts BETWEEN {START} AND {END} GROUP BY 1, 2),
grid AS (SELECT DISTINCT series, h.bucket FROM means, range({START}, {END}, INTERVAL 1 HOUR) AS h(bucket))
FROM means UNION ALL SELECT *, 0, true FROM grid ANTI JOIN means USING (series, bucket)"""

NESTED_BUCKETS = f"""
WITH {REQUESTS},
shown AS (SELECT *, {bucket(3600)} AS bucket FROM requests WHERE ts >= {START} AND ts < {END}),
clients AS (SELECT client_id FROM shown GROUP BY ALL ORDER BY count(*) DESC, client_id LIMIT 10),
devices AS (
    SELECT client_id, device FROM shown SEMI JOIN clients USING (client_id) GROUP BY client_id, device
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, device) <= 3),
grid AS (FROM devices, range({START} + INTERVAL 1 HOUR, {END} - INTERVAL 1 HOUR, INTERVAL 1 HOUR) AS h(bucket))
SELECT client_id, device, bucket, count(log_id) AS doc_count, avg(latency_ms) AS avg_latency,
    max(latency_ms) AS max_latency
FROM grid LEFT JOIN shown USING (client_id, device, bucket) GROUP BY ALL"""

FILTER_BUCKET_STATS = f"""
WITH {REQUESTS},
passing AS (
    SELECT *, unnest(['all', if(status >= 400, 'errors', NULL), if(latency_ms > 100, 'slow', NULL),
        if(device IN ('phone', 'tablet'), 'mobile', NULL)]) AS filter_name
    FROM requests)
SELECT filter_name, ts::DATE AS log_day, count(*) AS doc_count, count(latency_ms) AS value_count,
    sum(latency_ms) AS total,
    min(latency_ms) AS minimum, max(latency_ms) AS maximum, avg(latency_ms) AS mean,
        stddev_pop(latency_ms) AS deviation,
    mean - 2 * deviation AS lower_bound, mean + 2 * deviation AS upper_bound
FROM passing WHERE filter_name IS NOT NULL GROUP BY 1, 2"""

GEOHASH_GRID = f"""
WITH {REQUESTS},
coded AS (
    SELECT latency_ms, least(floor((lon + 180) / 360 * 256), 255)::INT AS x,
        least(floor((lat + 90) / 180 * 128), 127)::INT AS y,
        list_sum([(((x >> i) & 1) << (2 * i)) + (((y >> i) & 1) << (2 * i + 1)) FOR i IN range(8)])::INT AS code
    FROM requests WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[((code >> s) & 31) + 1] FOR s IN [10, 5, 0]], '') AS cell,
    count(*) AS doc_count, avg(latency_ms) AS avg_latency
FROM coded GROUP BY code"""

FLATTEN_DOCUMENTS = """
WITH RECURSIVE nodes AS (
    SELECT log_id, NULL::VARCHAR AS path, []::BIGINT[] AS place, request::JSON AS node
    FROM prediction_log WHERE json_valid(request)
    UNION ALL
    SELECT log_id, concat_ws('.', path, unnest(json_keys(node))), place || [unnest(range(len(json_keys(node))))],
        unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT')
SELECT log_id, path,
    CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
    if(kind IN ('string', 'boolean'), node ->> '$', NULL) AS text_value,
    CASE kind WHEN 'number' THEN try_cast(node AS DOUBLE) WHEN 'array' THEN json_array_length(node) END AS number_value
FROM nodes WHERE path IS NOT NULL AND (kind <> 'object' OR len(json_keys(node)) = 0)
QUALIFY row_number() OVER (PARTITION BY log_id, path ORDER BY place DESC) = 1"""

LATEST_REQUESTS_PAGES = f"""
WITH {REQUESTS},
placed AS (
    SELECT *, (row_number() OVER (ORDER BY latency_ms DESC NULLS LAST, log_id))::INT AS place
    FROM (FROM requests ORDER BY ts DESC, log_id DESC LIMIT 500))
SELECT log_id, (place + 99) // 100 AS page, place, client_id, ts, latency_ms FROM placed"""

BUSY_VIDEO_HOURS = r"""
WITH events AS (
    SELECT coalesce(vid, 'missing') AS term, try_strptime(servertime, '%m/%d/%Y %I:%M:%S %p') AS ts
    FROM play_events WHERE regexp_full_match(servertime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M') AND ts IS NOT NULL),
terms AS (
    SELECT term, count(*) AS term_count, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS place
    FROM events GROUP BY term QUALIFY place <= 500)
SELECT term, date_trunc('hour', ts) AS bucket, place, term_count, count(*) AS doc_count
FROM events JOIN terms USING (term) GROUP BY ALL HAVING doc_count >= 2"""
