"""DuckDB SQL equivalents of the ``series_groups`` queries."""

import string

from tidemill.plans.inputs_sql import (
    SERIES_WINDOW,
    END,
    POINTS,
    START,
    bucket,
    covering_ticks,
    percentile,
)

_METRIC_NAME = "string_split(name, '.')[-1]"
_NUMERIC_LE = r"if(regexp_full_match(tags['le'], '[0-9]+(\.[0-9]+)?'), try_cast(tags['le'] AS DOUBLE), NULL)"
_BUCKET_UPPER_BOUND = f"if(tags['le'] = '+Inf', 'inf'::DOUBLE, {_NUMERIC_LE})"
_SORTED_TAGS = "list_sort(coalesce(map_entries(tags), []))"
_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

GROUPED_SERIES = f"""
WITH {POINTS},
latest AS (
    SELECT series_id, {_METRIC_NAME} AS metric, coalesce(tags['zone'], '') AS zone, {bucket(900)} AS bucket,
        arg_max(value, ts) AS value
    FROM labelled GROUP BY ALL)
SELECT metric, zone, bucket, count(*) AS series_count, count(DISTINCT value) AS distinct_values, sum(value) AS total,
    avg(value) AS mean, min(value) AS minimum, max(value) AS maximum, max(value) - min(value) AS spread,
    stddev_pop(value) AS deviation, quantile_cont(value, 0.95) AS p95
FROM latest GROUP BY ALL"""

EXECUTOR_FLEET_BANDS = rf"""
WITH {POINTS},
rates AS (
    SELECT series_id, ts, split_part(name, '.', 1) AS app,
        (value - lag(value) OVER w) / (epoch_us(ts - lag(ts) OVER w) / 1e6) AS rate
    FROM labelled WHERE regexp_full_match(name, '[^.]+\.[^.]+\.executor\.filesystem\.hdfs\.read_ops')
    WINDOW w AS {SERIES_WINDOW}),
latest AS (SELECT app, series_id, {bucket(10)} AS bucket, arg_max(rate, ts) AS rate FROM rates WHERE rate >= 0
    GROUP BY ALL),
fleets AS (SELECT app, bucket, count(*) AS n, list(rate ORDER BY rate) AS sorted FROM latest GROUP BY ALL)
SELECT app, bucket, n AS executors, sorted[(25 * n + 99) // 100] AS p25, sorted[(50 * n + 99) // 100] AS p50,
    sorted[(75 * n + 99) // 100] AS p75, list_sum(sorted) AS total
FROM fleets"""

VALUE_HISTOGRAM = f"""
WITH {POINTS},
counts AS (
    SELECT coalesce(tags['service'], '') AS service, floor(value / 25) * 25 AS lower_bound, count(*) AS points
    FROM labelled WHERE name = 'latency_ms' GROUP BY ALL),
shown AS (SELECT service, unnest(range(0, 1000, 25))::DOUBLE AS lower_bound FROM (SELECT DISTINCT service FROM counts))
SELECT service, lower_bound, coalesce(points, 0) AS points FROM counts FULL JOIN shown USING (service, lower_bound)"""

LATENCY_HEATMAP = f"""
WITH {POINTS},
latencies AS (SELECT {bucket(3600)} AS bucket, value FROM labelled WHERE name = 'latency_ms'),
cells AS (
    SELECT 'linear' AS scale, bucket, floor(value / 25) AS band, band * 25 AS lower_bound, band * 25 + 25 AS upper_bound
    FROM latencies
    UNION ALL
    SELECT 'log', bucket, floor(2 * log2(value)) AS band, pow(2, band / 2), pow(2, (band + 1) / 2)
    FROM latencies WHERE value > 0
    UNION ALL
    SELECT 'log_zero', bucket, 0, 0, 0 FROM latencies WHERE value = 0)
SELECT scale, bucket, band::BIGINT AS band, lower_bound, upper_bound, count(*) AS points,
    count(*) / max(count(*)) OVER (PARTITION BY scale) AS intensity
FROM cells GROUP BY scale, bucket, band, lower_bound, upper_bound"""

HISTOGRAM_QUANTILES = f"""
WITH {POINTS},
gains AS (
    SELECT tags['service'] AS service, {_BUCKET_UPPER_BOUND} AS le, {bucket(600)} AS bucket,
        value - lag(value) OVER {SERIES_WINDOW} AS change, if(change < 0, value, change) AS gain
    FROM labelled WHERE name = 'request_seconds_bucket'),
sums AS (
    SELECT service, bucket, le, max(sum(gain)) OVER (PARTITION BY service, bucket ORDER BY le) AS total
    FROM gains WHERE service IS NOT NULL AND le IS NOT NULL AND gain IS NOT NULL GROUP BY service, bucket, le),
histograms AS (SELECT service, bucket, list(le ORDER BY le) AS les, list(total ORDER BY le) AS totals FROM sums
    GROUP BY ALL),
found AS (
    SELECT *, totals[-1] * p.percent / 100 AS target, len(list_filter(totals, lambda t: t < target)) AS below,
        coalesce(les[below], 0) AS le_below, coalesce(totals[below], 0) AS total_below
    FROM histograms, unnest([50, 95, 99]) AS p("percent"))
SELECT service, bucket, "percent",
    CASE WHEN isfinite(les[-1]) OR totals[-1] <= 0 OR len(les) = 1 THEN NULL
        WHEN below + 1 = len(les) THEN le_below
        ELSE le_below + (les[below + 1] - le_below) * (target - total_below) / (totals[below + 1] - total_below)
    END AS seconds
FROM found"""

HISTOGRAM_BUCKET_COUNTS = f"""
WITH {POINTS}
SELECT series_id, ts, tags['le'] AS le, (row_number() OVER w - 1)::INT AS position,
    value - lag(value, 1, 0) OVER w AS bucket_count
FROM labelled WHERE name = 'request_seconds_bucket' AND {_BUCKET_UPPER_BOUND} IS NOT NULL
WINDOW w AS (PARTITION BY list_filter({_SORTED_TAGS}, lambda t: t.key <> 'le'), ts ORDER BY {_BUCKET_UPPER_BOUND}, series_id)"""

_HOURLY_LOAD_CTES = f"""{POINTS},
hours AS (
    SELECT series_id, {bucket(3600)} AS bucket, coalesce(tags['service'], '') AS service, avg(value) AS value
    FROM labelled WHERE name = 'requests_per_second' GROUP BY ALL)"""

STACKED_SHARES = f"""
WITH {_HOURLY_LOAD_CTES}
SELECT *, sum(value) OVER (w ORDER BY series_id) AS stacked, 100 * value / nullif(sum(value) OVER w, 0) AS "percent",
    100 * stacked / nullif(sum(value) OVER w, 0) AS stacked_percent
FROM hours WINDOW w AS (PARTITION BY service, bucket)"""

DAY_OVER_DAY_OVERLAY = f"""
WITH {_HOURLY_LOAD_CTES},
shifted AS (
    SELECT series_id, bucket + to_days(back::INT) AS bucket, back::INT AS days_back, value
    FROM hours, range(7) AS d(back))
SELECT s.*, h.value - s.value AS change
FROM shifted s LEFT JOIN hours h USING (series_id, bucket) WHERE bucket >= {START} AND bucket < {END}"""

SERIES_SELECTION = rf"""
WITH tests AS (
    SELECT series_id,
        tags['env'] = 'prod' AND tags['zone'] <> 'zone-a' OR {_NUMERIC_LE} > 1 AS "chain",
        translate(tags['zone'], {_LOWERCASE_TRANSLATE_ARGS}) IN ('zone-b', 'zone-c') AS literal,
        tags['env'] NOT IN ('prod', 'staging') AS not_literal,
        starts_with(tags['mountpoint'], '/data') AS wildcard,
        regexp_full_match(tags['pod'], 'pod-[0-9]+a') AS "pattern",
        list_sort(map_keys(tags)) = ['env', 'instance', 'service', 'zone'] AS exact_tags,
        regexp_full_match(name, '[^.]*\.[^.]*\.executor\.(threadpool|jvm)\.[^.]*') AS "glob",
        contains(name, 'memory') AND NOT contains(name, 'Swap') AS grep
    FROM metric_series)
SELECT selector, series_id, (SELECT count(*) FROM metric_points p WHERE p.series_id = t.series_id) AS stored_rows
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE series_id) INTO NAME selector VALUE passes) t WHERE passes"""

SERIES_VALUE_FILTERS = f"""
WITH {POINTS},
tests AS (
    SELECT series_id, count(value) AS points, round(avg(value), 6) > 25 AS average_above,
        arg_max(value, ts) < 25 AS current_below, max(value) > 100 AS maximum_above, min(value) < 0 AS minimum_below,
        count(value) > 0 AS not_empty, bool_or(value <> 0) AS not_zero,
        ends_with(name, '.mean') AND name[:-6] || '.count' IN (SELECT name FROM labelled WHERE value > 25) AS companion
    FROM metric_series LEFT JOIN points USING (series_id) GROUP BY series_id, name)
SELECT filter_name, series_id, points
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (series_id, points)) INTO NAME filter_name VALUE passes) WHERE passes"""

OUTLYING_SERIES = f"""
WITH {POINTS},
peers AS (SELECT * FROM labelled WHERE name = 'latency_ms'),
means AS (SELECT series_id, round(avg(value), 6) AS mean FROM peers GROUP BY ALL),
mean_band AS (SELECT {percentile(5, "mean")} AS low, {percentile(95, "mean")} AS high FROM means),
peaks AS (SELECT series_id, {bucket(3600)} AS bucket, max(value) AS value FROM peers GROUP BY ALL),
bands AS (SELECT bucket, {percentile(5)} AS low, {percentile(95)} AS high FROM peaks GROUP BY bucket),
hours AS (
    SELECT series_id, count(*) AS hour_count, count(*) FILTER (value < low OR value > high) AS hours_outside
    FROM peaks JOIN bands USING (bucket) GROUP BY ALL)
SELECT series_id, mean, mean < low OR mean > high AS mean_outside, hour_count, hours_outside
FROM means JOIN hours USING (series_id), mean_band"""

TOP_SERIES = f"""
WITH {POINTS},
figures AS (
    SELECT series_id, name, avg(value) AS highest_average, arg_max(value, ts) AS highest_current,
        max(value) AS highest_max, sum(value) AS highest_total, var_pop(value) AS most_deviant,
        avg(value) AS lowest_average, arg_max(value, ts) AS lowest_current, min(value) AS lowest_min
    FROM labelled GROUP BY ALL),
rounded AS (
    SELECT *, {_METRIC_NAME} AS metric, printf('%.8e', exact)::DOUBLE AS figure
    FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (series_id, name)) INTO NAME ranking VALUE exact))
SELECT metric, ranking,
    (row_number() OVER (
        PARTITION BY metric, ranking ORDER BY if(ranking LIKE 'lowest%', figure, -figure), name, series_id))::INT AS
            place,
    series_id, figure
FROM rounded QUALIFY place <= 5"""

_TAG_PAIRS_CTE = """
pairs AS (
    SELECT * FROM (SELECT series_id, name, unnest(map_entries(tags), recursive := true) FROM metric_series)
    WHERE value IS NOT NULL)"""

TAG_CATALOG = f"""
WITH {_TAG_PAIRS_CTE},
used AS (
    SELECT key AS tag_key, if(key = 'instance', split_part(value, '.', 1), value) AS tag_value,
        count(*) AS series_count, count(DISTINCT name) AS name_count
    FROM pairs GROUP BY ALL)
SELECT *, row_number() OVER (w ORDER BY tag_value) AS text_place,
    row_number() OVER (w ORDER BY translate(tag_value, {_LOWERCASE_TRANSLATE_ARGS}), tag_value) AS caseless_place,
    row_number() OVER (
        w ORDER BY coalesce(try_cast(regexp_extract(tag_value, '[0-9]+') AS HUGEINT), -1), tag_value) AS number_place
FROM used WINDOW w AS (PARTITION BY tag_key)"""

SERIES_RELABEL = f"""
WITH {_TAG_PAIRS_CTE},
sizes AS (SELECT name, count(*) AS size FROM metric_series GROUP BY ALL),
own AS (
    SELECT series_id, string_agg(key || '="' || value || '"', ',' ORDER BY key) AS own_tags
    FROM (SELECT * FROM pairs JOIN sizes USING (name) QUALIFY count(*) OVER (PARTITION BY name, key, value) < size)
    GROUP BY ALL)
SELECT series_id, {_METRIC_NAME} AS by_metric, string_split(name, '.')[2] AS by_node,
    coalesce(nullif(tags['service'], ''), 'service') || '/' || coalesce(nullif(tags['env'], ''), 'env') AS legend,
    regexp_replace(tags['instance'], ':[0-9]+$', '') AS host, concat(name, '{{', own_tags, '}}') AS short_label
FROM metric_series LEFT JOIN own USING (series_id)"""

SERIES_PRESENCE = f"""
WITH {POINTS},
services AS (
    SELECT DISTINCT tags['service'] AS service FROM metric_series
    WHERE name = 'requests_per_second' AND service IS NOT NULL),
grid AS (SELECT * FROM services, generate_series({START} + INTERVAL 15 MINUTE, {END}, INTERVAL 15 MINUTE) AS t(tick)),
latest AS (
    SELECT tags['service'] AS service, tick, series_id, arg_max(value, ts) AS value
    FROM (SELECT *, {covering_ticks(900, 900)} AS tick FROM labelled WHERE name = 'requests_per_second') GROUP BY ALL)
SELECT service, tick, count(value) AS series_count, if(series_count = 0, 1, NULL) AS absent,
    if(series_count = 1, max(value), NULL) AS only_value
FROM grid LEFT JOIN latest USING (service, tick) GROUP BY service, tick"""

SERIES_TO_COLUMNS = f"""
WITH {POINTS}
SELECT coalesce(tags['instance'], '') AS instance, coalesce(tags['zone'], '') AS zone, ts,
    first(value ORDER BY series_id DESC) FILTER (name = 'node_memory_MemTotal') AS mem_total,
    first(value ORDER BY series_id DESC) FILTER (name = 'node_memory_MemFree') AS mem_free,
    first(value ORDER BY series_id DESC) FILTER (name = 'node_memory_Cached') AS cached
FROM all_points JOIN metric_series USING (series_id)
WHERE name IN ('node_memory_MemTotal', 'node_memory_MemFree', 'node_memory_Cached') GROUP BY ALL"""

MERGED_QUERY_TABLES = f"""
WITH {POINTS},
numbered AS (
    SELECT *, coalesce(tags['instance'], '') AS instance,
        (row_number() OVER (PARTITION BY name, instance, ts ORDER BY series_id))::INT AS row_no
    FROM labelled WHERE name IN ('up', 'node_filesystem_size', 'node_filesystem_free'))
SELECT instance, ts, row_no, max(value) FILTER (name = 'up') AS value_a,
    max(value) FILTER (name = 'node_filesystem_size') AS value_b,
    max(value) FILTER (name = 'node_filesystem_free') AS value_c
FROM numbered GROUP BY ALL"""

SERIES_ARITHMETIC = f"""
WITH {POINTS},
keyed AS (SELECT *, {_SORTED_TAGS} AS disk, tags['instance'] AS instance FROM labelled),
sizes AS (SELECT disk, ts, arg_max(value, series_id) AS size FROM keyed WHERE name = 'node_filesystem_size'
    GROUP BY ALL),
memories AS (
    SELECT instance, ts, arg_max(value, series_id) AS memory FROM keyed WHERE name = 'node_memory_MemTotal'
    GROUP BY ALL)
SELECT series_id, ts, size - value AS used, 100 * used / nullif(size, 0) AS used_percent,
    used_percent > 75 AS over_limit, used / nullif(memory, 0) AS used_per_memory
FROM keyed JOIN sizes USING (disk, ts) LEFT JOIN memories USING (instance, ts) WHERE name = 'node_filesystem_free'"""

WEIGHTED_SERIES_AVERAGE = rf"""
WITH {POINTS},
timers AS (
    SELECT name, ts, arg_max(value, series_id) AS value
    FROM labelled WHERE regexp_full_match(name, 'stats\.timers\.[^.]+\.[^.]+\.(mean|count)') GROUP BY ALL)
SELECT split_part(m.name, '.', 3) AS service, {bucket(60, "m.ts")} AS bucket, count(*) AS pairs, sum(c.value) AS calls,
    sum(m.value * c.value) / nullif(sum(c.value), 0) AS weighted_mean
FROM timers m JOIN timers c ON m.ts = c.ts AND c.name = m.name[:-6] || '.count' WHERE ends_with(m.name, '.mean')
GROUP BY ALL"""

SERIES_SET_OPERATIONS = f"""
WITH {POINTS},
pods AS (SELECT *, coalesce(tags['pod'], '') AS pod FROM labelled),
slow AS (SELECT * FROM pods WHERE name = 'latency_ms' AND value > 100),
busy AS (SELECT * FROM pods WHERE name = 'requests_per_second' AND value > 50)
SELECT 'and' AS operation, series_id, ts, value FROM slow SEMI JOIN busy USING (pod, ts)
UNION ALL SELECT 'unless', series_id, ts, value FROM slow ANTI JOIN busy USING (pod, ts)
UNION ALL SELECT 'or', series_id, ts, value FROM slow
UNION ALL SELECT 'or', series_id, ts, value FROM busy ANTI JOIN slow USING (pod, ts)
UNION ALL SELECT 'fallback', series_id, ts, value FROM slow
UNION ALL SELECT 'fallback', series_id, ts, value FROM busy WHERE NOT EXISTS (FROM slow)"""
