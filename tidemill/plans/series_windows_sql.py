"""DuckDB SQL equivalents of the ``series_windows`` queries."""

from tidemill.plans.inputs_sql import (
    SERIES_WINDOW,
    END,
    POINTS,
    START,
    bucket,
    covering_ticks,
    percentile,
)

_DEFAULT_AGGREGATES = "sum(value) AS total, avg(value) AS mean, min(value) AS minimum, max(value) AS maximum"

# SQL aggregate expression for each built-in reducer. Input values may be null.
_VALUES_NEWEST_FIRST = "(list(value ORDER BY ts DESC) FILTER (value IS NOT NULL))"
REDUCER_AGGREGATES = {
    "avg": "avg(value)",
    "sum": "sum(value)",
    "min": "min(value)",
    "max": "max(value)",
    "count": "count(*)",
    "count_non_null": "nullif(count(value), 0)",
    "last": f"{_VALUES_NEWEST_FIRST}[1]",
    "median": "median(value)",
    "diff": f"if(count(value) = 1, 0, {_VALUES_NEWEST_FIRST}[1] - {_VALUES_NEWEST_FIRST}[2])",
    "percent_diff": (
        f"if(count(value) = 1, 0, abs(100 * ({_VALUES_NEWEST_FIRST}[1] - {_VALUES_NEWEST_FIRST}[2]) / nullif({_VALUES_NEWEST_FIRST}[2], 0)))"
    ),
}

BUCKET_STATS = f"""
WITH {POINTS},
counted AS (SELECT *, {bucket(3600)} AS bucket, count(*) OVER (PARTITION BY series_id, bucket, value) AS copies
    FROM points)
SELECT series_id, bucket, count(*) AS points, count(DISTINCT value) AS distinct_values, {_DEFAULT_AGGREGATES},
    max(value) - min(value) AS spread, stddev_samp(value) AS deviation,
    arg_min(value, ts) AS earliest, arg_max(value, ts) AS latest, first(value ORDER BY copies DESC, value) AS mode,
    median(value) AS median, quantile_cont(value, 0.95) AS p95
FROM counted GROUP BY ALL"""

BUCKET_AREA = f"""
WITH {POINTS},
ahead AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMP '2018-01-01 01:00:00') AS bucket,
        lead(ts) OVER {SERIES_WINDOW} AS next_ts, lead(value) OVER {SERIES_WINDOW} AS next_value
    FROM points),
held AS (SELECT *, epoch_us(least(next_ts, bucket + INTERVAL 6 HOUR) - ts) / 1e6 AS seconds FROM ahead)
SELECT series_id, bucket, sum(value) AS total,
    sum(if(next_ts < bucket + INTERVAL 6 HOUR, (value + next_value) / 2 * seconds, 0)) AS area,
    sum(if(next_ts IS NULL, 0, value * seconds)) AS hits
FROM held GROUP BY ALL"""

AUTO_DOWNSAMPLE = f"WITH {POINTS}" + " UNION ALL ".join(
    f"""
SELECT {days} AS range_days, series_id, {bucket(step)} AS bucket, {step} AS step_seconds,
    avg(value) AS mean, sum(value) AS total, min(value) AS minimum, max(value) AS maximum
FROM points WHERE ts BETWEEN {END} - INTERVAL {days} DAY AND {END} GROUP BY ALL"""
    for days, step in ((4, 300), (30, 1800))
)

SERIES_REDUCERS = f"WITH {POINTS}" + " UNION ALL ".join(
    f"\nSELECT series_id, '{name}' AS reducer, ({aggregate})::DOUBLE AS value FROM all_points GROUP BY series_id"
    for name, aggregate in {
        **REDUCER_AGGREGATES,
        "rms": "sqrt(avg(value * value))",
    }.items()
)

LEGEND_STATS = f"""
WITH {POINTS},
modes AS (
    SELECT series_id, null_mode, ts, if(null_mode = 'zero', coalesce(value, 0), value) AS value,
        epoch_us(ts - lag(ts) OVER w) / 1e6 AS step, lead(ts) OVER w IS NULL AS is_final
    FROM all_points, unnest(['keep', 'skip', 'zero']) AS m(null_mode)
    WINDOW w AS (PARTITION BY series_id, null_mode ORDER BY ts)),
known AS (
    SELECT *, lag(value) OVER w AS back1, lag(value, 2) OVER w AS back2 FROM modes WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY series_id, null_mode ORDER BY ts)),
figures AS (
    SELECT series_id, null_mode, {_DEFAULT_AGGREGATES}, min(value) FILTER (value > 0) AS least_positive,
        arg_min(value, ts) AS earliest,
        sum(CASE WHEN value < back1 THEN if(is_final, value, 0) WHEN back1 < back2 THEN value
            ELSE value - back1 END) AS delta
    FROM known GROUP BY ALL),
remaining AS (
    SELECT series_id, null_mode, min(step) AS step_seconds,
        coalesce(list(value ORDER BY ts DESC) FILTER (null_mode <> 'skip' OR value IS NOT NULL), []) AS newest
    FROM modes GROUP BY ALL)
SELECT series_id, null_mode, len(newest) AS points, coalesce(total, 0) AS total, mean, minimum, maximum, least_positive,
    earliest, coalesce(newest[1], newest[2]) AS current_value, current_value - earliest AS diff,
    coalesce(delta, 0) AS delta, step_seconds
FROM remaining LEFT JOIN figures USING (series_id, null_mode)"""

GAP_FILL = f"""
WITH {POINTS},
means AS (
    SELECT series_id, {bucket(900)} AS bucket, avg(value) AS value
    FROM points WHERE ts >= {START} AND ts < {END} GROUP BY ALL),
grid AS (
    SELECT series_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL 15 MINUTE)) AS bucket
    FROM means GROUP BY series_id)
SELECT g.series_id, g.bucket, if(a.bucket = g.bucket, a.value, NULL) AS value,
    if(a.bucket = g.bucket, a.value, 0) AS zero_filled,
    if(epoch(g.bucket - a.bucket) <= 100 * 900, a.value, NULL) AS previous_filled,
    if(a.bucket = g.bucket, a.value,
        a.value + (b.value - a.value) * epoch(g.bucket - a.bucket) / epoch(b.bucket - a.bucket)) AS linear_filled
FROM grid g
ASOF JOIN means a ON g.series_id = a.series_id AND g.bucket >= a.bucket
ASOF JOIN means b ON g.series_id = b.series_id AND g.bucket <= b.bucket"""

POINT_CHANGES = f"""
WITH {POINTS}
SELECT series_id, ts, lag(value) OVER w AS previous, epoch_us(ts - lag(ts) OVER w) / 1e6 AS elapsed_seconds,
    value - previous AS difference, difference * 10 / elapsed_seconds AS derivative,
    if(difference >= 0, difference / elapsed_seconds, NULL) AS counter_rate,
    coalesce(value <> previous, false) AS changed, sum(value) OVER w AS running_total,
    sum(value) OVER (PARTITION BY series_id, ts::DATE ORDER BY ts) AS daily_total
FROM points WINDOW w AS {SERIES_WINDOW}"""

MOVING_WINDOWS = f"""
WITH {POINTS},
framed AS (
    SELECT series_id, ts, if(row_number() OVER w >= 5, list(value) OVER (w ROWS 4 PRECEDING), NULL) AS frame,
        avg(value) OVER (w RANGE INTERVAL '3599999999 microseconds' PRECEDING) AS hour_mean
    FROM all_points WINDOW w AS {SERIES_WINDOW})
SELECT series_id, ts, list_avg(frame) AS mean, list_median(frame) AS median, list_min(frame) AS minimum,
    list_max(frame) AS maximum, list_sum(frame) AS total,
    list_sum(list_transform(frame, lambda v, i: v * i))
        / list_sum(list_transform(frame, lambda v, i: if(v IS NULL, NULL, i))) AS weighted_mean,
    if(list_count(frame) = 5, list_stddev_pop(frame), NULL) AS deviation, hour_mean
FROM framed"""

TRAILING_RANGE_STATS = f"""
WITH {POINTS}, ticks AS (SELECT *, {covering_ticks(3600, 900)} AS tick FROM points)
SELECT series_id, tick, count(*) AS points, {_DEFAULT_AGGREGATES}, var_pop(value) AS variance, stddev_pop(value) AS deviation,
    quantile_cont(value, 0.9) AS p90
FROM ticks GROUP BY ALL"""

COUNTER_RATES = f"""
WITH {POINTS},
ticks AS (SELECT *, {covering_ticks(300, 60)} AS tick FROM labelled
    WHERE name IN ('node_cpu', 'request_seconds_bucket')),
pairs AS (
    SELECT *, value - lag(value) OVER w AS change, if(change < 0, value, change) AS gain,
        epoch_us(ts - lag(ts) OVER w) / 1e6 AS seconds
    FROM ticks WINDOW w AS (PARTITION BY series_id, tick ORDER BY ts))
SELECT series_id, tick, sum(gain) / sum(seconds) AS rate, rate * 300 AS increase,
    (arg_max(value, ts) - arg_min(value, ts)) * 300 / sum(seconds) AS delta,
    arg_max(gain / seconds, ts) AS instant_rate, arg_max(change, ts) AS instant_delta,
    count(*) FILTER (change < 0) AS resets, count(*) FILTER (change <> 0) AS changes
FROM pairs GROUP BY series_id, tick HAVING count(*) >= 2"""

DISK_TREND_FORECAST = f"""
WITH {POINTS},
ticks AS (SELECT *, {covering_ticks(3600, 900)} AS tick FROM labelled WHERE name = 'node_filesystem_free'),
timed AS (SELECT *, epoch_us(ts - tick) / 1e6 AS x FROM ticks)
SELECT series_id, tick, count(*) AS points, round(regr_slope(value, x), 3) AS slope,
    avg(value) + regr_slope(value, x) * (14400 - avg(x)) AS predicted
FROM timed GROUP BY ALL HAVING count(*) >= 2"""

EXPONENTIAL_SMOOTHING = f"""
WITH RECURSIVE {POINTS},
numbered AS MATERIALIZED (SELECT *, row_number() OVER {SERIES_WINDOW} AS n FROM points),
smoothed AS (
    SELECT series_id, ts, n, value AS ewma, value AS level, 0::DOUBLE AS trend FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.series_id, p.ts, p.n, 0.3 * p.value + 0.7 * s.ewma, 0.3 * p.value + 0.7 * (s.level + s.trend) AS new_level,
        0.1 * (new_level - s.level) + 0.9 * s.trend
    FROM smoothed s JOIN numbered p ON p.series_id = s.series_id AND p.n = s.n + 1)
SELECT series_id, ts, ewma, level, level + trend AS next_forecast FROM smoothed"""

SEASONAL_FORECAST_BANDS = f"""
WITH RECURSIVE {POINTS},
means AS MATERIALIZED (
    SELECT series_id, date_diff('hour', {START}, {bucket(3600)}) AS slot, avg(value) AS y
    FROM labelled WHERE name = 'requests_per_second' GROUP BY ALL),
opening AS (
    SELECT series_id, avg(y) AS level, map(list(slot), list(y)) AS by_hour
    FROM means WHERE slot BETWEEN 0 AND 23 GROUP BY ALL),
states AS (
    SELECT series_id, 24::BIGINT AS slot, level, 0::DOUBLE AS trend,
        [coalesce(by_hour[h] - level, 0) FOR h IN range(24)] AS seasons, [0::DOUBLE FOR h IN range(24)] AS deviations
    FROM opening
    UNION ALL
    SELECT series_id, slot + 1, level + trend + 0.1 * e, trend + 0.001 * e, seasons[2:] || [seasons[1] + 0.1 * e],
        deviations[2:] || [if(y IS NULL, deviations[1], 0.9 * deviations[1] + 0.1 * abs(e))]
    FROM (SELECT *, coalesce(y - (level + trend + seasons[1]), 0) AS e FROM states
        LEFT JOIN means USING (series_id, slot))
    WHERE slot < 119)
SELECT series_id, {START} + to_hours(slot) AS bucket, y AS actual, level + trend + seasons[1] AS forecast,
    forecast - 3 * deviations[1] AS lower, forecast + 3 * deviations[1] AS upper,
    CASE WHEN y > upper THEN y - upper WHEN y < lower THEN y - lower ELSE 0 END AS aberration
FROM states LEFT JOIN means USING (series_id, slot)"""

MASKED_POINTS = f"""
WITH {POINTS},
lines AS (
    SELECT series_id, avg(value) AS mean_line, {percentile(5)} AS p5_line, {percentile(95)} AS p95_line,
        min(value) AS lowest
    FROM points GROUP BY series_id)
SELECT series_id, ts, mean_line, p5_line, p95_line, if(value BETWEEN p5_line AND p95_line, value, NULL) AS trimmed,
    if(value BETWEEN 0 AND 100, value, NULL) AS in_bounds, if(ts::DATE = DATE '2018-01-22', value, NULL) AS sliced,
    value - lowest AS from_zero
FROM points JOIN lines USING (series_id)"""

SERIES_MATH = f"""
WITH {POINTS}
SELECT series_id, ts, 8 * value + 10 AS scaled, abs(value) AS absolute, value * value AS squared,
    1 / nullif(value, 0) AS inverse, sqrt(if(value >= 0, value, NULL)) AS root,
    log10(if(value > 0, value, NULL)) AS log_value,
    CASE WHEN value < 0 THEN 0 WHEN value > 100 THEN 100 ELSE value END AS clamped,
    floor(value / 5 + 0.5) * 5 AS rounded,
    CASE WHEN value IS NULL THEN 'no value' WHEN value = 0 THEN 'off' WHEN value BETWEEN 0 AND 50 THEN 'low'
        WHEN value BETWEEN 50 AND 80 THEN 'high' ELSE 'other' END AS mapped,
    (value >= 50)::INT + (value >= 80)::INT AS level
FROM all_points"""

TOP_POINTS = f"WITH {POINTS}" + " UNION ALL ".join(
    f"""
SELECT series_id, ts::DATE AS point_day, '{name}' AS selection,
    (row_number() OVER (PARTITION BY series_id, point_day ORDER BY {sort_order}))::INT AS place, ts, value
FROM points QUALIFY place <= 3"""
    for name, sort_order in {
        "top": "value DESC, ts",
        "bottom": "value, ts",
        "newest": "ts DESC",
    }.items()
)
