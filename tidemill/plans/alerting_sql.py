"""DuckDB reference SQL for the ``alerting`` queries."""

from tidemill.plans.inputs_sql import SERIES_WINDOW, END, POINTS, START
from tidemill.plans.series_windows_sql import REDUCER_AGGREGATES

_REDUCER_CASES = " ".join(
    f"WHEN '{name}' THEN {aggregate}" for name, aggregate in REDUCER_AGGREGATES.items()
)


def _combine_conditions(flag_column: str) -> str:
    """Build an aggregate that combines a boolean column across a rule's conditions from left to right.

    The result of the fold is determined by the last ``or true`` or ``and false`` step, or else by the first condition.
    """
    return f"arg_max({flag_column}, position) FILTER (position = 0 OR {flag_column} = coalesce(operator = 'or', false))"


_RULE_CTES = f"""{POINTS},
conditions AS (
    SELECT * FROM (
        SELECT alert_id, frequency, no_data_state, error_state, unnest(range(len(conditions)))::INT AS position,
            unnest(conditions, max_depth := 2)
        FROM alert_rules WHERE NOT paused AND frequency > 0)
    QUALIFY bool_and(coalesce(lookback_s > 0 AND reducer IN {tuple(REDUCER_AGGREGATES)} AND (evaluator = 'no_value'
        OR evaluator IN ('gt', 'lt') AND params[1] IS NOT NULL
        OR evaluator IN ('within_range', 'outside_range') AND params[1] IS NOT NULL AND params[2] IS NOT NULL), false))
        OVER (PARTITION BY alert_id)),
ticks AS (
    SELECT *, make_timestamp(1000000 * frequency * unnest(generate_series(
        epoch({START})::BIGINT // frequency + 1, epoch({END})::BIGINT // frequency))) AS tick
    FROM conditions),
reduced AS (
    SELECT alert_id, position, tick, p.series_id, round(CASE reducer {_REDUCER_CASES} END, 6) AS v
    FROM ticks t JOIN metric_series s ON s.name = t.metric AND (t.service IS NULL OR s.tags['service'] = t.service)
    JOIN all_points p ON p.series_id = s.series_id AND p.ts <= tick AND p.ts > tick - to_seconds(lookback_s)
    GROUP BY alert_id, position, tick, p.series_id, reducer),
tested AS (
    SELECT *, nullif(params[1], 'nan') AS a, nullif(params[2], 'nan') AS b,
        CASE evaluator WHEN 'gt' THEN v > a WHEN 'lt' THEN v < a WHEN 'within_range' THEN v > a AND v < b OR v > b
            AND v < a
            WHEN 'outside_range' THEN v > a AND v > b OR v < a AND v < b ELSE v IS NULL END AS matched
    FROM ticks LEFT JOIN reduced USING (alert_id, position, tick)),
verdicts AS (
    SELECT alert_id, tick, position, count(series_id) AS series_count, count(series_id) FILTER (matched) AS matches,
        matches > 0 OR evaluator = 'no_value' AND series_count = 0 AS firing, count(v) = 0 AS no_data,
        metric IS NULL AS failed, operator, no_data_state, error_state
    FROM tested GROUP BY alert_id, tick, position, evaluator, metric, operator, no_data_state, error_state),
combined AS (
    SELECT alert_id, tick, no_data_state, error_state, {_combine_conditions("firing")} AS firing, {_combine_conditions("no_data")} AS no_data,
        bool_or(failed) AS failed, sum(matches)::BIGINT AS matches
    FROM verdicts GROUP BY 1, 2, 3, 4),
states AS (
    SELECT *, coalesce(last_value(nullif(
        CASE WHEN failed THEN if(error_state = 'keep_state', error_state, 'alerting') WHEN firing THEN 'alerting'
            WHEN no_data THEN if(no_data_state IN ('ok', 'alerting', 'keep_state'), no_data_state, 'no_data')
                ELSE 'ok' END,
        'keep_state') IGNORE NULLS) OVER (PARTITION BY alert_id ORDER BY tick), 'pending') AS state
    FROM combined)"""

ALERT_CONDITIONS = f"WITH {_RULE_CTES} SELECT * EXCLUDE (operator, no_data_state, error_state) FROM verdicts"
ALERT_STATES = (
    f"WITH {_RULE_CTES} SELECT alert_id, tick, firing, no_data, state FROM states"
)
ALERT_TRANSITIONS = f"""
WITH {_RULE_CTES}
SELECT alert_id, tick, lag(state, 1, 'pending') OVER (PARTITION BY alert_id ORDER BY tick) AS prev_state,
    state AS new_state, matches, NOT (prev_state = 'pending' AND state = 'ok') AS notify
FROM states QUALIFY prev_state <> state"""


def _sustained_intervals(keys: str) -> str:
    """Build gaps-and-islands CTEs that keep the ``tests`` rows where ``holds`` is true, with each interval's start."""
    return f"""
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY {keys} ORDER BY ts) AS spell
    FROM (SELECT *, NOT coalesce(lag(holds) OVER w AND ts - lag(ts) OVER w <= INTERVAL 300 SECOND, false) AS opens
        FROM tests WINDOW w AS (PARTITION BY {keys} ORDER BY ts))),
spells AS (SELECT *, min(ts) OVER (PARTITION BY {keys}, spell) AS pending_at FROM numbered WHERE holds)"""


def _metric_value(name: str, mountpoint: str | None = None) -> str:
    mountpoint_filter = (
        f" AND tags['mountpoint'] = '{mountpoint}'" if mountpoint else ""
    )
    return f"arg_max(value, series_id) FILTER (name = '{name}'{mountpoint_filter})"


def _usage_above_threshold(capacity: str, *unused: str) -> str:
    used = " - ".join([capacity, *unused])
    return f"if(({used}) IS NULL, NULL, coalesce(({used}) / nullif({capacity}, 0) > 0.75, false))"


def _disk_usage_above_threshold(mountpoint: str) -> str:
    return _usage_above_threshold(
        _metric_value("node_filesystem_size", mountpoint),
        _metric_value("node_filesystem_free", mountpoint),
    )


SUSTAINED_NODE_ALERTS = f"""
WITH {POINTS},
nodes AS (
    SELECT tags['instance'] AS instance, ts, {_metric_value("up")} = 0 AS instance_down,
        {_usage_above_threshold(*[_metric_value(f"node_memory_{name}") for name in ("MemTotal", "MemFree", "Cached")])} AS memory,
        {_usage_above_threshold(_metric_value("node_memory_SwapTotal"), _metric_value("node_memory_SwapFree"))} AS swap,
        {_disk_usage_above_threshold("/")} AS root_disk, {_disk_usage_above_threshold("/data-disk")} AS data_disk
    FROM labelled WHERE instance IS NOT NULL GROUP BY 1, 2),
tests AS (UNPIVOT nodes ON instance_down, memory, swap, root_disk, data_disk INTO NAME rule VALUE holds),
{_sustained_intervals("rule, instance")}
SELECT rule, instance, pending_at,
    min(ts) FILTER (ts - pending_at >= to_seconds(if(rule = 'instance_down', 60, 120))) AS fired_at, max(ts) AS last_at
FROM spells GROUP BY 1, 2, 3 HAVING fired_at IS NOT NULL"""

SUSTAINED_CPU_ALERTS = f"""
WITH {POINTS},
steps AS (
    SELECT tags['instance'] AS instance, ts, value, value - lag(value) OVER w AS change,
        epoch_us(ts - lag(ts) OVER w) / 1e6 AS seconds
    FROM labelled WHERE name = 'node_cpu' AND tags['component'] = 'node-exporter' AND tags['mode'] = 'idle'
    WINDOW w AS {SERIES_WINDOW}),
tests AS (
    SELECT instance, ts, round(100 - 100 * avg(if(change < 0, value, change) / seconds), 6) AS usage,
        usage > 75 AS holds
    FROM steps WHERE instance IS NOT NULL AND seconds < 300 GROUP BY 1, 2),
{_sustained_intervals("instance")}
SELECT instance, pending_at, min(ts) FILTER (ts - pending_at >= INTERVAL 120 SECOND) AS fired_at, max(ts) AS last_at,
    max(usage) AS peak_usage
FROM spells GROUP BY 1, 2 HAVING fired_at IS NOT NULL"""

_TIMED_ANNOTATIONS_CTE = f"""
timed AS (
    SELECT *, CASE WHEN epoch BETWEEN 1000000000 AND 9999999999 THEN epoch * 1000
        WHEN epoch >= 1000000000000000000 THEN epoch // 1000000 ELSE epoch END AS time_ms,
        time_ms BETWEEN epoch_ms({START}) AND epoch_ms({END}) AS in_period
    FROM annotations)"""

ANNOTATION_REGIONS = f"""
WITH {_TIMED_ANNOTATIONS_CTE},
kept AS (
    FROM timed QUALIFY in_period AND (annotation_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY annotation_id ORDER BY event_type IS NOT DISTINCT FROM 'panel-alert', feed_id))),
grouped AS (
    SELECT first(feed_id ORDER BY time_ms, feed_id) AS feed_id, list(time_ms ORDER BY time_ms) AS times,
        bool_or(annotation_id = region_id) AS opens
    FROM kept WHERE region_id <> 0 GROUP BY region_id)
SELECT feed_id, time_ms AS start_ms, NULL AS end_ms FROM kept WHERE coalesce(region_id, 0) = 0
UNION ALL SELECT feed_id, times[1], times[2] FROM grouped WHERE len(times) > 1
UNION ALL SELECT feed_id, if(opens, times[1], epoch_ms({START}) + 1), if(opens, epoch_ms({END}) - 1, times[1])
FROM grouped WHERE len(times) = 1"""

FIND_ANNOTATIONS = f"""
WITH {_TIMED_ANNOTATIONS_CTE}
SELECT feed_id, org_id, (row_number() OVER (PARTITION BY org_id ORDER BY time_ms DESC, feed_id DESC))::INT AS place,
    time_ms, text
FROM timed
WHERE in_period AND coalesce(alert_id, 0) = 0 AND list_contains([trim(split_part(t, ':', 1), ' ') FOR t IN tags],
    'deploy')
    AND list_contains([trim(split_part(t, ':', 1), ' ') || ':' || trim(split_part(t, ':', 2), ' ') FOR t IN tags],
        'env:prod')
QUALIFY place <= 100"""

VALUES_AT_ANNOTATIONS = f"""
WITH {POINTS}, {_TIMED_ANNOTATIONS_CTE},
probes AS (
    SELECT feed_id, series_id, time_ms, greatest(time_ms::HUGEINT * 1000, first_us) AS at_us
    FROM timed JOIN metric_series s ON list_contains(timed.tags, 'service:' || s.tags['service'])
        AND name = 'latency_ms'
    JOIN (SELECT series_id, epoch_us(min(ts)) AS first_us FROM points GROUP BY ALL) USING (series_id))
SELECT feed_id, series_id, time_ms, ts AS point_ts, value
FROM probes ASOF JOIN (SELECT *, epoch_us(ts)::HUGEINT AS at_us FROM points) USING (series_id, at_us)"""

SERIES_TO_EVENTS = f"""
WITH {POINTS}
SELECT series_id, ts, epoch_ms(date_trunc('second', ts)) AS time_ms,
    coalesce(nullif(tags['service'], ''), 'service') || ' restarted' AS title,
    coalesce(nullif(tags['instance'], ''), 'instance') || ' in ' || coalesce(nullif(tags['env'], ''), 'env') AS text,
    concat_ws(',', tags['env'], tags['zone']) AS event_tags
FROM labelled WHERE name = 'restart_flag' AND value = 1"""
