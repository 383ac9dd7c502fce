"""DuckDB SQL equivalents of the ``revenue`` queries."""

REPORTS_CTE = """
reports AS (FROM daily_revenue QUALIFY report_id = max(report_id) OVER (PARTITION BY site_id, business_date))"""

_LAG_WINDOW_CTES = f"""{REPORTS_CTE},
usable AS (
    SELECT *, array_to_string([if(weeknum = d, '1', '0') FOR d IN range(1, 8)] ||
        [if(season = s, '1', '0') FOR s IN range(1, 5)]
        || [if(holiday <> 0, '1', '0')], '') AS inputs
    FROM reports WHERE isfinite(revenue) AND revenue > 0),
windows AS (
    SELECT site_id, business_date, if(business_date < '2017-09-21', 'train', 'test') AS split, revenue,
        list(revenue) OVER w AS history, string_agg(inputs, '') OVER w AS covariates
    FROM usable WINDOW w AS (PARTITION BY site_id ORDER BY business_date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING)
    QUALIFY len(history) = 56)"""

REVENUE_LAG_WINDOWS = f"""
WITH {_LAG_WINDOW_CTES}
SELECT site_id, business_date, split, [round(ln(r), 6) FOR r IN history] AS log_history, covariates,
    round(ln(revenue), 6) AS target
FROM windows"""

REVENUE_STANDARDIZED_LAGS = f"""
WITH {_LAG_WINDOW_CTES},
cells AS (SELECT site_id, business_date, split, unnest(history) AS value, unnest(range(56)) AS position FROM windows),
scalers AS (
    SELECT site_id, position, avg(value) AS mean, if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale
    FROM cells WHERE split = 'train' GROUP BY ALL)
SELECT site_id, business_date, split, list(round((value - mean) / scale, 6) ORDER BY position) AS z_history,
    z_history[-1] AS z_latest
FROM cells JOIN scalers USING (site_id, position) GROUP BY 1, 2, 3"""

FORECAST_ERROR_BACKTEST = f"""
WITH {_LAG_WINDOW_CTES},
errors AS (
    SELECT site_id, unnest(['previous', 'week', 'mean']) AS method,
        100 * abs(revenue - unnest([history[-1], history[-7], list_avg(history)])) / revenue AS ape
    FROM windows WHERE split = 'test')
SELECT site_id, method, count(*) AS test_days, avg(ape) AS mape, max(ape) AS max_ape, min(ape) AS min_ape
FROM errors GROUP BY ALL"""
