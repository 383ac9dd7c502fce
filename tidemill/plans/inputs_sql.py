"""Shared DuckDB SQL fragments. All fragments assume the session time zone is UTC."""

START = "TIMESTAMP '2018-01-19'"
END = "TIMESTAMP '2018-01-23'"

# CTEs for deduplicated points: all_points keeps null values, points drops them, and labelled adds name and tags.
POINTS = """
all_points AS (
    SELECT series_id, ts::TIMESTAMP AS ts, CASE WHEN isfinite(value) THEN value END AS value
    FROM metric_points
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY point_id DESC) = 1),
points AS (SELECT * FROM all_points WHERE value IS NOT NULL),
labelled AS (SELECT * FROM points JOIN metric_series USING (series_id))"""

SERIES_WINDOW = "(PARTITION BY series_id ORDER BY ts)"


def bucket(seconds: int, ts: str = "ts") -> str:
    """Return SQL that truncates a timestamp to the start of its epoch-aligned bucket."""
    return f"time_bucket(INTERVAL {seconds} SECOND, ({ts})::TIMESTAMP, TIMESTAMP '1970-01-01')"


def covering_ticks(window_seconds: int, step_seconds: int) -> str:
    """Return SQL that generates one row per evaluation tick whose trailing window contains ``ts``.

    ``window_seconds`` must be a multiple of ``step_seconds``.
    """
    previous_tick = bucket(step_seconds, "ts - INTERVAL 1 MICROSECOND")
    return f"{previous_tick} + to_seconds({step_seconds} * unnest(generate_series(1, {window_seconds // step_seconds})))"


def percentile(percent: int, column: str = "value") -> str:
    """Return a SQL aggregate for a linearly interpolated percentile that is exact when adjacent values are equal."""
    sorted_values = f"list_sort(list({column}))"
    position = f"({percent} * (count(*) - 1) / 100)"
    lower, upper = (
        f"{sorted_values}[{round_func}({position})::BIGINT + 1]"
        for round_func in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"
