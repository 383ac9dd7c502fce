"""Batch evaluation of alert rules over historical data, covering all rules and evaluation ticks at once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    last,
    least,
    lit,
    nanvl,
    nullif,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
)

from tidemill.functions.columns import all_of, any_of, first_match, holds, alias_columns
from tidemill.functions.labels import tag
from tidemill.functions.times import (
    MICROSECOND,
    SECOND,
    TimeRange,
    micros,
    seconds_between,
)
from tidemill.operators.ordered import order_groups, previous, running_max
from tidemill.operators.relational import (
    lookup_join,
    spread,
    estimate_task_count,
    union_all,
)
from tidemill.operators.series.gaps import with_time_grid
from tidemill.operators.series.lanes import (
    LANE,
    preserve_lane_partitioning,
    lookup_in_lane,
    replicate_points_to_lanes,
    assign_window_lanes,
)
from tidemill.operators.series.points import BY_SERIES, SERIES, deduplicate_readings
from tidemill.operators.series.reducers import REDUCERS
from tidemill.operators.series.sliding import reduced_changes
from tidemill.storage import materialize

INITIAL_STATE = "pending"
KEEP_STATE = "keep_state"
# Round reduced values so that floating-point summation order cannot push one across its threshold.
VALUE_DECIMALS = 6

# Evaluator name -> (parameter count, predicate on the reduced value). Range bounds may be given in either order.
EVALUATORS = {
    "gt": (1, lambda value, threshold: value > threshold),
    "lt": (1, lambda value, threshold: value < threshold),
    "within_range": (
        2,
        lambda value, a, b: (value > a) & (value < b) | (value > b) & (value < a),
    ),
    "outside_range": (
        2,
        lambda value, a, b: (value > a) & (value > b) | (value < a) & (value < b),
    ),
    "no_value": (0, lambda value: value.isNull()),
}

_CONDITION_KEYS = ["alert_id", "position"]
_SERIES_WINDOW_KEYS = [SERIES, "every", "span", "reducer"]
_COUNT_COLUMNS = ["series_count", "matches", "valued"]
_DENSE_POINTS = 2**13
_POINTS_PER_TASK = 2**17
_TICKS_PER_TASK = 2**18
_POINTS_PER_LANE = 2**15
_POINTS_PER_SENDER = 2**20


def rule_validation_error() -> Column:
    """Return a rule's first validation error, or null if the rule is valid."""

    def any_condition_fails(predicate) -> Column:
        return exists("conditions", lambda condition: ~holds(predicate(condition)))

    def has_parameters(condition: Column) -> Column:
        return first_match(
            (
                condition["evaluator"] == name,
                all_of(
                    get(condition["params"], index).isNotNull()
                    for index in range(num_params)
                ),
            )
            for name, (num_params, _) in EVALUATORS.items()
        )

    return first_match(
        [
            (~holds(col("frequency") > 0), "the frequency is not positive"),
            (~holds(array_size("conditions") > 0), "there are no conditions"),
            (
                any_condition_fails(lambda condition: condition["lookback_s"] > 0),
                "a look-back is not positive",
            ),
            (
                any_condition_fails(
                    lambda condition: condition["reducer"].isin(*REDUCERS)
                ),
                "a reducer is unknown",
            ),
            (
                any_condition_fails(has_parameters),
                "an evaluator is unknown or lacks a parameter",
            ),
        ]
    )


def rejected_rules(rules: DataFrame) -> DataFrame:
    """Return the invalid rules, with the validation error in ``problem``."""
    return rules.select(
        "alert_id", "org_id", "name", rule_validation_error().alias("problem")
    ).dropna(subset="problem")


def get_active_conditions(rules: DataFrame) -> DataFrame:
    """Return one row per condition of each valid, unpaused rule.

    ``every`` is the evaluation interval and ``span`` is the lookback, both in microseconds.
    """
    active_rules = rules.filter(~col("paused") & rule_validation_error().isNull())
    return active_rules.select(
        "*", posexplode("conditions").alias("position", "condition")
    ).select(
        "alert_id",
        "position",
        "no_data_state",
        "error_state",
        "condition.*",
        try_multiply("frequency", lit(micros(SECOND))).alias("every"),
        (col("condition.lookback_s").cast("long") * micros(SECOND)).alias("span"),
    )


def find_rules_for_series(rules: DataFrame, series: DataFrame) -> DataFrame:
    """Return the active rules that have a condition on any of the given series."""
    return rules.join(
        _match_conditions_to_series(get_active_conditions(rules), series)
        .select("alert_id")
        .distinct(),
        "alert_id",
        "left_semi",
    )


def _match_conditions_to_series(conditions: DataFrame, series: DataFrame) -> DataFrame:
    # A series matches conditions on its metric name whose service is either null (any service) or its own.
    services = array_distinct(array(lit(None), tag("service")))
    selectors = series.select(
        SERIES, col("name").alias("metric"), explode(services).alias("service")
    )
    return lookup_join(selectors, conditions, ["metric", "service"])


def evaluate_conditions(
    rules: DataFrame, series: DataFrame, readings: DataFrame, period: TimeRange
) -> DataFrame:
    """Evaluate each active condition at each of its rule's ticks in ``period``.

    ``series_count`` counts the selected series with points in the lookback window, and ``matches`` counts those whose
    reduced value passes the evaluator. Also adds the ``firing``, ``no_data`` and ``failed`` flags. Conditions with the
    same series, window and reducer share one reduction, and readings outside the lookback range are not shuffled.

    A series is reduced only at ticks where a point enters or leaves its window. A condition's counts are running sums
    of the resulting deltas, so the cost is O(points + ticks) regardless of lookback and frequency.
    """
    conditions = materialize(get_active_conditions(rules))
    condition_series = materialize(_match_conditions_to_series(conditions, series))
    points = materialize(_filter_points_in_lookback(readings, condition_series, period))
    with preserve_lane_partitioning(points.sparkSession):
        deltas = materialize(_compute_count_deltas(points, condition_series))

    # A condition has at most two rows per tick regardless of data volume, so a plain window is safe.
    running_window = Window.partitionBy(*_CONDITION_KEYS).orderBy("tick")
    timeline = union_all(
        [with_time_grid(spread(conditions), period, col("every")), deltas]
    )
    num_ticks = conditions.agg(
        F.sum(ceil((micros(period.last) - micros(period.first)) / col("every")))
    ).first()[0]
    # Partition by rule so that rule states can be computed from the results without another shuffle.
    timeline = timeline.repartition(
        estimate_task_count(timeline, num_ticks, _TICKS_PER_TASK), "alert_id"
    )
    counts = timeline.withColumns(
        {
            name: coalesce(F.sum(name).over(running_window), lit(0))
            for name in _COUNT_COLUMNS
        }
    )
    flags = {
        "firing": (col("matches") > 0)
        | (col("evaluator") == "no_value") & (col("series_count") == 0),
        "no_data": col("valued") == 0,
        "failed": col("metric").isNull(),
    }
    return counts.dropna(subset="evaluator").withColumns(flags).drop("valued")


def _filter_points_in_lookback(
    readings: DataFrame, condition_series: DataFrame, period: TimeRange
) -> DataFrame:
    """Return the deduplicated points within the lookback range of ``period``.

    The global maximum lookback prunes the scan, then each series is filtered by its own maximum.
    """
    max_lookback = condition_series.agg(F.max("span")).first()[0] or 0
    scanned = readings.filter(
        TimeRange(
            period.first - max_lookback * MICROSECOND, period.last, "right"
        ).contains("ts")
    )
    matched = lookup_join(
        scanned,
        condition_series.groupBy(SERIES).agg(F.max("span").alias("reach")),
        BY_SERIES,
    )
    return deduplicate_readings(
        matched.filter(unix_micros("ts") + col("reach") > micros(period.first)),
        keep_nulls=True,
    )


def _compute_count_deltas(points: DataFrame, condition_series: DataFrame) -> DataFrame:
    """Return the change in each condition's counts since the previous tick, omitting ticks with no change."""
    point_counts = points.groupBy(SERIES).agg(
        least(count("*"), lit(_DENSE_POINTS)).alias("size")
    )
    windows = lookup_join(
        condition_series.select(*_SERIES_WINDOW_KEYS).distinct(),
        point_counts,
        BY_SERIES,
    )
    windows = assign_window_lanes(windows, _POINTS_PER_LANE).withColumn(
        "dense", col("size") == _DENSE_POINTS
    )
    windows = materialize(windows)
    estimated_rows = windows.agg(F.sum("size")).first()[0]
    map_tasks, reduce_tasks = (
        estimate_task_count(points, estimated_rows, per_task)
        for per_task in (_POINTS_PER_SENDER, _POINTS_PER_TASK)
    )
    # Points compress so well that only a few tasks read them, and those would spill after replicating them per window.
    # Only dense points are repartitioned here: for the others, Spark drops this shuffle in favor of the one by lane.
    points = replicate_points_to_lanes(points, windows).repartition(
        map_tasks, SERIES, "ts"
    )
    steps = reduced_changes(
        points, [LANE, *_SERIES_WINDOW_KEYS], col("dense"), reduce_tasks, windows
    )

    steps = steps.withColumns(
        {name: F.round(name, VALUE_DECIMALS) for name in ("value", "value_before")}
    )
    current = _count_contributions(col("present"), col("value"))
    prior = _count_contributions(col("present_before"), col("value_before"))
    condition_series = lookup_join(
        condition_series,
        windows.select(LANE, *_SERIES_WINDOW_KEYS),
        _SERIES_WINDOW_KEYS,
    )
    deltas = lookup_in_lane(steps, condition_series, _SERIES_WINDOW_KEYS)
    deltas = deltas.withColumns(
        {name: current[name] - prior[name] for name in _COUNT_COLUMNS}
    )
    # Filter before and after aggregating: most new values leave the evaluator's result unchanged, and deltas from
    # different series may cancel out.
    has_change = any_of(col(name) != 0 for name in _COUNT_COLUMNS)
    deltas = deltas.filter(has_change).groupBy(
        *_CONDITION_KEYS, timestamp_micros("tick").alias("tick")
    )
    return deltas.agg(
        *alias_columns({name: F.sum(name) for name in _COUNT_COLUMNS})
    ).filter(has_change)


def _count_contributions(has_points: Column, value: Column) -> dict[str, Column]:
    """Return a series window's contribution (0 or 1) to each of a condition's counts, given its reduced ``value``."""
    # Spark orders NaN above all numbers. Replace NaN parameters with null so that they match nothing.
    parameters = [nanvl(get("params", index), lit(None)) for index in range(2)]
    results = {
        name: predicate(value, *parameters[:num_params])
        for name, (num_params, predicate) in EVALUATORS.items()
    }
    is_match = first_match(
        (col("evaluator") == name, result) for name, result in results.items()
    )
    flags = {
        "series_count": lit(True),
        "matches": is_match,
        "valued": value.isNotNull(),
    }
    return {name: holds(has_points & flag).cast("int") for name, flag in flags.items()}


def compute_rule_states(
    condition_results: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Compute each rule's ``state`` and ``prev_state`` at every tick from its condition results.

    Conditions are combined by their operators from left to right, without precedence. Errors take priority over firing,
    and firing over missing data. ``initial`` gives each rule's ``state`` before its first tick; the default is pending.
    """
    steps = sort_array(
        collect_list(struct("position", "operator", "firing", "no_data"))
    )
    ticks = condition_results.groupBy(
        "alert_id", "no_data_state", "error_state", "tick"
    ).agg(
        _combine_conditions(steps, "firing").alias("firing"),
        _combine_conditions(steps, "no_data").alias("no_data"),
        bool_or("failed").alias("failed"),
        F.sum("matches").alias("matches"),
    )
    initial_state = lit(INITIAL_STATE)
    if initial is not None:
        ticks = ticks.join(
            initial.select("alert_id", col("state").alias("_initial")),
            "alert_id",
            "left",
        )
        initial_state = coalesce("_initial", initial_state)

    on_error = col("error_state")
    on_no_data = col("no_data_state")
    outcome = first_match(
        [
            (
                col("failed"),
                when(on_error == KEEP_STATE, on_error).otherwise("alerting"),
            ),
            (col("firing"), "alerting"),
            (
                col("no_data"),
                when(
                    on_no_data.isin("ok", "alerting", KEEP_STATE), on_no_data
                ).otherwise("no_data"),
            ),
        ],
        "ok",
    )
    # A rule has one row per tick regardless of data volume, so a plain window is safe.
    window = Window.partitionBy("alert_id").orderBy("tick")
    last_state = last(nullif(outcome, lit(KEEP_STATE)), ignorenulls=True)
    return ticks.select(
        "alert_id",
        "tick",
        "firing",
        "no_data",
        "matches",
        coalesce(
            last_state.over(window.rowsBetween(Window.unboundedPreceding, -1)),
            initial_state,
        ).alias("prev_state"),
        coalesce(
            last_state.over(window.rowsBetween(Window.unboundedPreceding, 0)),
            initial_state,
        ).alias("state"),
    )


def _combine_conditions(steps: Column, flag: str) -> Column:
    def combine(acc: Column, step: Column) -> Column:
        return when(step["operator"] == "or", acc | step[flag]).otherwise(
            acc & step[flag]
        )

    return aggregate(steps, get(steps, 0)[flag], combine)


def transitions(states: DataFrame) -> DataFrame:
    """Return each rule's state transitions. ``notify`` is true except for the initial change from pending to ``ok``."""
    is_initial_ok = (col("prev_state") == INITIAL_STATE) & (col("state") == "ok")
    return states.filter(col("state") != col("prev_state")).select(
        "alert_id",
        "tick",
        "prev_state",
        col("state").alias("new_state"),
        "matches",
        (~is_initial_ok).alias("notify"),
    )


def find_sustained_intervals(
    evaluations: DataFrame,
    by: Sequence[str],
    hold_seconds: Column | float,
    max_gap: timedelta,
) -> DataFrame:
    """Find the intervals in which a condition stays true long enough to fire.

    ``evaluations`` has the columns ``ts``, ``holds`` and ``value``. An interval ends when the condition stops holding
    or evaluations are more than ``max_gap`` apart. ``pending_at`` is its first evaluation, ``fired_at`` is the first
    one at least ``hold_seconds`` later, and ``peak`` is its maximum value.
    """
    ordered = order_groups(evaluations, by, ["ts"]).scan(
        _held_at=previous(when(col("holds"), col("ts")))
    )
    is_continuation = holds(
        seconds_between("_held_at", "ts") <= max_gap.total_seconds()
    )
    interval_rows = ordered.scan(
        pending_at=running_max(when(~is_continuation, col("ts")))
    ).rows.filter("holds")
    hold_elapsed = seconds_between("pending_at", "ts") >= hold_seconds
    return (
        interval_rows.groupBy(*by, "pending_at")
        .agg(
            F.min(when(hold_elapsed, col("ts"))).alias("fired_at"),
            F.max("ts").alias("last_at"),
            F.max("value").alias("peak"),
        )
        .dropna(subset="fired_at")
    )
