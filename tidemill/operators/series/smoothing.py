"""Exponential smoothing over full series histories, and seasonal forecasting (Winters 1960)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemill.functions.numbers import floor_divide
from tidemill.functions.times import TimeRange, add_time, micros
from tidemill.operators.relational import lookup_join
from tidemill.operators.series.buckets import aggregate_by_time_bucket
from tidemill.operators.series.points import SERIES
from tidemill.storage import materialize

_STATE_COLUMNS = ["ewma", "level", "trend"]
_ERROR_COLUMNS = [f"{name}_error" for name in _STATE_COLUMNS]
_SMOOTHED_SCHEMA = f"{SERIES} long, micros long, value double, slice int, age long, ewma double, level double, trend double"


@dataclass(frozen=True)
class _Recurrence:
    """The linear recurrence ``state = carried @ previous_state + gain * value``, initialized to ``opening * value``."""

    carried: np.ndarray
    gain: np.ndarray
    opening: np.ndarray

    def smooth_slice(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Smooth sorted rows as if each series started in this partition. ``age`` is the row offset from that start."""
        last_series, last_age, last_state = None, -1, None
        for batch in filter(len, batches):
            series = batch[SERIES].to_numpy()
            values = batch["value"].to_numpy()
            offset = batch.groupby(SERIES, sort=False).cumcount().to_numpy()
            age = offset + np.where(series == last_series, last_age + 1, 0)
            state = values[:, None] * np.where(
                age[:, None] == 0, self.opening, self.gain
            )
            if age[0]:
                state[0] += self.carried @ last_state
            # Prefix scan: each pass doubles the number of rows accumulated into each state.
            power, stride = self.carried, 1
            while (rows := np.flatnonzero(offset >= stride)).size:
                state[rows] += state[rows - stride] @ power.T
                power, stride = power @ power, 2 * stride
            last_series = series[-1]
            last_age = age[-1]
            last_state = state[-1]
            yield batch.assign(age=age, **dict(zip(_STATE_COLUMNS, state.T)))

    def opening_errors(self, summaries: pd.DataFrame) -> pd.DataFrame:
        """Compute the initial state error (true minus assumed) for each partition of a series after the first."""
        summaries = summaries.sort_values("slice")
        errors, state = [], None
        for first_value, age, final_state in zip(
            summaries["value"], summaries["age"], summaries[_STATE_COLUMNS].to_numpy()
        ):
            error = (
                np.zeros(3)
                if state is None
                else self.carried @ state + (self.gain - self.opening) * first_value
            )
            state = final_state + np.linalg.matrix_power(self.carried, age) @ error
            errors.append(error)
        return (
            summaries[[SERIES, "slice"]]
            .assign(**dict(zip(_ERROR_COLUMNS, np.array(errors).T)))
            .iloc[1:]
        )

    def correct(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Correct each state by adding the initial state error, decayed over ``age`` steps."""
        for batch in batches:
            error = batch[_ERROR_COLUMNS].to_numpy(copy=True)
            age = batch["age"].to_numpy()
            power = self.carried
            while age.any():
                is_odd = age % 2 == 1
                error[is_odd] = error[is_odd] @ power.T
                power, age = power @ power, age // 2
            batch[_STATE_COLUMNS] += error
            yield batch.drop(columns=_ERROR_COLUMNS)


def smooth(points: DataFrame, alpha: float, beta: float) -> DataFrame:
    """Compute each point's ``ewma`` and Holt's ``level`` and ``trend`` over its series' full non-null history.

    Each state depends linearly on all earlier values, so a long series is split into partitions that are smoothed
    independently in parallel. Each partition is then off only by the decayed error of its initial state, which is
    computed from one summary row per series and partition.
    """
    recurrence = _Recurrence(
        carried=np.array(
            [
                [1 - alpha, 0, 0],
                [0, 1 - alpha, 1 - alpha],
                [0, -alpha * beta, 1 - alpha * beta],
            ]
        ),
        gain=np.array([alpha, alpha, alpha * beta]),
        opening=np.array([1.0, 1.0, 0.0]),
    )
    ordered = (
        points.select(SERIES, unix_micros("ts").alias("micros"), "value")
        .dropna()
        .orderBy(SERIES, "micros")
    )
    local_states = materialize(
        ordered.withColumn("slice", spark_partition_id()).mapInPandas(
            recurrence.smooth_slice, _SMOOTHED_SCHEMA
        )
    )

    keys = [SERIES, "slice"]
    summaries = local_states.groupBy(*keys).agg(
        min_by("value", "age").alias("value"),
        F.max("age").alias("age"),
        *[max_by(name, "age").alias(name) for name in _STATE_COLUMNS],
    )
    split_series = summaries.withColumn(
        "slices", count("*").over(Window.partitionBy(SERIES))
    ).where("slices > 1")
    error_schema = ", ".join(
        [f"{SERIES} long", "slice int", *[f"{name} double" for name in _ERROR_COLUMNS]]
    )
    # At most one series continues into each partition, which bounds the broadcast size.
    errors = broadcast(
        split_series.groupBy(SERIES).applyInPandas(
            lambda pdf: recurrence.opening_errors(pdf), error_schema
        )
    )
    corrected = lookup_join(local_states, errors, keys).mapInPandas(
        recurrence.correct, _SMOOTHED_SCHEMA
    )
    smoothed = lookup_join(local_states, errors, keys, "left_anti").unionByName(
        corrected
    )
    return smoothed.select(
        SERIES, timestamp_micros("micros").alias("ts"), "value", *_STATE_COLUMNS
    )


@dataclass(frozen=True)
class HoltWinters:
    """Additive seasonal smoothing. Each gain is the fraction of the forecast error used to update its component."""

    season: int
    level_gain: float = 0.1
    trend_gain: float = 0.001
    season_gain: float = 0.1
    deviation_gain: float = 0.1

    def run(self, actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one-step forecasts and expected deviations after the first season, given one series per matrix row."""
        first_season = actual[:, : self.season]
        level = np.nanmean(first_season, axis=1)
        trend = np.zeros(len(actual))
        seasonal = np.nan_to_num(first_season - level[:, None])
        seasonal_deviation = np.zeros_like(first_season)
        forecast = np.zeros_like(actual)
        deviation = np.zeros_like(actual)
        for step in range(self.season, actual.shape[1]):
            phase = step % self.season
            observed = ~np.isnan(actual[:, step])
            forecast[:, step], deviation[:, step] = (
                level + trend + seasonal[:, phase],
                seasonal_deviation[:, phase],
            )
            error = np.where(observed, actual[:, step] - forecast[:, step], 0.0)
            level = level + trend + self.level_gain * error
            trend = trend + self.trend_gain * error
            seasonal[:, phase] += self.season_gain * error
            seasonal_deviation[observed, phase] += self.deviation_gain * (
                np.abs(error[observed]) - seasonal_deviation[observed, phase]
            )
        return forecast[:, self.season :], deviation[:, self.season :]


def seasonal_forecast(
    points: DataFrame,
    period: TimeRange,
    step: timedelta,
    model: HoltWinters,
    band_width: float = 3.0,
) -> DataFrame:
    """Forecast each series' bucket means, with bands of ``band_width`` deviations and the ``aberration`` beyond them.

    The period's first season initializes the model; series with no points in it are dropped. Every later bucket gets a
    row, so a period that extends past the data produces future forecasts.
    """
    num_steps = -((period.start - period.end) // step)
    means = aggregate_by_time_bucket(
        points.where(period.contains("ts")),
        step,
        {"value": "mean"},
        origin=period.start,
    ).dropna()
    bucket_index = floor_divide(
        unix_micros("bucket") - micros(period.start), micros(step)
    )
    histories = (
        means.where(bucket_index < num_steps)
        .groupBy(SERIES)
        .agg(collect_list(struct(bucket_index.alias("slot"), "value")).alias("means"))
    )
    eligible_series = histories.where(array_min("means.slot") < model.season).select(
        SERIES, "means.slot", "means.value"
    )

    def forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            actual = np.full((len(batch), num_steps), np.nan)
            rows = np.repeat(np.arange(len(batch)), batch["slot"].map(len))
            actual[rows, np.concatenate(batch["slot"].tolist())] = np.concatenate(
                batch["value"].tolist()
            )
            forecast, deviation = model.run(actual)
            yield pd.DataFrame(
                {
                    SERIES: batch[SERIES].to_numpy().repeat(forecast.shape[1]),
                    "slot": np.tile(np.arange(model.season, num_steps), len(batch)),
                    "actual": actual[:, model.season :].ravel(),
                    "forecast": forecast.ravel(),
                    "deviation": deviation.ravel(),
                }
            )

    schema = (
        f"{SERIES} long, slot long, actual double, forecast double, deviation double"
    )
    actual = col("actual")
    margin = band_width * col("deviation")
    lower = col("forecast") - margin
    upper = col("forecast") + margin
    return eligible_series.mapInPandas(forecast_batches, schema).select(
        SERIES,
        add_time(lit(period.start), step, col("slot")).alias("bucket"),
        "actual",
        "forecast",
        lower.alias("lower"),
        upper.alias("upper"),
        when(actual > upper, actual - upper)
        .when(actual < lower, actual - lower)
        .otherwise(0.0)
        .alias("aberration"),
    )
