"""Alerting jobs that persist rule state transitions and alert notifications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    unix_millis,
)

from tidemill.functions.times import EPOCH, MICROSECOND, TimeRange, micros
from tidemill.operators import alerts
from tidemill.operators.notifications import (
    NotificationTiming,
    expand_alert_notifications,
)
from tidemill.operators.relational import latest_rows, union_all
from tidemill.sources.commits import Commits, KeyedTable
from tidemill.storage import materialize, scratch_scope

_RUNS_PER_COMPACTION = 16
_STATE_CHANGE_KEYS = ["alert_id", "tick"]
_STATE_SCHEMA = "alert_id long, state string, since timestamp, through long, runs int"
_ANNOTATION_SCHEMA = (
    "alert_id long, tick timestamp, annotation struct<org_id: long, epoch: long, text: string, prev_state: string, "
    "new_state: string, matches: long, notify: boolean>"
)


class AlertHistory:
    """Persistent store of state transition annotations, the latest state of each rule, and rejected rules."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # A transition invalidated by later readings is stored as a tombstone (a null annotation).
        self._annotations = KeyedTable(
            spark, f"{path}/annotations", _ANNOTATION_SCHEMA, _STATE_CHANGE_KEYS
        )
        # Each run writes a full state snapshot with its high-water mark (``through``) and run count (``runs``).
        self._states = Commits(spark, f"{path}/states", _STATE_SCHEMA)
        self._rejected = Commits(
            spark,
            f"{path}/rejected",
            "alert_id long, org_id long, name string, problem string",
        )

    def annotations(self) -> DataFrame:
        """Return all state transitions as dashboard annotations."""
        return self._recorded().select(*_STATE_CHANGE_KEYS, "annotation.*")

    def transitions(self) -> DataFrame:
        """Return all state transitions, with a ``notify`` flag for those that require a notification."""
        return self.annotations().select(
            *_STATE_CHANGE_KEYS, "prev_state", "new_state", "matches", "notify"
        )

    def states(self) -> DataFrame:
        """Return each rule's latest ``state`` and the time it entered that state (``since``)."""
        return self._states.read_latest().drop("through", "runs")

    def evaluated_through(self) -> datetime | None:
        """Return the high-water mark: the latest timestamp covered by a completed run."""
        latest = self._states.read_latest().first()
        return None if latest is None else EPOCH + latest.through * MICROSECOND

    def rejected_rules(self) -> DataFrame:
        """Return the rules that the last run could not evaluate, with the rejection reason."""
        return self._rejected.read_latest()

    def evaluate(
        self,
        rules: DataFrame,
        series: DataFrame,
        readings: DataFrame,
        period: TimeRange,
        changed_series: DataFrame | None = None,
    ) -> None:
        """Evaluate all active rules over ``period``, resuming from the states stored before it.

        Only differences from the stored history are written, so rerunning a period creates no duplicates. Reprocessing
        with corrected readings retracts transitions that are no longer valid, and should extend until the recomputed
        states match the stored ones again. Pass ``changed_series`` to evaluate only the rules that reference the
        corrected series. An incremental run that continues from the previous one skips reading the history.
        """
        with scratch_scope():
            target_rules = (
                rules
                if changed_series is None
                else materialize(alerts.find_rules_for_series(rules, changed_series))
            )
            run_number = self._annotations.changes.next_number()
            last_run = self._states.read_latest().first()
            is_incremental = (
                run_number == 0
                or last_run is not None
                and last_run.runs == run_number
                and last_run.through < micros(period.first)
            )
            history = (
                self._annotations.read(before=0)
                if is_incremental
                else materialize(self._recorded())
            )
            initial_states = (
                self.states()
                if is_incremental
                else _get_latest_states(history.filter(col("tick") < period.first))
            )
            states = alerts.compute_rule_states(
                alerts.evaluate_conditions(target_rules, series, readings, period),
                initial_states,
            )
            transitions = alerts.transitions(states).join(
                rules.select("alert_id", "org_id", "name"), "alert_id"
            )

            existing = history.filter(period.contains("tick")).withColumnRenamed(
                "annotation", "old"
            )
            existing_in_scope = existing.join(
                alerts.get_active_conditions(target_rules), "alert_id", "left_semi"
            )
            joined = transitions.select(*_STATE_CHANGE_KEYS, _build_annotation()).join(
                existing_in_scope, _STATE_CHANGE_KEYS, "full"
            )
            upserted = self._annotations.write(
                joined.filter(~col("annotation").eqNullSafe(col("old"))).drop("old")
            )
            if (run_number + 1) % _RUNS_PER_COMPACTION == 0:
                self._annotations.compact()

            known_states = (
                union_all([initial_states, _get_latest_states(upserted)])
                if is_incremental
                else _get_latest_states(self._recorded())
            )
            known_states = latest_rows(
                known_states.dropna(subset="since"), ["alert_id"], "since"
            )
            snapshot = (
                rules.select("alert_id")
                .join(known_states, "alert_id", "full")
                .fillna(alerts.INITIAL_STATE, "state")
            )
            high_water_mark = greatest(
                lit(micros(period.last)), lit(last_run and last_run.through)
            ).cast("long")
            self._states.write(
                snapshot.withColumns(
                    {"through": high_water_mark, "runs": lit(run_number + 1)}
                )
            )
            self._rejected.write(alerts.rejected_rules(rules))

    def _recorded(self) -> DataFrame:
        return self._annotations.read().dropna(subset="annotation")


class Notifications:
    """Persistent notification log with one message per notification, each listing its alerts."""

    _SCHEMA = (
        "rule string, sent_at timestamp, subject string, "
        "alerts array<struct<instance: string, fired_at: timestamp, status: string, is_new: boolean>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timing: NotificationTiming = NotificationTiming(),
    ) -> None:
        self._messages = Commits(spark, path, self._SCHEMA)
        self._timing = timing

    def record(self, fired_alerts: DataFrame) -> None:
        """Build messages for alerts (rule, instance, fired_at, last_at) and append those not already stored."""
        keys = ["rule", "sent_at"]
        status = col("status")
        expanded = expand_alert_notifications(
            fired_alerts.select("rule", "instance", "fired_at", "last_at"), self._timing
        )
        counts = [count_if(status == name) for name in ("firing", "resolved")]
        messages = expanded.groupBy(*keys).agg(
            format_string("%s: %d firing, %d resolved", "rule", *counts).alias(
                "subject"
            ),
            sort_array(
                collect_list(struct("instance", "fired_at", status, "is_new"))
            ).alias("alerts"),
        )
        self._messages.write(messages.join(self.messages(), keys, "left_anti"))

    def messages(self) -> DataFrame:
        """Return all stored messages with columns ``rule``, ``sent_at``, ``subject`` and ``alerts``."""
        return self._messages.read().drop(self._messages.label)


def _build_annotation() -> Column:
    text = concat("name", lit(": "), "prev_state", lit(" -> "), "new_state")
    detail_cols = ["prev_state", "new_state", "matches", "notify"]
    return struct(
        "org_id", unix_millis("tick").alias("epoch"), text.alias("text"), *detail_cols
    ).alias("annotation")


def _get_latest_states(changes: DataFrame) -> DataFrame:
    return changes.groupBy("alert_id").agg(
        max_by("annotation.new_state", "tick").alias("state"),
        F.max("tick").alias("since"),
    )
