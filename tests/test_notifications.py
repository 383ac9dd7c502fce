"""Tests for alert notifications, compared with a sequential simulation of each rule's checks."""

import random

from tests.support import at, get_data_dir, make_df, collect_rows, run_sql
from tidemill.functions.times import SECOND
from tidemill.jobs.alerting import Notifications
from tidemill.operators.notifications import (
    NotificationTiming,
    expand_alert_notifications,
)
from tidemill.plans import alerting, alerting_sql

ALERT_SCHEMA = "rule string, instance string, fired_at timestamp, last_at timestamp"


def simulate_notifications(alerts, timing):
    for rule in {alert[0] for alert in alerts}:
        pending = sorted(
            (alert for alert in alerts if alert[0] == rule), key=lambda alert: alert[2]
        )
        group, check_at, last_sent_at = [], None, None
        while pending or group:
            check_at = check_at + timing.every if group else pending[0][2] + timing.wait
            new_alerts = [alert for alert in pending if alert[2] <= check_at]
            pending, group = pending[len(new_alerts) :], group + new_alerts
            firing = [alert for alert in group if alert[3] >= check_at]
            if (
                new_alerts
                or firing != group
                or check_at - last_sent_at >= timing.remind
            ):
                last_sent_at = check_at
                for alert in group:
                    yield *alert, check_at, (
                        "firing" if alert in firing else "resolved"
                    ), alert in new_alerts
            group = firing


def test_initial_reminder_and_resolved_notifications_match_simulation():
    rng = random.Random(1)
    timing = NotificationTiming(3 * SECOND, 10 * SECOND, 25 * SECOND)
    starts = [rng.randrange(3000) for _ in range(200)]
    alerts = [
        (
            rng.choice("ab"),
            f"node{index}",
            at(start),
            at(start + rng.choice([0, 2, 3, 13, 15, 90])),
        )
        for index, start in enumerate(starts)
    ]
    assert sorted(
        collect_rows(expand_alert_notifications(make_df(ALERT_SCHEMA, alerts), timing))
    ) == sorted(simulate_notifications(alerts, timing))


def test_recording_notifications_is_idempotent(spark, tmp_path):
    notifications = Notifications(spark, str(tmp_path))
    for _ in range(2):
        notifications.record(
            make_df(
                ALERT_SCHEMA,
                [("swap", "a", at(0), at(400)), ("swap", "b", at(30), at(40))],
            )
        )
    assert sorted(
        collect_rows(notifications.messages(), "sent_at", "subject", "alerts.instance")
    ) == [
        (at(30), "swap: 2 firing, 0 resolved", ["a", "b"]),
        (at(330), "swap: 1 firing, 1 resolved", ["a", "b"]),
        (at(630), "swap: 0 firing, 1 resolved", ["a"]),
    ]


def test_node_alert_notifications_match_simulation(spark):
    data_dir = get_data_dir("sf0.01")
    sql = f"""
        SELECT rule, instance, fired_at::TIMESTAMPTZ, last_at::TIMESTAMPTZ FROM ({alerting_sql.SUSTAINED_NODE_ALERTS})
        UNION ALL SELECT 'cpu', instance, fired_at, last_at FROM ({alerting_sql.SUSTAINED_CPU_ALERTS})"""
    alerts = list(zip(*run_sql(sql, data_dir).to_pydict().values()))
    expected = sorted(
        row[:3] + row[4:]
        for row in simulate_notifications(alerts, NotificationTiming())
    )
    actual_df = alerting.node_alert_notifications(spark, data_dir)
    assert (
        sorted(
            collect_rows(
                actual_df, "rule", "instance", "fired_at", "sent_at", "status", "is_new"
            )
        )
        == expected
        != []
    )
