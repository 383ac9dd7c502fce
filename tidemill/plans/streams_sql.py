"""DuckDB queries for the final results of the ``streams`` queries that can be expressed in SQL."""

from tidemill.plans.alerting_sql import ALERT_TRANSITIONS
from tidemill.plans.inputs_sql import POINTS, bucket
from tidemill.plans.recommend_sql import PIPELINE_CTES
from tidemill.plans.serving_sql import MESSAGE_CTES

STREAM_VIDEO_POPULARITY = f"""
WITH {PIPELINE_CTES}
SELECT play_day, videotype, vid, count(*) AS plays, count(*) FILTER (play_ms > 60000) AS impressions,
    impressions / nullif(sum(impressions) OVER (PARTITION BY play_day, videotype), 0) AS popularity
FROM plays GROUP BY 1, 2, 3"""

STREAM_TIME_BUCKETS = f"""
WITH {POINTS}
SELECT series_id, {bucket(300)} AS bucket, count(*) AS readings, count(value) AS valid, sum(value) AS total,
    avg(value) AS mean, min(value) AS minimum, max(value) AS maximum
FROM all_points GROUP BY ALL"""

STREAM_ALERT_TRANSITIONS = ALERT_TRANSITIONS

STREAM_PREDICTION_LOG = f"""
WITH {MESSAGE_CTES},
entries AS (FROM prediction_log QUALIFY log_id = min(log_id) OVER (PARTITION BY client_id, puid))
SELECT client_id, puid, log_id, ts,
    CASE WHEN count(position) = 0 THEN 'unusable' WHEN count(score) = 0 THEN 'failed' ELSE 'scored' END AS outcome,
    count(position)::INT AS instances, avg(score) AS mean_score
FROM entries LEFT JOIN graph_scores USING (log_id, puid) GROUP BY 1, 2, 3, 4"""

STREAM_BANDIT_STATE = f"""
WITH {MESSAGE_CTES},
matched AS (
    SELECT feedback_id, coalesce(reward, 0) AS reward, min(log_id) AS log_id
    FROM prediction_feedback f JOIN prediction_log l ON f.puid = l.puid AND l.ts BETWEEN f.ts - INTERVAL 1 HOUR AND f.ts
    GROUP BY ALL)
SELECT client_id, bandit::INT AS branch, sum(n)::BIGINT AS tries, sum(floor(reward * n))::BIGINT AS successes,
    (successes + 1) / (tries + 1) AS estimate
FROM matched JOIN prediction_log USING (log_id) JOIN requests USING (log_id) JOIN routes USING (log_id)
WHERE bandit BETWEEN 0 AND 2 AND reward BETWEEN 0 AND 1 GROUP BY 1, 2"""
