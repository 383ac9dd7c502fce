"""DuckDB equivalents of the ``serving`` queries that can be expressed in SQL."""


def _parse_matrices(message_col: str, width: int) -> str:
    """Build SQL that parses the valid matrices in a JSON message column into flat lists."""
    return f"""
    SELECT log_id, form, list_transform(cells, lambda c: c::DOUBLE) AS flat, len(cells) // {width} AS n
    FROM (
        SELECT log_id, if(coalesce(json_type(doc, '$.data.tensor'), 'NULL') = 'NULL', 'ndarray', 'tensor') AS form,
            if(form = 'tensor', json_extract(doc, '$.data.tensor.values[*]'), json_extract(doc, '$.data.ndarray[*][*]'))
                AS cells,
            if(form = 'tensor', json_extract(doc, '$.data.tensor.shape')::VARCHAR = '[' || len(cells) // {width} ||
                ',{width}]',
                list_distinct(json_array_length(doc, '$.data.ndarray[*]')) = [{width}]) AS shaped
        FROM (SELECT log_id, if(json_valid({message_col}), {message_col}, NULL) AS doc FROM prediction_log))
    WHERE shaped AND len(cells) > 0 AND len(cells) % {width} = 0 AND list_bool_and(list_transform(cells,
        lambda c: coalesce(json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(c AS DOUBLE)),
            false)))"""


def _extract_branch(unit: str) -> str:
    json_path = f"'$.meta.routing.{unit}'"
    return f"if(json_type(doc, {json_path}) IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> {json_path} AS BIGINT), -1) AS {unit}"


def _sigmoid_score(threshold: float) -> str:
    return f"1 / (1 + exp({threshold} - mean))"


# CTEs that parse and score the prediction log.
MESSAGE_CTES = f"""
requests AS ({_parse_matrices("request", 6)}),
responses AS ({_parse_matrices("response", 3)}),
routes AS (
    SELECT log_id, {", ".join(_extract_branch(unit) for unit in ("scaler", "ab", "bandit", "ensemble"))}
    FROM (SELECT log_id, if(json_valid(response), response, NULL) AS doc FROM prediction_log)),
instances AS (
    SELECT *, flat[6 * position + 1:6 * position + 6] AS x
    FROM (SELECT *, unnest(range(n))::INT AS position FROM requests) JOIN prediction_log USING (log_id)),
first_requests AS (FROM prediction_log QUALIFY log_id = min(log_id) OVER (PARTITION BY puid)),
scaled AS (
    SELECT *, coalesce((list_avg(x) - list_min(flat)) / nullif(list_max(flat) - list_min(flat), 0), 0) AS mean,
        ab NOT BETWEEN -1 AND 1 OR ab <> 0 AND bandit NOT BETWEEN -1 AND 2 AS failed
    FROM instances JOIN routes USING (log_id)),
graph_scores AS (
    SELECT log_id, position, puid,
        CASE WHEN failed THEN NULL WHEN ab <= 0 THEN {_sigmoid_score(0.5)} WHEN bandit <= 0 THEN {_sigmoid_score(0.4)}
            WHEN bandit = 1 THEN {_sigmoid_score(0.6)} ELSE ({_sigmoid_score(0.2)} + {_sigmoid_score(0.7)}) / 2 END AS score,
        if(failed, NULL, concat_ws(',', if(ab <= 0, 'baseline', NULL), if(ab <> 0 AND bandit <= 0, 'model_a', NULL),
            if(ab <> 0 AND bandit IN (-1, 1), 'model_b', NULL),
            if(ab <> 0 AND bandit IN (-1, 2), 'member_a,member_b', NULL))) AS models
    FROM scaled)"""

PREDICTION_INSTANCES = f"""
WITH {MESSAGE_CTES}
SELECT log_id, position, client_id, puid, ts, form, x[1] AS f1, x[2] AS f2, x[3] AS f3, x[4] AS f4, x[5] AS f5,
    x[6] AS f6
FROM instances"""

INFERENCE_GRAPH_SCORING = f"WITH {MESSAGE_CTES} FROM graph_scores"

USER_MODEL_SCORING = f"""
WITH {MESSAGE_CTES}
SELECT log_id, position,
    1 / (1 + exp((SELECT avg(list_avg(x)) FROM instances WHERE ts < '2018-01-22') - list_avg(x))) AS proba
FROM instances"""

BANDIT_STATE = f"""
WITH {MESSAGE_CTES},
credits AS (
    SELECT client_id, bandit AS branch, n, floor(coalesce(reward, 0) * n) AS won
    FROM prediction_feedback JOIN first_requests USING (puid) JOIN requests USING (log_id) JOIN routes USING (log_id)
    WHERE coalesce(reward, 0) BETWEEN 0 AND 1),
branches AS (SELECT DISTINCT client_id, branch FROM prediction_log, unnest([0, 1, 2]) AS b(branch))
SELECT client_id, branch::INT AS branch, coalesce(sum(n), 0)::BIGINT AS tries,
    coalesce(sum(won), 0)::BIGINT AS successes,
    (successes + 1) / (tries + 1) AS estimate,
    row_number() OVER (PARTITION BY client_id ORDER BY estimate DESC, branch) = 1 AS is_best
FROM branches LEFT JOIN credits USING (client_id, branch) GROUP BY client_id, branch"""

FEEDBACK_ATTRIBUTION = f"""
WITH {MESSAGE_CTES},
paths AS (
    SELECT client_id, if(isfinite(reward), reward, 0) AS reward, ab <> 0 AS to_bandit,
        to_bandit AND bandit IN (-1, 2) AS to_ensemble,
        ['scaler', 'ab', if(ab <= 0, 'baseline', NULL), if(to_bandit, 'bandit', NULL),
            if(to_bandit AND bandit <= 0, 'model_a', NULL), if(to_bandit AND bandit IN (-1, 1), 'model_b', NULL),
            if(to_ensemble, 'ensemble', NULL), if(to_ensemble AND ensemble <= 0, 'member_a', NULL),
            if(to_ensemble AND ensemble <> 0, 'member_b', NULL)] AS units
    FROM prediction_feedback JOIN first_requests USING (puid) JOIN routes USING (log_id)
    WHERE scaler IN (-1, 0) AND ab BETWEEN -1 AND 1 AND (NOT to_bandit OR bandit BETWEEN -1 AND 2)
        AND (NOT to_ensemble OR ensemble BETWEEN -1 AND 1))
SELECT client_id, unit, count(*) AS feedbacks, sum(reward) AS reward_sum
FROM (SELECT *, unnest(units) AS unit FROM paths) WHERE unit IS NOT NULL GROUP BY ALL"""

_LABELLED_CTE = """
labelled AS (
    SELECT i.*, truth[position + 1] AS label
    FROM instances i SEMI JOIN first_requests USING (log_id)
    JOIN (SELECT puid, arg_max(truth, feedback_id) AS truth FROM prediction_feedback WHERE truth IS NOT NULL
        GROUP BY ALL)
        USING (puid)
    WHERE len(truth) = n AND label BETWEEN 0 AND 2)"""

# Instances with ground-truth labels from feedback, used to evaluate classifiers.
LABELLED_INSTANCES = f"""
WITH {MESSAGE_CTES}, {_LABELLED_CTE} SELECT log_id, position, ts < '2018-01-22' AS is_training, x, label FROM labelled"""

SERVED_MODEL_QUALITY = f"""
WITH {MESSAGE_CTES}, {_LABELLED_CTE},
scored AS (
    SELECT client_id, ab::INT AS arm, (label = 0)::INT AS outcome, r.flat[3 * position + 1] AS score,
        least(greatest(score, 1e-11), 1 - 1e-11) AS clipped
    FROM labelled JOIN routes USING (log_id) JOIN responses r USING (log_id, n) WHERE ab IN (0, 1)),
pairs AS (
    SELECT client_id, arm, avg((sign(a.score - b.score) + 1) / 2) AS auc
    FROM scored a JOIN scored b USING (client_id, arm) WHERE a.outcome = 1 AND b.outcome = 0 GROUP BY ALL)
SELECT client_id, arm, count(*) AS instances, sum(outcome)::BIGINT AS positives, auc,
    avg(-ln(if(outcome = 1, clipped, 1 - clipped))) AS logloss, sqrt(avg((score - outcome) ^ 2)) AS rmse
FROM scored LEFT JOIN pairs USING (client_id, arm) GROUP BY ALL"""

USER_UNIT_ROUTING = f"""
WITH {MESSAGE_CTES},
routed AS (
    SELECT log_id, position, (max(x[1]) OVER (PARTITION BY log_id) < list_max(flat))::INT AS branch,
        [exp(coalesce((v - list_min(flat)) / nullif(list_max(flat) - list_min(flat), 0), 0)) FOR v IN x] AS powers
    FROM instances)
SELECT log_id, position, branch,
    own[1] / list_sum(own) AS p0, own[2] / list_sum(own) AS p1, own[3] / list_sum(own) AS p2
FROM (SELECT *, powers[3 * branch + 1:3 * branch + 3] AS own FROM routed)"""
