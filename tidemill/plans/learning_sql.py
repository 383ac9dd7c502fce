"""DuckDB SQL equivalents of the ``learning`` queries that can be expressed in SQL."""

SAMPLES = r"""
pieces AS (
    SELECT line_id, dataset, string_split(line, '%') AS halves, [p FOR p IN string_split(halves[1], ' ') IF p <> ''] AS
        parts
    FROM sparse_samples),
samples AS (
    SELECT line_id, dataset, try_cast(parts[1] AS INT) AS label, parts[2:] AS tokens,
        if(len(halves) = 2, trim(halves[2], ' '), 'none') AS sample_id
    FROM pieces WHERE parts[1] IN ('0', '1') AND list_bool_and(
        [regexp_full_match(t, '[12]:\d{1,9}:-?\d{1,9}(\.\d+)?') AND NOT regexp_matches(t, ':0+:') FOR t IN parts[2:]])),
features AS (
    SELECT line_id, token[1]::INT - 1 AS field, (row_number() OVER (PARTITION BY line_id, field ORDER BY n) - 1)::INT AS
        position,
        dataset, label, token[2]::BIGINT - 1 AS feature, token[3]::DOUBLE AS value, sample_id
    FROM (SELECT *, string_split(unnest(tokens), ':') AS token, unnest(range(len(tokens))) AS n FROM samples))"""

SPARSE_SAMPLE_FEATURES = f"WITH {SAMPLES} FROM features"

MALFORMED_SAMPLE_LINES = f"""
WITH {SAMPLES} FROM sparse_samples ANTI JOIN samples USING (line_id) WHERE replace(line, ' ', '') <> ''"""


def _layer_cte(layer: int, activation: str) -> str:
    return f"""
layer{layer} AS (
    SELECT step, line_id, list({activation.format("list_dot_product(x, incoming) + bias.weights[unit]")} ORDER BY unit)
        AS x
    FROM layer{layer - 1} JOIN units USING (step) JOIN model_weights bias USING (step)
    WHERE units.tensor = 'w{layer}' AND bias.tensor = 'b{layer}' AND bias.row_no = 0 GROUP BY ALL)"""


def _scoring_ctes(condition: str) -> str:
    """Build the CTEs that score each (checkpoint step, sample line) pair matching ``condition``."""
    layer_ctes = ",".join(
        [
            *[_layer_cte(layer, "greatest({}, 0)") for layer in range(1, 5)],
            _layer_cte(5, "{}"),
        ]
    )
    return f"""{SAMPLES},
chosen AS (FROM features, (SELECT DISTINCT step FROM model_weights) WHERE {condition}),
cells AS (SELECT step, tensor, row_no, unnest(weights)::DOUBLE AS w, unnest(range(len(weights))) + 1 AS unit
    FROM model_weights),
units AS (SELECT step, tensor, unit, list(coalesce(w, 0) ORDER BY row_no) AS incoming FROM cells WHERE tensor LIKE 'w_'
    GROUP BY ALL),
pooled AS (
    SELECT c.step, line_id, slot, coalesce(sum(value * w) FILTER (field = slot // 10), 0) AS total
    FROM chosen c CROSS JOIN range(20) AS s(slot)
    LEFT JOIN cells e ON e.step = c.step AND tensor = 'embedding' AND row_no = feature AND unit = slot % 10 + 1
    GROUP BY ALL),
layer0 AS (SELECT step, line_id, list(total ORDER BY slot) AS x FROM pooled GROUP BY ALL),{layer_ctes},
wide AS (
    SELECT c.step, line_id, dataset, label, coalesce(sum(value * w), 0) AS total
    FROM chosen c LEFT JOIN cells e ON e.step = c.step AND tensor = 'wide' AND row_no = feature AND unit = 1
    GROUP BY ALL),
scores AS (
    SELECT step, line_id, dataset, label, total + w AS wide_logit, x[1] AS deep_logit,
        1 / (1 + exp(-wide_logit - deep_logit)) AS score,
        -ln(least(greatest(if(label = 1, score, 1 - score), 1e-11), 1 - 1e-11)) AS loss
    FROM wide JOIN layer5 USING (step, line_id) JOIN (FROM cells WHERE tensor = 'wide_bias') USING (step))"""


_LATEST_SCORES = _scoring_ctes("step = (SELECT max(step) FROM model_weights)")

CLICK_MODEL_SCORING = f"WITH {_LATEST_SCORES} SELECT * EXCLUDE (step, loss) FROM scores"

BATCH_PREDICTION_GATE = f"""
WITH {_LATEST_SCORES}
SELECT dataset, count(*) AS line_count, avg(loss) AS logloss, avg((label - score) ^ 2) AS mse,
    avg(((label = 1) = (score > 0.5))::INT) AS accuracy, logloss < 0.69 AND accuracy >= 0.6 AS passed
FROM scores GROUP BY dataset"""

CHECKPOINT_EVALUATION = f"""
WITH {_scoring_ctes("dataset = 'val'")},
pairs AS (
    SELECT step, round(avg((sign(a.score - b.score) + 1) / 2), 4) AS auc
    FROM scores a JOIN scores b USING (step) WHERE a.label = 1 AND b.label = 0 GROUP BY ALL)
SELECT step, count(line_id) AS line_count, auc, round(avg(loss), 4) AS logloss,
    round(sqrt(avg((label - score) ^ 2)), 4) AS rmse,
    coalesce(auc > 0 AND row_number() OVER (ORDER BY auc DESC, step) = 1, false) AS is_best
FROM (SELECT DISTINCT step FROM model_weights) LEFT JOIN scores USING (step) LEFT JOIN pairs USING (step)
GROUP BY step, auc"""
