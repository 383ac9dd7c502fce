"""DuckDB SQL equivalents of the ``recommend`` queries, using exact all-pairs similarity."""


def _parse_device_time(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"if(regexp_full_match({column}, '{pattern}'), try_strptime({column}, '%Y-%m-%d %H:%M:%S'), NULL)"


# Each pipeline stage is a CTE; DuckDB evaluates only the CTEs that a query references.
PIPELINE_CTES = rf"""
timed AS (
    SELECT hid, vid,
        if(regexp_full_match(servertime, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d [AP]M'),
            try_strptime(servertime, '%m/%d/%Y %I:%M:%S %p'), NULL) AS ts,
        coalesce(epoch_ms({_parse_device_time("endtime")}) - epoch_ms({_parse_device_time("starttime")}),
            if(regexp_full_match(realplaytime, '\d{{1,18}}'), try_cast(realplaytime AS BIGINT), NULL)) AS length_ms
    FROM play_events
    WHERE cmdid = '13' AND playevent = 'end' AND errorcode = 'NULL' AND vid <> '0' AND realplaytime <> '0'),
plays AS (
    SELECT hid, vid, videotype, ts, ts::DATE AS play_day, hour(ts)::INT AS hour, greatest(length_ms, 1) AS play_ms
    FROM timed JOIN (SELECT DISTINCT vid, videotype FROM video_catalog) USING (vid)
    WHERE hid IS NOT NULL AND ts IS NOT NULL AND videotype IS NOT NULL),
split_plays AS (
    SELECT *, CASE WHEN ts < '2018-01-18' THEN 'train' WHEN ts < '2018-01-21' THEN 'val' ELSE 'test' END AS split
    FROM plays WHERE ts >= '2018-01-01' AND ts < '2018-01-23'),
pair_labels AS (
    SELECT split, hid, vid, count(*) FILTER (play_ms > 60000) AS impressions, (impressions > 0)::INT AS label
    FROM split_plays GROUP BY split, hid, vid),
popularities AS (
    SELECT videotype, vid, count(*) FILTER (play_ms > 60000) AS impressions,
        (sum(impressions) OVER (PARTITION BY videotype))::BIGINT AS type_impressions,
        impressions / nullif(type_impressions, 0) AS popularity
    FROM split_plays WHERE split = 'train' GROUP BY videotype, vid),
seeds AS (
    SELECT hid, hour, videotype, vid, count(*) FILTER (play_ms > 60000) AS impressions,
        (row_number() OVER (PARTITION BY hid, hour, videotype ORDER BY impressions DESC, vid))::INT AS place
    FROM split_plays WHERE split = 'train' GROUP BY hid, hour, videotype, vid QUALIFY place <= 10),
tokens AS (
    SELECT listing, videotype, vid, unnest(['NULL'] || list_filter(
        regexp_split_to_array(concat(category, '|', taginfo), '[|, \t\n\v\f\r]'), lambda t: t NOT IN ('', 'NULL'))) AS
            token
    FROM (SELECT *, row_number() OVER () AS listing FROM video_catalog WHERE videotype IS NOT NULL)),
vocabulary AS (
    SELECT videotype, token, count(*) AS occurrences,
        (row_number() OVER (PARTITION BY videotype ORDER BY occurrences DESC, token) - 1)::INT AS position,
        if(token IN ('亲子', '越剧', '京剧', '少儿'), 4, 2) AS weight
    FROM tokens GROUP BY videotype, token HAVING count(*) >= 2),
cells AS (
    SELECT listing, videotype, vid, position, sum(weight) AS weight
    FROM tokens LEFT JOIN vocabulary USING (videotype, token) WHERE vid IS NOT NULL GROUP BY ALL),
vectors AS (
    SELECT listing, videotype, vid, coalesce(string_agg(position || ':' || weight, ' ' ORDER BY position), '') AS
        vector,
        sqrt(coalesce(sum(weight * weight), 0)) AS norm
    FROM cells GROUP BY ALL),
products AS (
    SELECT a.listing AS one, b.listing AS other, sum(a.weight * b.weight) AS product
    FROM cells a JOIN cells b USING (videotype, position) GROUP BY ALL),
cosines AS (
    SELECT videotype, a.vid, b.vid AS neighbor, coalesce(product, 0) / (a.norm * b.norm) AS cosine
    FROM vectors a JOIN vectors b USING (videotype) LEFT JOIN products ON one = a.listing AND other = b.listing
    WHERE a.norm > 0 AND b.norm > 0),
neighbors AS (
    SELECT c.vid, neighbor, max(round(cosine * popularity, 12)) AS score,
        (row_number() OVER (PARTITION BY c.vid ORDER BY score DESC, neighbor))::INT AS place
    FROM cosines c JOIN popularities p ON c.videotype = p.videotype AND neighbor = p.vid
    WHERE popularity IS NOT NULL GROUP BY c.vid, neighbor QUALIFY place <= 100),
candidates AS (
    SELECT hid, hour, (row_number() OVER (PARTITION BY hid, hour ORDER BY score DESC, vid))::INT AS place, vid, score
    FROM (SELECT hid, hour, neighbor AS vid, score FROM seeds JOIN neighbors USING (vid))
    ANTI JOIN (FROM seeds WHERE videotype = 'movie') USING (hid, hour, vid) QUALIFY place <= 100),
encodings AS (
    SELECT vid, row_number() OVER (ORDER BY vid) AS video_feature, video_feature + count(*) OVER () AS history_feature,
        2 * count(*) OVER () AS feature_count
    FROM video_catalog WHERE vid IS NOT NULL GROUP BY vid),
histories AS (
    SELECT hid, string_agg('2:' || history_feature || ':' || impressions, ' ' ORDER BY history_feature) AS history
    FROM pair_labels JOIN encodings USING (vid) WHERE split = 'train' GROUP BY hid),
training_lines AS (
    SELECT split, hid, vid, concat(label, ' 1:', video_feature, ':1 ', history, '%', hid, '_', vid) AS line
    FROM pair_labels JOIN encodings USING (vid) JOIN histories USING (hid)),
scoring_lines AS (
    SELECT hid, vid, hours, concat('0 1:', video_feature, ':1 ', history, '%', hid, '_', vid, '_', hours) AS line
    FROM (SELECT hid, vid, array_to_string(list_sort(list(DISTINCT hour)), ';') AS hours FROM candidates GROUP BY ALL)
    JOIN encodings USING (vid) JOIN histories USING (hid))"""

CLEAN_PLAYS = f"WITH {PIPELINE_CTES} FROM plays"
IMPRESSION_LABELS = f"WITH {PIPELINE_CTES} FROM pair_labels"
VIDEO_POPULARITY = f"WITH {PIPELINE_CTES} FROM popularities"
VIEWER_SEEDS = f"WITH {PIPELINE_CTES} FROM seeds"
CATEGORY_VOCABULARY = f"WITH {PIPELINE_CTES} FROM vocabulary"
VIDEO_VECTORS = (
    f"WITH {PIPELINE_CTES} SELECT DISTINCT videotype, vid, vector, norm FROM vectors"
)
VIDEO_ENCODING = f"WITH {PIPELINE_CTES} FROM encodings"
VIDEO_NEIGHBORS = f"WITH {PIPELINE_CTES} FROM neighbors"
VIEWER_CANDIDATES = f"WITH {PIPELINE_CTES} FROM candidates"
TRAINING_ROWS = f"WITH {PIPELINE_CTES} FROM training_lines"
SCORING_ROWS = f"WITH {PIPELINE_CTES} FROM scoring_lines"

TOP_VIDEOS = f"""
WITH {PIPELINE_CTES}
SELECT *, (row_number() OVER (PARTITION BY videotype ORDER BY impressions DESC, vid))::INT AS place
FROM popularities QUALIFY place <= 10"""

CANDIDATE_HIT_RATE = f"""
WITH {PIPELINE_CTES},
outcomes AS (
    SELECT hid, hour, v.vid, count(c.vid) > 0 AS served, min(place) FILTER (c.vid = v.vid) AS place
    FROM (SELECT DISTINCT hid, hour, vid FROM split_plays WHERE split = 'test' AND play_ms > 60000) v
    LEFT JOIN candidates c USING (hid, hour) GROUP BY ALL)
SELECT hour, count(*) AS viewings, count(*) FILTER (served) AS covered, count(place) AS hits,
    count(*) FILTER (place <= 10) AS top10_hits, hits / viewings AS hit_rate,
        avg(coalesce(1 / place, 0)) AS mean_reciprocal
FROM outcomes GROUP BY hour"""

# Exact cosine similarity of every comparable pair, used as ground truth for the approximate nearest-neighbor search.
ALL_SIMILARITIES = f"""
WITH {PIPELINE_CTES} SELECT vid, neighbor, max(cosine) AS cosine FROM cosines WHERE vid <> neighbor GROUP BY ALL"""
