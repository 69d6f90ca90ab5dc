-- uses: search_items, statistics_items
-- Every rejected distinct response or item with its reason; the first matching
-- reason wins, and nothing inside a rejected response is listed.
WITH landed AS (
    SELECT DISTINCT 'channels' AS endpoint, response_id, http_status, body FROM channel_responses
    UNION ALL
    SELECT DISTINCT 'search', response_id, http_status, body FROM search_responses
    UNION ALL
    SELECT DISTINCT 'statistics', response_id, http_status, body FROM statistics_responses
), docs AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM landed
), responses AS (
    SELECT endpoint, response_id, j,
           CASE WHEN http_status IS NULL OR http_status <> 200 OR body IS NULL THEN 'http_error'
                WHEN j IS NULL OR json_type(j) <> 'OBJECT'
                     OR COALESCE(json_type(j, '$.items'), '') <> 'ARRAY' THEN 'unparseable'
           END AS problem
    FROM docs
), channel_reasons AS (
    SELECT endpoint, response_id, CAST(NULL AS INTEGER) AS item_index,
           CASE WHEN problem IS NOT NULL THEN problem
                WHEN json_extract_string(j, '$.items[0].id') IS NULL
                     OR json_extract_string(j, '$.items[0].snippet.title') IS NULL
                     OR COALESCE(json_type(j, '$.items[0].statistics'), '') <> 'OBJECT' THEN 'no_channel'
                WHEN json_extract_string(j, '$.items[0].statistics.subscriberCount') IS NOT NULL
                     AND (NOT regexp_matches(json_extract_string(j, '$.items[0].statistics.subscriberCount'),
                                             '^\s*[+-]?[0-9]+\s*$')
                          OR TRY_CAST(regexp_extract(json_extract_string(j, '$.items[0].statistics.subscriberCount'),
                                                     '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL)
                     THEN 'bad_count'
           END AS reason
    FROM responses WHERE endpoint = 'channels'
), response_reasons AS (
    SELECT endpoint, response_id, CAST(NULL AS INTEGER) AS item_index, problem AS reason
    FROM responses WHERE endpoint <> 'channels'
), hit_reasons AS (
    SELECT 'search' AS endpoint, response_id, item_index,
           CASE WHEN json_extract_string(it, '$.snippet.title') IS NULL
                     OR json_extract_string(it, '$.snippet.publishedAt') IS NULL THEN 'missing_field'
                WHEN NOT (regexp_matches(json_extract_string(it, '$.snippet.publishedAt'),
                                         '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$')
                          AND TRY_CAST(json_extract_string(it, '$.snippet.publishedAt') AS TIMESTAMPTZ) IS NOT NULL)
                     THEN 'bad_timestamp'
           END AS reason
    FROM search_items WHERE json_extract_string(it, '$.id.videoId') IS NOT NULL
), stat_fields AS (
    SELECT response_id, item_index, it, json_extract_string(it, '$.contentDetails.duration') AS d
    FROM statistics_items WHERE json_extract_string(it, '$.contentDetails.duration') IS NOT NULL
), stat_reasons AS (
    SELECT 'statistics' AS endpoint, response_id, item_index,
           CASE WHEN COALESCE(json_type(it, '$.statistics'), '') <> 'OBJECT' THEN 'missing_field'
                WHEN NOT (regexp_matches(d, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:[.,][0-9]+)?S)?)?$')
                          AND d <> 'P' AND NOT regexp_matches(d, 'T$')) THEN 'bad_duration'
           END AS reason
    FROM stat_fields
)
SELECT endpoint, response_id, item_index, reason FROM (
    SELECT * FROM channel_reasons
    UNION ALL SELECT * FROM response_reasons
    UNION ALL SELECT * FROM hit_reasons
    UNION ALL SELECT * FROM stat_reasons
) WHERE reason IS NOT NULL
