-- uses: drop_missing_duration
-- ISO 8601 durations (weeks, days, hours, minutes, seconds with an optional
-- fraction) to whole seconds; other forms give NULL.  The grammar is written
-- without lookahead: the pattern, plus "not a bare P" and "no trailing T".
WITH checked AS (
    SELECT *, regexp_matches(duration, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:[.,][0-9]+)?S)?)?$')
              AND duration <> 'P' AND NOT regexp_matches(duration, 'T$') AS valid
    FROM drop_missing_duration
)
SELECT response_id, item_index, video_id, duration,
       CASE WHEN valid THEN CAST(
             604800 * COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)W', 1), '') AS BIGINT), 0)
             + 86400 * COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)D', 1), '') AS BIGINT), 0)
             + 3600 * COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, 'T([0-9]+)H', 1), '') AS BIGINT), 0)
             + 60 * COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, 'T(?:[0-9]+H)?([0-9]+)M', 1), '') AS BIGINT), 0)
             + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, 'T(?:[0-9]+H)?(?:[0-9]+M)?([0-9]+)(?:[.,][0-9]+)?S', 1), '') AS BIGINT), 0)
           AS BIGINT) END AS duration_seconds
FROM checked
