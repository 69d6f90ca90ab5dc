-- uses: read_video_search
-- The publish time text read as an ISO instant ending in Z, NULL otherwise.
SELECT response_id, item_index, published_at,
       CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$')
            THEN TRY_CAST(published_at AS TIMESTAMPTZ) END AS published_at_ts
FROM read_video_search
