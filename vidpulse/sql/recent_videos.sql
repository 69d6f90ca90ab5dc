-- uses: read_video_search
-- Hits whose publish time is at or after their request's cutoff, both read as
-- ISO instants ending in Z; unreadable times are left out.
WITH cutoffs AS (
    SELECT DISTINCT response_id, published_after FROM search_responses
), timed AS (
    SELECT s.response_id, s.item_index, s.video_id,
           CASE WHEN regexp_matches(s.published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$')
                THEN TRY_CAST(s.published_at AS TIMESTAMPTZ) END AS published_at,
           CASE WHEN regexp_matches(c.published_after, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$')
                THEN TRY_CAST(c.published_after AS TIMESTAMPTZ) END AS cutoff
    FROM read_video_search s JOIN cutoffs c USING (response_id)
)
SELECT response_id, item_index, video_id, published_at FROM timed WHERE published_at >= cutoff
