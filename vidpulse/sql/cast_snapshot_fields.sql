-- uses: subscriber_snapshot
-- Snapshot counts to 64-bit whole numbers, NULL for any other text.
SELECT response_id, channel_id, snapshot_date,
       CASE WHEN regexp_matches(subscriber_count, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(subscriber_count, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
       END AS subscriber_count
FROM subscriber_snapshot
