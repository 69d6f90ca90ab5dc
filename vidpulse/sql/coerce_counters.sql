-- uses: fill_defaults
-- Counter texts to 64-bit whole numbers: optional sign and digits, surrounding
-- white space ignored; anything else, or out of range, is NULL.
SELECT response_id, item_index, video_id,
       CASE WHEN regexp_matches(view_count, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(view_count, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS view_count,
       CASE WHEN regexp_matches(like_count, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(like_count, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS like_count,
       CASE WHEN regexp_matches(comment_count, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(comment_count, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS comment_count
FROM fill_defaults
