-- uses: search_items
-- Title and publish time text of every search item, as landed.
SELECT response_id, item_index,
       json_extract_string(it, '$.snippet.title') AS title,
       json_extract_string(it, '$.snippet.publishedAt') AS published_at
FROM search_items
