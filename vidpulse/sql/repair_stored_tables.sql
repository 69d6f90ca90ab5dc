-- The first row of each video when sorted by its last update, then by its counts, then by the rest.
SELECT * FROM video_history
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY video_id
    ORDER BY updated_on DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
             comment_count DESC NULLS LAST, channel_id DESC, channel_name DESC, title DESC, published_at DESC,
             video_type DESC, duration_seconds DESC, is_short DESC, likes_per_view DESC NULLS LAST,
             comments_per_view DESC NULLS LAST, inserted_on DESC, updated_by DESC) = 1
