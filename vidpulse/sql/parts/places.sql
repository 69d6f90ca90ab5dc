-- uses: figures
-- A place is 1 plus the number of rows of the same run and day that are ahead: those
-- with the greater figure, and for a known total also those whose total is unknown.
-- weakest_first and best_first place the mean of the four, greatest or smallest first.
WITH four AS (
    SELECT me.line, me.run, me.ranking_date,
           1 + COUNT_IF(other.total_views > me.total_views
                        OR (other.total_views IS NULL AND me.total_views IS NOT NULL)) AS by_views,
           1 + COUNT_IF(other.total_likes > me.total_likes
                        OR (other.total_likes IS NULL AND me.total_likes IS NOT NULL)) AS by_likes,
           1 + COUNT_IF(other.total_comments > me.total_comments
                        OR (other.total_comments IS NULL AND me.total_comments IS NOT NULL)) AS by_comments,
           1 + COUNT_IF(other.subscriber_count > me.subscriber_count) AS by_subscribers
    FROM figures AS me JOIN figures AS other USING (run, ranking_date)
    GROUP BY ALL
), summed AS (
    SELECT *, by_views + by_likes + by_comments + by_subscribers AS places FROM four
), overall AS (
    SELECT me.line, 1 + COUNT_IF(other.places > me.places) AS weakest_first,
           1 + COUNT_IF(other.places < me.places) AS best_first
    FROM summed AS me JOIN summed AS other USING (run, ranking_date)
    GROUP BY ALL
)
SELECT f.run, f.ranking_date, f.channel_id, f.channel_name, f.total_views, f.total_likes,
       f.total_comments, f.total_videos, f.subscriber_count,
       s.by_views::BIGINT AS rank_by_views, s.by_likes::BIGINT AS rank_by_likes,
       s.by_comments::BIGINT AS rank_by_comments, s.by_subscribers::BIGINT AS rank_by_subscribers,
       o.weakest_first::BIGINT AS weakest_first, o.best_first::BIGINT AS best_first
FROM figures AS f JOIN summed AS s USING (line) JOIN overall AS o USING (line)
