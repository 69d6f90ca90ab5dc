-- Stored rankings from 2023-11-16 to 2023-12-31 with the smallest rank of the day before.
SELECT r.* EXCLUDE (inserted_on, updated_on, updated_by), p.least AS previous_rank,
       r.rank_of_the_day - p.least AS rank_change
FROM channel_ranking AS r LEFT JOIN (
    SELECT channel_id, channel_name, ranking_date + 1 AS next_day, MIN(rank_of_the_day) AS least
    FROM channel_ranking GROUP BY ALL
) AS p ON p.channel_id = r.channel_id AND p.channel_name = r.channel_name AND p.next_day = r.ranking_date
WHERE r.ranking_date BETWEEN DATE '2023-11-16' AND DATE '2023-12-31'
