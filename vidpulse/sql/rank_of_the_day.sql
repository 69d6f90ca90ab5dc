-- uses: mean_rank
-- Rank by the mean of the four ranks, largest mean first, ties sharing a rank.
SELECT channel_id, channel_name, subscriber_count, mean_rank,
       RANK() OVER (ORDER BY mean_rank DESC) AS rank_of_the_day
FROM mean_rank
