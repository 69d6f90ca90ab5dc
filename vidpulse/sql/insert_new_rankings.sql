-- uses: places
-- The store holds the ranking of 2024-01-02; offering it again adds nothing, and the
-- ranking of 2024-01-03 goes in whole.
SELECT * EXCLUDE (run, weakest_first, best_first), weakest_first AS rank_of_the_day,
       ranking_date AS inserted_on, ranking_date AS updated_on, 'daily_channel_etl' AS updated_by
FROM places WHERE run = 'stored'
