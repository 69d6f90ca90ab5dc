-- uses: places
-- The rows that the run of 2024-01-04 stores: the ranking of the tables it has loaded.
SELECT * EXCLUDE (run, weakest_first, best_first), weakest_first AS rank_of_the_day,
       ranking_date AS inserted_on, ranking_date AS updated_on, 'daily_channel_etl' AS updated_by
FROM places WHERE run = 'loaded'
