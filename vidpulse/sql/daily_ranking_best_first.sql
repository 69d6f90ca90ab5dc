-- uses: places
-- The ranking of 2024-01-03 with the channel of the best four ranks first.
SELECT * EXCLUDE (run, weakest_first, best_first), best_first AS rank_of_the_day
FROM places WHERE run = 'stored' AND ranking_date = DATE '2024-01-03'
