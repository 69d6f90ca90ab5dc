-- uses: places
-- The ranking of 2024-01-03 over the stored tables.
SELECT * EXCLUDE (run, weakest_first, best_first), weakest_first AS rank_of_the_day
FROM places WHERE run = 'stored' AND ranking_date = DATE '2024-01-03'
