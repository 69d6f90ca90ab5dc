-- uses: daily_ranking
-- What the ranking staging table holds after the ranking of 2024-01-03 replaces it.
SELECT * FROM daily_ranking
