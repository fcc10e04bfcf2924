WITH rel AS (
  SELECT movie_id, min(CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE)) AS release_date
  FROM detail_history WHERE movie_id IS NOT NULL GROUP BY movie_id
), fl AS (
  SELECT movie_id, min(date) AS first_date FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY movie_id
)
SELECT movie_id, release_date, first_date, (CAST(first_date AS DATE) - release_date)::INT AS lag_days
FROM rel JOIN fl USING (movie_id) WHERE release_date IS NOT NULL
