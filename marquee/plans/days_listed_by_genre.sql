WITH fg AS (
  SELECT DISTINCT movie_id, g.id AS genre_id
  FROM (SELECT movie_id, unnest(genres) AS g FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE g IS NOT NULL AND g.id IS NOT NULL
), dl AS (
  SELECT movie_id, count(DISTINCT date) AS days_listed FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY movie_id
)
SELECT genre_id, count(*)::BIGINT AS films, avg(days_listed) AS avg_days_listed, max(days_listed)::INT AS max_days_listed
FROM fg JOIN dl USING (movie_id) GROUP BY genre_id
