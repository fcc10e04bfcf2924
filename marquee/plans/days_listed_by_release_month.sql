WITH rel AS (
  SELECT movie_id, min(CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE)) AS release_date
  FROM detail_history WHERE movie_id IS NOT NULL GROUP BY movie_id
), dl AS (
  SELECT movie_id, count(DISTINCT date) AS days_listed FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY movie_id
)
SELECT month(release_date)::INT AS release_month, count(*)::BIGINT AS films, avg(days_listed) AS avg_days_listed,
       max(days_listed)::INT AS max_days_listed
FROM rel JOIN dl USING (movie_id) WHERE release_date IS NOT NULL GROUP BY 1
