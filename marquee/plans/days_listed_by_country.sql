WITH fc AS (
  SELECT DISTINCT movie_id, code AS country_code
  FROM (SELECT movie_id, unnest(origin_countries) AS code FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE code IS NOT NULL
), dl AS (
  SELECT movie_id, count(DISTINCT date) AS days_listed FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY movie_id
)
SELECT country_code, count(*)::BIGINT AS films, avg(days_listed) AS avg_days_listed, max(days_listed)::INT AS max_days_listed
FROM fc JOIN dl USING (movie_id) GROUP BY country_code
