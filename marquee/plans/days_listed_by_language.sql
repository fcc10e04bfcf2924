WITH fl AS (SELECT DISTINCT movie_id, original_language FROM detail_history WHERE movie_id IS NOT NULL), dl AS (
  SELECT movie_id, count(DISTINCT date) AS days_listed FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY movie_id
)
SELECT original_language, count(*)::BIGINT AS films, avg(days_listed) AS avg_days_listed, max(days_listed)::INT AS max_days_listed
FROM fl JOIN dl USING (movie_id) GROUP BY original_language
