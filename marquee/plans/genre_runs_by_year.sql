WITH film_days AS (
  SELECT DISTINCT movie_id, date FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
), days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM listing_history WHERE date IS NOT NULL)
), numbered AS (
  SELECT movie_id, date, day_no, day_no - row_number() OVER (PARTITION BY movie_id ORDER BY day_no) AS island FROM film_days JOIN days USING (date)
), runs AS (
  SELECT movie_id, min(date) AS run_start, count(*) AS days FROM numbered GROUP BY movie_id, island
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY min(date)) = 1
), genres AS (
  SELECT DISTINCT movie_id, g.id AS genre_id FROM (SELECT movie_id, unnest(genres) AS g FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE g.id IS NOT NULL
)
SELECT genre_id, CAST(substr(run_start, 1, 4) AS INTEGER) AS year, count(*) AS films, avg(days) AS avg_run_days
FROM runs JOIN genres USING (movie_id) GROUP BY ALL
