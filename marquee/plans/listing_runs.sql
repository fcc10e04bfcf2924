WITH film_days AS (
  SELECT DISTINCT movie_id, date FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
), days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day_no
  FROM (SELECT DISTINCT date FROM listing_history WHERE date IS NOT NULL)
), numbered AS (SELECT f.movie_id, f.date, d.day_no FROM film_days f JOIN days d USING (date)), islands AS (
  SELECT movie_id, date, day_no - row_number() OVER (PARTITION BY movie_id ORDER BY day_no) AS island FROM numbered
), runs AS (
  SELECT movie_id, island, min(date) AS run_start, max(date) AS run_end, count(*) AS days FROM islands GROUP BY 1, 2
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY island))::INT AS run_no,
       run_start, run_end, days::INT AS days
FROM runs
