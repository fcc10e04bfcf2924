WITH kept AS (
  SELECT * FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day_no
  FROM (SELECT DISTINCT date FROM listing_history WHERE date IS NOT NULL)
), fd AS (
  SELECT f.movie_id, f.date, d.day_no
  FROM (SELECT DISTINCT movie_id, date FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL) f
  JOIN days d USING (date)
), isl AS (
  SELECT fd.*, day_no - row_number() OVER (PARTITION BY movie_id ORDER BY day_no) AS island,
         CASE WHEN k.vote_average IS NULL OR isnan(k.vote_average) THEN NULL ELSE k.vote_average END AS r
  FROM fd LEFT JOIN kept k USING (movie_id, date)
), runs AS (
  SELECT movie_id, island, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS days,
         count(r)::INT AS rated_days, arg_min(r, date) FILTER (WHERE r IS NOT NULL) AS first_rating,
         arg_max(r, date) FILTER (WHERE r IS NOT NULL) AS last_rating,
         CASE WHEN count(r) >= 2 THEN regr_slope(r, day_no::DOUBLE) END AS slope
  FROM isl GROUP BY movie_id, island
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY island))::INT AS run_no, run_start, run_end,
       days, rated_days, first_rating, last_rating, slope
FROM runs
