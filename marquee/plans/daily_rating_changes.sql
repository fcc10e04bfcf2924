WITH kept AS (
  SELECT * FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), prev AS (
  SELECT movie_id, date, vote_average, vote_count,
         lag(date) OVER w AS prev_date, lag(vote_average) OVER w AS prev_avg, lag(vote_count) OVER w AS prev_count
  FROM kept WINDOW w AS (PARTITION BY movie_id ORDER BY date)
)
SELECT movie_id, date, prev_date,
       CASE WHEN isnan(vote_average) OR isnan(prev_avg) THEN NULL ELSE vote_average - prev_avg END AS vote_average_change,
       vote_count - prev_count AS vote_count_change
FROM prev WHERE prev_date IS NOT NULL
