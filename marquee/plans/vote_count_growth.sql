WITH kept AS (
  SELECT * FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), v AS (SELECT * FROM kept WHERE vote_count IS NOT NULL)
SELECT movie_id, min(date) AS first_date, max(date) AS last_date,
       arg_min(vote_count, date) AS first_votes, arg_max(vote_count, date) AS last_votes,
       arg_max(vote_count, date) - arg_min(vote_count, date) AS gained
FROM v GROUP BY movie_id
