WITH kept AS (
  SELECT * FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
)
SELECT movie_id, date, title, vote_average, vote_count, popularity FROM kept
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY date DESC) = 1
