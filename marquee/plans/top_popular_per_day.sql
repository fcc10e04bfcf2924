WITH kept AS (
  SELECT * FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), r AS (
  SELECT date, row_number() OVER (PARTITION BY date ORDER BY popularity DESC, movie_id) AS rank, movie_id, popularity
  FROM kept WHERE popularity IS NOT NULL AND NOT isnan(popularity)
)
SELECT date, rank::INT AS rank, movie_id, popularity FROM r WHERE rank <= 10
