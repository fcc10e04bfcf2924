WITH kept AS (
  SELECT * FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
)
SELECT movie_id, date, _pos AS position, lag(_pos) OVER w AS prev_position, _pos - lag(_pos) OVER w AS position_change
FROM kept WINDOW w AS (PARTITION BY movie_id ORDER BY date)
