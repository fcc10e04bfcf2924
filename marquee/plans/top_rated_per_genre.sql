WITH kept AS (
  SELECT * FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), fg AS (
  SELECT DISTINCT movie_id, g.id AS genre_id
  FROM (SELECT movie_id, unnest(genres) AS g FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE g IS NOT NULL AND g.id IS NOT NULL
),
latest AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY date DESC) = 1),
ok AS (SELECT * FROM latest WHERE vote_count >= 100 AND vote_average IS NOT NULL AND NOT isnan(vote_average)),
r AS (
  SELECT fg.genre_id, row_number() OVER (PARTITION BY fg.genre_id ORDER BY ok.vote_average DESC, ok.vote_count DESC, ok.movie_id) AS rank,
         ok.movie_id, ok.vote_average, ok.vote_count
  FROM ok JOIN fg USING (movie_id)
)
SELECT genre_id, rank::INT AS rank, movie_id, vote_average, vote_count FROM r WHERE rank <= 10
