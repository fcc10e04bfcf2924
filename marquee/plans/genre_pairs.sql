WITH fg AS (
  SELECT DISTINCT movie_id, g.id AS genre_id
  FROM (SELECT movie_id, unnest(genres) AS g FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE g IS NOT NULL AND g.id IS NOT NULL
)
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*)::BIGINT AS films
FROM fg a JOIN fg b ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id GROUP BY 1, 2
