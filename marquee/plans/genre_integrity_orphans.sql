WITH e AS (
  SELECT movie_id, g.id AS genre_id, g.name AS name
  FROM (SELECT movie_id, unnest(genres) AS g FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE g IS NOT NULL AND g.id IS NOT NULL
)
SELECT genre_id, count(DISTINCT movie_id)::BIGINT AS films, min(name COLLATE "C") AS sample_name
FROM e WHERE genre_id NOT IN (SELECT genre_id FROM genre_names) GROUP BY genre_id
