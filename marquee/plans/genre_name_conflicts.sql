WITH p AS (
  SELECT g.id AS genre_id, g.name AS name FROM (SELECT unnest(genres) AS g FROM detail_history)
  WHERE g IS NOT NULL AND g.id IS NOT NULL AND g.name IS NOT NULL
  UNION
  SELECT genre_id, genre_name FROM genre_names
)
SELECT genre_id, list_sort(list(name)) AS names, genre_id IN (SELECT genre_id FROM genre_names) AS in_dimension
FROM p GROUP BY genre_id HAVING count(*) >= 2
