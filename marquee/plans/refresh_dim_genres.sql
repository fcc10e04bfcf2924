WITH films AS (SELECT * FROM detail_history WHERE movie_id IN (SELECT movie_id FROM id_ledger)),
g AS (SELECT unnest(genres) AS g FROM films)
SELECT DISTINCT g.id AS genre_id, g.name AS genre_name FROM g
WHERE g IS NOT NULL AND g.id IS NOT NULL AND g.name IS NOT NULL
  AND g.id NOT IN (SELECT genre_id FROM genre_names)
