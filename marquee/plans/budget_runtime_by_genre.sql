WITH r AS (
  SELECT row_number() OVER () AS rid, budget, runtime, genres FROM detail_history WHERE movie_id IS NOT NULL
), g AS (
  SELECT DISTINCT rid, budget, runtime, e.id AS genre_id FROM (SELECT rid, budget, runtime, unnest(genres) AS e FROM r)
  WHERE e IS NOT NULL AND e.id IS NOT NULL
)
SELECT genre_id, count(*)::BIGINT AS films, avg(budget) FILTER (WHERE budget > 0) AS avg_budget,
       avg(runtime) FILTER (WHERE runtime > 0) AS avg_runtime
FROM g GROUP BY genre_id
