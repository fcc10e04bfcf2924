WITH e AS (
  SELECT movie_id, c.id AS company_id, c.name AS name
  FROM (SELECT movie_id, unnest(production_companies) AS c FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE c IS NOT NULL AND c.id IS NOT NULL
)
SELECT company_id, min(name COLLATE "C") AS name, count(DISTINCT movie_id)::BIGINT AS films FROM e GROUP BY company_id
