WITH fc AS (
  SELECT DISTINCT movie_id, code AS country_code
  FROM (SELECT movie_id, unnest(origin_countries) AS code FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE code IS NOT NULL
)
SELECT country_code, count(DISTINCT movie_id)::BIGINT AS films FROM fc
WHERE country_code NOT IN (SELECT iso2 FROM country_codes) GROUP BY country_code
