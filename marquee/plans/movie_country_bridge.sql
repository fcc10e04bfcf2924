WITH fc AS (
  SELECT DISTINCT movie_id, code AS country_code
  FROM (SELECT movie_id, unnest(origin_countries) AS code FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE code IS NOT NULL
), names AS (SELECT iso2, min(country_common) AS country_common FROM country_codes GROUP BY iso2)
SELECT fc.movie_id, fc.country_code, names.country_common FROM fc LEFT JOIN names ON names.iso2 = fc.country_code
