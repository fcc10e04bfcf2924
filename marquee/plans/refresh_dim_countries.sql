WITH films AS (SELECT * FROM detail_history WHERE movie_id IN (SELECT movie_id FROM id_ledger)),
codes AS (
  SELECT movie_id, unnest(CASE WHEN len(origin_countries) = 0 THEN [NULL::VARCHAR] ELSE origin_countries END) AS code FROM films
)
SELECT DISTINCT c.movie_id, c.code AS origin_countries, k.country_common
FROM codes c LEFT JOIN country_codes k ON k.iso2 = c.code
