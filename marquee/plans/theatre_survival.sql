WITH film_days AS (
  SELECT DISTINCT movie_id, date FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
), days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM listing_history WHERE date IS NOT NULL)
), numbered AS (
  SELECT movie_id, day_no, day_no - row_number() OVER (PARTITION BY movie_id ORDER BY day_no) AS island FROM film_days JOIN days USING (date)
), runs AS (
  SELECT movie_id, count(*) AS days, min(day_no) AS a, max(day_no) < (SELECT max(day_no) FROM days) AS finished
  FROM numbered GROUP BY movie_id, island QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY min(day_no)) = 1
), groups AS (
  SELECT DISTINCT movie_id, 'genre' AS kind, g.id::VARCHAR AS code
  FROM (SELECT movie_id, unnest(genres) AS g FROM detail_history WHERE movie_id IS NOT NULL) WHERE g.id IS NOT NULL
  UNION ALL
  SELECT DISTINCT movie_id, 'country', c FROM (SELECT movie_id, unnest(origin_countries) AS c FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE c IS NOT NULL
), spans AS (SELECT kind, code, days, finished FROM runs JOIN groups USING (movie_id) WHERE a > 1),
steps AS (
  SELECT e.kind, e.code, e.days, (SELECT count(*) FROM spans s WHERE s.kind = e.kind AND s.code = e.code AND s.days >= e.days) AS at_risk, count(*) AS ended
  FROM spans e WHERE finished GROUP BY ALL
)
SELECT kind, code, days::INT AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY kind, code ORDER BY days) AS survival
FROM steps
