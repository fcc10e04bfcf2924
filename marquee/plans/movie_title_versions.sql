WITH kept AS (
  SELECT * FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), t AS (SELECT movie_id, date, title FROM kept WHERE title IS NOT NULL),
chg AS (
  SELECT *, CASE WHEN lag(title) OVER (PARTITION BY movie_id ORDER BY date) IS DISTINCT FROM title THEN 1 ELSE 0 END AS c
  FROM t
), v AS (SELECT *, sum(c) OVER (PARTITION BY movie_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS version FROM chg)
SELECT movie_id, version::INT AS version, any_value(title) AS title, min(date) AS valid_from, max(date) AS valid_to
FROM v GROUP BY movie_id, version
