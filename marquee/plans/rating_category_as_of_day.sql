WITH first_rows AS (
  SELECT movie_id, date, CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN 0.0 ELSE vote_average END AS vote_average
  FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1),
edges AS (
  SELECT d.date, quantile_cont(r.vote_average, [0.25, 0.5, 0.75]) AS q
  FROM (SELECT DISTINCT date FROM first_rows) d JOIN first_rows r ON r.date <= d.date GROUP BY d.date)
SELECT movie_id, date, vote_average,
  CASE WHEN vote_average <= q[1] THEN 'Mala' WHEN vote_average <= q[2] THEN 'Regular' WHEN vote_average <= q[3] THEN 'Buena' ELSE 'Excelente' END AS rating_category
FROM first_rows JOIN edges USING (date)
